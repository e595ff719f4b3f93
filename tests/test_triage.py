"""Tests for ranks, z-scores, classes and export validation against hand-computed results."""

from datetime import date

import pytest
from pyspark.sql.functions import col, expr, lit

from gatewatch import (
    TRIAGE_RULE,
    BandRule,
    InvalidExport,
    rank_and_band,
    validate_export,
)
from gatewatch.plans import triage as queries
from gatewatch.schemas import EXPORT_TYPES, SCHEDULED_TIME
from gatewatch.triage import checks
from gatewatch.triage.bands import class_shares
from gatewatch.triage.playbook import Playbook, action_list
from gatewatch.triage.ranking import DAY_KEY, top_difficult_per_day
from tests.tables import MONDAY, make_df, make_standard_table

SCORED_SCHEMA = (
    "flight_row int, dep_date date, risk_score double, sched_turn_slack double"
)
SAMPLE_ROWS = [
    (1, MONDAY, 0.5, 0.0),
    (2, date(2024, 1, 2), 0.9, 15.0),
    (3, MONDAY, 0.5, -15.0),
    (4, MONDAY, 0.2, -40.0),
    (5, date(2024, 1, 7), 0.1, 60.0),
]


@pytest.fixture
def export(spark):
    defaults_by_type = {"string": "X", "date": MONDAY, "boolean": False}
    base_row = {
        name: defaults_by_type.get(dtype, 0) for name, dtype in EXPORT_TYPES.items()
    }
    classes = ["Easy"] * 3 + ["Medium"] * 5 + ["Difficult"] * 2
    rows = [
        {**base_row, "daily_rank": n, "daily_class": c}
        for n, c in enumerate(classes, start=1)
    ]
    return make_standard_table(spark, "score_exports", rows).withColumn(
        "flight_row", col("daily_rank")
    )


def test_rank_and_band_matches_hand_computed_values(spark):
    ranked_pdf = (
        rank_and_band(make_df(spark, SCORED_SCHEMA, SAMPLE_ROWS))
        .orderBy("flight_row")
        .toPandas()
    )
    assert ranked_pdf.risk_z.tolist() == pytest.approx(
        [0.577350, 0, 0.577350, -1.154701, 0], abs=1e-6
    )
    assert ranked_pdf.daily_rank.tolist() == [2, 1, 1, 3, 1]
    assert ranked_pdf.daily_class.tolist() == [
        "Medium",
        "Easy",
        "Medium",
        "Medium",
        "Difficult",
    ]


def test_daily_triage_classifies_highest_risk_as_difficult(spark):
    ranked_df = rank_and_band(
        make_df(spark, SCORED_SCHEMA, SAMPLE_ROWS), TRIAGE_RULE, band_by=DAY_KEY
    )
    classes = [row.daily_class for row in ranked_df.orderBy("flight_row").collect()]
    assert classes == ["Difficult", "Medium", "Difficult", "Easy", "Medium"]


def test_tied_scores_are_all_medium_with_distinct_ranks(spark, many_tasks):
    ranked_df = rank_and_band(
        make_df(spark, SCORED_SCHEMA, [(n, MONDAY, 0.1, 0.0) for n in range(1, 301)])
    )
    rows = ranked_df.select(
        "flight_row", "daily_rank", "risk_z", "daily_class"
    ).collect()
    assert sorted(rows) == [(n, n, 0, "Medium") for n in range(1, 301)]
    shares = class_shares(ranked_df.withColumn("is_high_delay", lit(True))).collect()
    assert shares == [
        ("Difficult", 0, 0, None),
        ("Medium", 300, 1, 1),
        ("Easy", 0, 0, None),
    ]


@pytest.mark.parametrize(
    "pair", [(0.7, 0.2), (0.5, 0.5), (0, 0.7), (0.2, 1), (float("nan"), 0.7)]
)
def test_band_rule_rejects_unordered_or_out_of_range_quantiles(pair):
    with pytest.raises(ValueError, match="0 < low < high < 1"):
        BandRule(*pair)


def test_approx_quantiles_are_within_tolerance_and_determine_classes(
    spark, awkward_dir
):
    bands_pdf = queries.approx_risk_bands(spark, awkward_dir).toPandas()
    ((low_cutoff, high_cutoff),) = set(zip(bands_pdf.low_cut, bands_pdf.high_cut))
    for cutoff, quantile in ((low_cutoff, 0.2), (high_cutoff, 0.7)):
        assert (bands_pdf.risk_score < cutoff).sum() <= (quantile + 0.001) * len(
            bands_pdf
        ) + 1
        assert (bands_pdf.risk_score <= cutoff).sum() >= (quantile - 0.001) * len(
            bands_pdf
        ) - 1
    assert (
        (bands_pdf.daily_class == "Difficult") == (bands_pdf.risk_score <= low_cutoff)
    ).all()
    assert (
        (bands_pdf.daily_class == "Easy") == (bands_pdf.risk_score > high_cutoff)
    ).all()


def test_summary_includes_scheduled_time_when_available(export):
    with_time_df = export.withColumn(
        SCHEDULED_TIME, expr("TIMESTAMP_NTZ '2024-01-01 08:05:00'")
    )
    summary_df = top_difficult_per_day(with_time_df, size=1).select(
        "dep_time", "dep_to_arr", "daily_rank"
    )
    assert summary_df.collect() == [("2024-01-01 08:05", "X->X", 9)]


def test_value_equal_to_threshold_triggers_no_action(export):
    boundary_values = {
        "sched_turn_slack": 15,
        "ssr_rate": 0.15,
        "transfer_bag_ratio": 0.3,
    }
    flights_df = export.withColumns(
        {name: lit(value) for name, value in boundary_values.items()}
    )
    assert action_list(flights_df).isEmpty()
    assert action_list(flights_df, Playbook(bag_runner_ratio=0.29)).count() == 2


def test_valid_export_passes_validation(export):
    validate_export(export)


@pytest.mark.parametrize(
    ("failure", "spoil"),
    [
        ("empty", lambda df: df.limit(0)),
        ("completeness", lambda df: df.drop("dow")),
        ("ranks", lambda df: df.union(df)),
        ("shares", lambda df: df.withColumn("daily_class", lit("Medium"))),
        ("slack", lambda df: df.withColumn("sched_turn_slack", lit(5.0))),
    ],
)
def test_invalid_export_reports_first_failed_check(export, failure, spoil):
    with pytest.raises(InvalidExport, match=f"fails on {failure}"):
        validate_export(spoil(export))


def test_validation_uses_custom_quantiles_tolerance_and_required_columns(export):
    with pytest.raises(InvalidExport, match="shares"):
        validate_export(export, BandRule(0.3, 0.7))
    validate_export(
        export.drop("dow"), BandRule(0.3, 0.7), tolerance=0.1, required=["dep_date"]
    )


def test_completeness_check_reports_missing_column(export):
    failed_df = checks.check_completeness(export.drop("risk_z")).where("NOT passed")
    assert failed_df.collect() == [("risk_z", 10, 10, False)]
