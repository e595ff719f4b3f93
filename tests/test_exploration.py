"""Tests for statistics with no SQL equivalent, and for statistics on constant or missing input."""

import math

import numpy as np
import pytest

from gatewatch.exploration import charts, summary
from gatewatch.jobs.reports import REPORT_TABLES
from gatewatch.plans import exploration as queries
from gatewatch.plans.definitions import load_sql_definition
from tests import brute_force
from tests.comparing import assert_matches_sql
from tests.tables import make_df, from_pandas, random_features, read


def test_request_effect_matches_reference_implementation(spark):
    pdf = random_features(400)
    design_matrix = np.column_stack([np.ones(400), pdf.ssr_rate, pdf.load_factor])
    weights = brute_force.fit_logistic(design_matrix[:, 1:], pdf.is_high_delay)
    p = brute_force.sigmoid(design_matrix @ weights)
    std_error = math.sqrt(
        np.linalg.inv(design_matrix.T * (p * (1 - p)) @ design_matrix)[1, 1]
    )
    expected = (
        400,
        weights[1],
        std_error,
        math.erfc(abs(weights[1] / std_error) / math.sqrt(2)),
    )
    actual = summary.request_effect_test(from_pandas(spark, pdf)).first()
    assert tuple(actual) == pytest.approx(expected, rel=1e-8)


@pytest.mark.parametrize(
    ("changes", "has_effect"),
    [
        ({"ssr_rate": 0.0}, False),
        ({"ssr_rate": 0.3}, False),
        ({"load_factor": 0.7}, True),
        ({"load_factor": lambda pdf: 1 - pdf.ssr_rate / 3}, True),
    ],
)
def test_request_effect_standard_error_is_null_for_collinear_inputs(
    spark, changes, has_effect
):
    df = from_pandas(spark, random_features(100).assign(**changes))
    _, coef, *uncertainty = summary.request_effect_test(df).first()
    assert (coef != 0) == has_effect and uncertainty == [None, None]


def test_request_effect_is_null_for_single_class(spark):
    df = from_pandas(spark, random_features(20).assign(is_high_delay=False))
    assert summary.request_effect_test(df).collect() == [(20, None, None, None)]


def test_statistics_are_null_for_missing_and_constant_columns(spark):
    rows = [(0.1, 5.0), (0.1, 30.0), (0.1, math.nan), (None, 1.0)]
    stats_df = summary.eda_statistics(
        make_df(spark, "load_factor double, dep_delay_min double", rows)
    )
    non_null = {
        name: value
        for name, value in stats_df.first().asDict().items()
        if value is not None
    }
    load_stats = dict.fromkeys(["load_mean", "load_median", "load_p95"], 0.1)
    assert non_null == pytest.approx(
        {"avg_dep_delay_min": 12, "tight_turns": 0, **load_stats}
    )


def test_approximate_quantiles_are_within_rank_error(spark):
    pdf = random_features(30_000)
    pdf["load_factor"] = np.random.default_rng(1).random(len(pdf))
    quantiles = summary.approximate_feature_quantiles(from_pandas(spark, pdf)).collect()
    assert len(quantiles) == 16
    for feature, percent, count, value in quantiles:
        assert count == len(pdf)
        assert (pdf[feature] < value).mean() <= percent / 100 + 0.001
        assert (pdf[feature] <= value).mean() >= percent / 100 - 0.001


def test_histogram_bins_include_lower_edge(spark):
    delays = make_df(
        spark, "dep_delay_min double", [(seconds / 60,) for seconds in range(-7, 34)]
    )
    bins = charts.delay_histogram(delays).orderBy("bin_number").collect()
    assert [row.flight_count for row in bins] == [1] * 39 + [2]
    assert [row.lower_edge for row in bins] == [
        seconds / 60 for seconds in range(-7, 33)
    ]


def test_histogram_range_expands_for_constant_delays(spark):
    bins = charts.delay_histogram(
        make_df(spark, "dep_delay_min double", [(3.0,)] * 2)
    ).collect()
    assert [tuple(row) for row in bins if row.flight_count] == [(21, 3.0, 3.025, 2)]


def test_density_is_null_for_zero_variance_class(spark):
    rows = [(True, 0.3), (False, 0.1), (False, 0.1), (False, 0.1)]
    features = make_df(spark, "is_high_delay boolean, transfer_bag_ratio double", rows)
    points = charts.transfer_density_by_class(features).collect()
    assert len(points) == 200 and {row.density for row in points} == {None}


def test_rerun_overwrites_report(spark, tiny_dir, awkward_dir, tmp_path):
    queries.eda_report(spark, tiny_dir, tmp_path)
    report = queries.eda_report(spark, awkward_dir, tmp_path).first().asDict()

    effect = queries.request_effect_test(spark, awkward_dir).first().asDict()
    expected = {
        **queries.delay_summary(spark, awkward_dir).first().asDict(),
        **queries.load_factor_summary(spark, awkward_dir).first().asDict(),
        **{f"ssr_{name}": value for name, value in effect.items()},
    }
    assert len(report) == 12 and report == pytest.approx(
        {name: expected[name] for name in report}
    )
    assert read(tmp_path, "eda_summary").to_pylist() == [report]
    for chart in REPORT_TABLES.keys() - {"eda_summary"}:
        chart_df = spark.read.parquet(str(tmp_path / f"{chart}.parquet"))
        assert_matches_sql(chart_df, load_sql_definition(chart), awkward_dir)
