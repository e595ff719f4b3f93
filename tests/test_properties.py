"""Property-based tests for feature table and ranking invariants."""

from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from gatewatch import TRIAGE_RULE, RiskModel, build_feature_table, rank_and_band
from gatewatch.features.table import RATIO_DEFINITIONS
from gatewatch.schemas import FLIGHT_IDENTITY
from gatewatch.triage.bands import CLASSES
from tests.comparing import assert_same_rows
from tests.tables import flight, make_fold_parameters, side_row, make_standard_table

KEY = {"number": st.sampled_from([1, 2, None]), "day": st.integers(0, 1)}
MEASURE = st.one_of(
    st.integers(-4, 40).map(lambda n: n / 2),
    st.sampled_from([None, float("nan"), float("inf")]),
)
FLAG = st.one_of(
    st.sampled_from(["Y", "N", "3", "-1", None]), st.text("yes .1", max_size=3)
)

FLIGHTS = st.lists(
    st.fixed_dictionaries(
        {**KEY, "total_seats": MEASURE, "minimum_turn_minutes": MEASURE}
    ),
    min_size=6,
).map(lambda rows: [flight(row_id, **row) for row_id, row in enumerate(rows)])
BOOKINGS = st.lists(st.builds(side_row, **KEY, is_child=FLAG), min_size=10)
BAGS = st.lists(
    st.builds(side_row, **KEY, bag_count=MEASURE, transfer_bag_count=MEASURE)
)

MODEL = RiskModel(
    {0: make_fold_parameters(weight_load_factor=1.0, weight_sched_turn_slack=-0.1)}
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(FLIGHTS, BOOKINGS, BAGS)
def test_feature_table_has_one_row_per_flight_and_no_nulls(
    spark, flights, bookings, bags
):
    features_df = build_feature_table(
        make_standard_table(spark, "flights", flights),
        make_standard_table(spark, "pnr_flight", bookings),
        make_standard_table(spark, "pnr_remarks", bookings),
        make_standard_table(spark, "bag_records", bags),
    ).drop(*FLIGHT_IDENTITY)
    features_pdf = features_df.toPandas()
    assert sorted(features_pdf.flight_row) == list(range(len(flights)))
    assert features_pdf.notna().all(axis=None)
    assert features_pdf[list(RATIO_DEFINITIONS)].stack().between(0, 1).all()


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(FLIGHTS, BOOKINGS)
def test_ranks_follow_scores_and_classes_regardless_of_partitioning(
    spark, flights, bookings
):
    scored_df = MODEL.score(
        build_feature_table(
            make_standard_table(spark, "flights", flights),
            make_standard_table(spark, "pnr_flight", bookings),
        )
    )
    ranked_rows, repartitioned_rows = (
        rank_and_band(df, TRIAGE_RULE, band_by=["dep_date"]).collect()
        for df in (scored_df, scored_df.repartition(5))
    )
    assert_same_rows(repartitioned_rows, ranked_rows)

    rows_by_date = defaultdict(list)
    for row in sorted(ranked_rows, key=lambda row: row.daily_rank):
        rows_by_date[row.dep_date].append(
            (row.daily_rank, -row.risk_score, CLASSES.index(row.daily_class))
        )
    for ranks, negated_scores, class_indices in (
        zip(*rows) for rows in rows_by_date.values()
    ):
        assert ranks == tuple(range(1, len(ranks) + 1))
        assert list(negated_scores) == sorted(negated_scores) and list(
            class_indices
        ) == sorted(class_indices)
