"""Tests for the feature table: a hand-computed example, column aliases and missing data."""

import math
from datetime import date, datetime

import pytest

from gatewatch import build_feature_bundle, build_feature_table
from gatewatch.features.fields import TableFieldResolver
from gatewatch.features.flights import prepare_flights
from gatewatch.features.totals import bag_totals, passenger_mix, request_counts
from gatewatch.plans import features as queries
from gatewatch.schemas import DESTINATION, FEATURE_COLUMNS
from tests.tables import (
    MONDAY,
    flight,
    make_df,
    append_table_file,
    read,
    side_row,
    make_standard_table,
)

TUESDAY = date(2024, 1, 2)
SUNDAY = date(2024, 1, 7)
KEY_SCHEMA = "company_id string, flight_number bigint"


@pytest.fixture(scope="module")
def worked(spark):
    """Build features from six synthetic flights, the last of which has no scheduled time."""
    flights = make_df(
        spark,
        f"{KEY_SCHEMA}, {DESTINATION} string, scheduled_departure_datetime_local string, "
        "actual_departure_datetime_local string, scheduled_turn_minutes int, "
        "min_turn_minutes int, capacity int",
        [
            ("AX", 1, "LAX", "2024-01-01 08:00", "2024-01-01 08:15:00", 45, 45, 4),
            ("AX", 1, "LAX", "2024-01-02 08:00", "2024-01-02 08:14:30", 60, 45, 0),
            ("AX", 2, "YYZ", "2024-01-01 23:50", "2024-01-02 00:20:00", 30, 45, 1),
            ("BX", 1, "ZZZ", "2024-01-01 06:00", None, None, 40, 2),
            (None, 3, "QQQ", "2024-01-07 12:00", "2024-01-07 11:55:00", 90, 30, 2),
            ("AX", 4, "LAX", None, None, 50, 40, 2),
        ],
    )
    bookings = make_df(
        spark,
        f"{KEY_SCHEMA}, dep_date date, basic_economy_flag string, is_child string, lap_child string, "
        "stroller_flag string",
        [
            ("AX", 1, MONDAY, "1", "Y", "0", "no"),
            ("AX", 1, MONDAY, "0", "N", "t", " YES "),
            ("AX", 1, TUESDAY, "junk", None, "0", "0"),
            ("AX", 2, MONDAY, "2.5", "N", "0", "0"),
            ("AX", 2, MONDAY, "0", "N", "0", "0"),
            (None, 3, SUNDAY, "3", "Y", "0", "0"),
            ("AX", 1, None, "1", "Y", "1", "1"),
        ],
    )
    remarks = make_df(spark, KEY_SCHEMA, [("AX", 1)] * 3 + [("AX", 2), ("BX", 1)])
    bags = make_df(
        spark,
        f"{KEY_SCHEMA}, flight_date date, bag_count double, is_transfer boolean",
        [
            ("AX", 1, MONDAY, 3, True),
            ("AX", 1, MONDAY, 1, False),
            ("AX", 2, MONDAY, 0, True),
        ],
    )
    airports = make_df(
        spark,
        "iata string, country string",
        [("LAX", " usa "), ("LAX", "MX"), ("YYZ", "CA"), ("QQQ", None)],
    )
    features = build_feature_table(flights, bookings, remarks, bags, airports)
    return features.orderBy("flight_row").toPandas()


@pytest.mark.parametrize(
    ("column", "expected"),
    {
        "dep_hour": [8, 8, 23, 6, 12],
        "dow": [0, 1, 0, 0, 6],
        "sched_turn_slack": [0, 15, -15, -40, 60],
        "total_pax": [2, 1, 2, 0, 1],
        "basic_economy_pax": [1, 0, 2, 0, 3],
        "pct_basic_econ": [0.5, 0, 1, 0, 1],
        "pct_children": [0.5, 0, 0, 0, 1],
        "lap_child_count": [1, 0, 0, 0, 0],
        "stroller_rate": [0.5, 0, 0, 0, 0],
        "load_factor": [0.5, 0, 1, 0, 0.5],
        "ssr_count": [3, 3, 1, 0, 0],
        "ssr_rate": [1.5, 3, 0.5, 0, 0],
        "bags_total": [4, 0, 0, 0, 0],
        "transfer_bag_ratio": [0.75, 0, 0, 0, 0],
        "is_international": [False, False, True, False, True],
        "dep_delay_min": [15, 14.5, 30, 0, -5],
        "is_high_delay": [True, False, True, False, False],
    }.items(),
)
def test_features_match_hand_computed_values(worked, column, expected):
    assert worked[column].tolist() == expected


def test_side_tables_are_optional(spark):
    (row,) = build_feature_table(
        make_standard_table(spark, "flights", [flight(1)])
    ).collect()
    assert (row.total_pax, row.load_factor, row.ssr_rate, row.is_international) == (
        0,
        0,
        0,
        False,
    )


def test_returns_no_rows_without_schedule_column(spark):
    features = build_feature_table(make_df(spark, KEY_SCHEMA, [("AX", 1)]))
    assert features.columns == ["flight_row", *FEATURE_COLUMNS] and features.isEmpty()


def test_joins_totals_to_all_flights_with_skewed_key(spark, many_tasks):
    flights = make_standard_table(
        spark, "flights", [flight(n, None if n < 1500 else n) for n in range(2000)]
    )
    bookings = make_standard_table(
        spark, "pnr_flight", [side_row(None)] * 7 + [side_row(1999)]
    )
    counts = build_feature_table(flights, bookings).groupBy("total_pax").count()
    assert dict(counts.collect()) == {7: 1500, 1: 1, 0: 499}


def test_handles_overflowing_and_infinite_counts(spark):
    bags = make_standard_table(
        spark, "bag_records", [side_row(bag_count=1e300, transfer_bag_count=math.inf)]
    )
    row = build_feature_table(
        make_standard_table(spark, "flights", [flight(1)]), bag_records=bags
    ).first()
    assert (row.bags_total, row.bags_transfer) == (2**63 - 1, 0)


def test_delay_adjusts_for_dst_only_if_both_timestamps_have_offsets(spark):
    flights = make_df(
        spark,
        "flight_row int, flight_date string, actual_departure_datetime_local string",
        [
            (1, "2025-03-09 01:50-07:00", "2025-03-09 03:10-06:00"),
            (2, "2025-03-09 01:50-07:00", "2025-03-09 03:10"),
            (3, "2025-03-09 02:30", "2025-03-09 03:10"),
        ],
    )
    rows = prepare_flights(flights).select("dep_hour", "dep_delay_min").collect()
    assert rows == [(1, 20), (1, 80), (2, 40)]


def test_first_matching_alias_is_used_for_all_rows(spark):
    rows = [(MONDAY, None, "Y"), (MONDAY, "Y", "Y")]
    mix_df = passenger_mix(
        make_df(spark, "dep_date date, is_child string, child_flag string", rows)
    )
    assert mix_df.select("company_id", "total_pax", "is_child_count").collect() == [
        (None, 2, 1)
    ]


@pytest.mark.parametrize(
    ("flight_days", "expected"),
    [(["TBD", None], (TUESDAY, 2)), (["1/1/2024", None], (MONDAY, 1))],
)
def test_date_column_is_used_only_if_it_has_a_valid_date(spark, flight_days, expected):
    bags = make_df(
        spark, "flight_day string, dep_date date", [(d, TUESDAY) for d in flight_days]
    )
    assert bag_totals(bags).select("flight_day", "bags_total").collect() == [expected]


def test_supports_custom_column_aliases(spark):
    df = make_df(spark, "travel_date date, minor string", [(MONDAY, "Y")])
    aliases = {"flight_day": ["travel_date"], "is_child_count": ["minor"]}
    assert passenger_mix(df).isEmpty()
    assert (
        passenger_mix(TableFieldResolver(df, "pnr_flight", aliases))
        .first()
        .is_child_count
        == 1
    )


def test_any_dated_remark_disables_date_backfill(spark):
    mix_df = passenger_mix(
        make_standard_table(spark, "pnr_flight", [side_row(day=0), side_row(day=1)])
    )
    remarks = make_standard_table(
        spark, "pnr_remarks", [side_row(day=None), side_row(day=1)]
    )
    assert request_counts(remarks, mix_df).collect() == [("AX", 1, TUESDAY, 1)]


def test_output_table_is_sorted_with_nulls_last(spark, tmp_path, many_tasks):
    sorted_flights = [
        flight(4, 2),
        flight(3, None),
        flight(2, 1, day=1),
        flight(1, company_id=None),
    ]
    append_table_file(tmp_path, "flights", sorted_flights[::-1])
    queries.feature_table(spark, tmp_path, tmp_path / "out")
    assert read(tmp_path / "out", "features")["flight_row"].to_pylist() == [4, 3, 2, 1]


def test_flights_are_required(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="flights"):
        queries.feature_table(spark, tmp_path)


def test_bundle_detects_columns_by_name(spark):
    df = make_df(
        spark,
        "gate.no string, departure_delay double, airline string, date string, dep_time int, "
        "scheduled_departure timestamp_ntz",
        [("B7", 15.0, "AX", "2021-01-03", 930, datetime(2021, 1, 3, 9, 5))],
    )
    bundle = build_feature_bundle(df)
    assert bundle.rows.first() == (
        1,
        "2021-01-03",
        "AX",
        "B7",
        6,
        1,
        53,
        1,
        0,
        545,
        570,
    )
    assert (bundle.date_column, bundle.context_columns) == ("date", ["date", "airline"])
    assert bundle.categorical_columns == ["gate.no", "airline"]
    assert bundle.numeric_columns[-2:] == [
        "scheduled_departure_minutes",
        "dep_time_minutes",
    ]
    assert "departure_delay" not in bundle.rows.columns


def test_bundle_uses_existing_delay_flag_as_label(spark):
    bundle = build_feature_bundle(
        make_df(spark, "is_high_delay boolean", zip([True, False, None]))
    )
    assert bundle.rows.collect() == [(1,), (0,), (0,)]


def test_bundle_requires_delay_column(spark):
    with pytest.raises(ValueError, match="No delay column"):
        build_feature_bundle(make_df(spark, "carrier string", [("AX",)]))
