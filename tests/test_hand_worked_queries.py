"""Test report and audit queries on a small synthetic dataset against hand-computed values.

Five flights depart on Monday and one on Tuesday. The model scores a flight 1 / (1 + 2 ** slack).

    row  number  route    hour  slack  score  delay  load  transfer share
    1    1       AAA-BBB  8     -2     4/5    30     0.4   0.5
    2    2       AAA-BBB  8     -1     2/3    0      0.2   0
    3    3       AAA-CCC  8      0     1/2    15     0     0
    4    3       DDD-CCC  9      1     1/3    0      0     0
    5    5       DDD-CCC  9      3     1/9    0      0     0
    6    1       AAA-BBB  8      4     1/17   0      0     0    (Tuesday)
"""

import math
from datetime import datetime, timedelta
from statistics import NormalDist, correlation, mean, pstdev, stdev

import pytest

from gatewatch.plans import named_queries
from gatewatch.schemas import ACTUAL_TIME, DESTINATION, ORIGIN, SCHEDULED_TIME
from tests.comparing import assert_same_rows
from tests.tables import (
    MONDAY,
    flight,
    make_fold_parameters,
    append_table_file,
    side_row,
)

LOADS = [0.4, 0.2, 0, 0, 0, 0]
DELAYS = [30, 0, 15, 0, 0, 0]
LATE = [1, 0, 1, 0, 0, 0]
SCORES = [4 / 5, 2 / 3, 1 / 2, 1 / 3, 1 / 9]


def z(score, scores, stddev_fn=stdev) -> float:
    return (score - mean(scores)) / stddev_fn(scores)


# Query name -> (filter condition, selected columns, expected rows).
CASES = {
    "join_coverage": (
        "true",
        "*",
        [
            ("pnr_flight", 9, 1, 6, 2, 1, 4),
            ("pnr_remarks", 1, 0, 1, 0, 0, 5),
            ("bag_records", 2, 0, 2, 0, 0, 4),
        ],
    ),
    "repeated_flight_keys": ("true", "*", [("AX", 3, MONDAY, 2, 3, 2, 0, 0)]),
    "column_coverage": (
        "column_name IN ('is_child', 'bag_count')",
        "*",
        [
            ("pnr_flight", "is_child", 9, 5, 1, 3 / 9),
            ("bag_records", "bag_count", 2, 1, 0, 0.5),
        ],
    ),
    "indicator_spellings": (
        "column_name = 'is_child'",
        "raw_value row_count amount read_as",
        [(None, 5, 0.0, "missing"), (" yes", 1, 1.0, "word"), ("2", 1, 2.0, "number")]
        + [("Y", 1, 1.0, "word"), (" ", 1, 0.0, "junk")],
    ),
    "feature_variant_diff": (
        "column_name IN ('is_child_count', 'is_international', 'dep_hour')",
        "*",
        [
            ("is_child_count", 6, 4, 1, 1),
            ("is_international", 6, 3, 3, 0),
            ("dep_hour", 6, 0, 0, 6),
        ],
    ),
    "feed_lateness": (
        "table_name = 'pnr_flight'",
        "days_late row_count landed_share",
        [(0, 6, 0.75), (3, 2, 1.0)],
    ),
    "feature_signal_audit": (
        "feature IN ('load_factor', 'stroller_rate')",
        "*",
        [
            (
                "load_factor",
                6,
                4,
                0.0,
                0.4,
                0.1,
                pstdev(LOADS),
                False,
                correlation(LOADS, LATE),
            ),
            ("stroller_rate", 6, 6, 0.0, 0.0, 0.0, 0.0, True, None),
        ],
    ),
    "load_factor_summary": (
        "true",
        "*",
        [(6, 0.1, 0.0, 0.35, correlation(LOADS, DELAYS), correlation(LOADS, LATE))],
    ),
    "station_delay_summary": (
        "true",
        "*",
        [
            (
                "AAA",
                4,
                11.25,
                0.5,
                3,
                0.125,
                0.15,
                0.1,
                0.37,
                7 / 11,
                1 / math.sqrt(11),
            ),
            ("DDD", 2, 0.0, 0.0, 0, 0.0, 0.0, 0.0, 0.0, None, None),
        ],
    ),
    "tight_turns_by_day": (
        "true",
        "*",
        [(MONDAY, 5, 3), (MONDAY + timedelta(1), 1, 0)],
    ),
    "load_delay_points": (
        "true",
        "*",
        [(0.4, 30.0, 1), (0.2, 0.0, 1), (0.0, 15.0, 1), (0.0, 0.0, 3)],
    ),
    "transfer_density_by_class": (
        "point_number = 99",
        "is_high_delay flight_count mean_ratio grid_ratio density",
        [
            (
                True,
                2,
                0.25,
                0.5,
                mean(map(NormalDist(0.5, 0.125**0.5 * 2**-0.2).pdf, [0, 0.5])),
            ),
            (False, 4, 0.0, 0.0, None),
        ],
    ),
    "daily_zscores": (
        "flight_row IN (1, 6)",
        "flight_row risk_z risk_z_population",
        [(1, z(0.8, SCORES), z(0.8, SCORES, pstdev)), (6, 0.0, 0.0)],
    ),
    "station_daily_triage": (
        "true",
        "flight_row risk_z daily_rank daily_class",
        [
            (1, z(4 / 5, SCORES[:3]), 1, "Difficult"),
            (2, z(2 / 3, SCORES[:3]), 2, "Medium"),
            (3, z(1 / 2, SCORES[:3]), 3, "Easy"),
            (4, 0.5**0.5, 1, "Difficult"),
            (5, -(0.5**0.5), 2, "Easy"),
            (6, 0.0, 1, "Medium"),
        ],
    ),
    "band_quantile_sweep": (
        "low_percent + high_percent = 90",
        "*",
        [
            (10, 80, (1 / 17 + 1 / 9) / 2, 2 / 3, 1, 4, 1),
            (20, 70, 1 / 9, (1 / 2 + 2 / 3) / 2, 2, 2, 2),
            (30, 60, (1 / 9 + 1 / 3) / 2, 1 / 2, 2, 2, 2),
        ],
    ),
    "calibration_table": (
        "bin_number IN (1, 5, 6)",
        "*",
        [(1, 1, 0, 1 / 17, 0.0), (5, 0, 0, None, None), (6, 1, 1, 0.5, 1.0)],
    ),
    "ops_playbook_routes": (
        "true",
        "*",
        [
            ("AAA", "BBB", 3, 1, 3, 1, 1, 1, (4 / 5 + 2 / 3 + 1 / 17) / 3),
            ("AAA", "CCC", 1, 0, 1, 0, 0, 0, 1 / 2),
            ("DDD", "CCC", 2, 0, 2, 0, 0, 0, 2 / 9),
        ],
    ),
    "class_driver_profile": (
        "true",
        "*",
        [
            ("Difficult", 8, 1, 0.25, -2.0, 0.5, 0.4, 0.25, 1.0),
            ("Medium", 8, 3, 0.75, 1.0, 0.0, 0.2 / 3, 0.0, 1 / 3),
            ("Easy", 9, 2, 1.0, 2.0, 0.0, 0.0, 0.0, 0.0),
        ],
    ),
    "watch_list_capture": (
        "top_percent IN (10, 30, 60, 100)",
        "*",
        [
            (10, 0, 0, None, 0.0),
            (30, 1, 1, 1.0, 0.5),
            (60, 3, 2, 2 / 3, 1.0),
            (100, 6, 2, 1 / 3, 1.0),
        ],
    ),
    "score_explanations": (
        "flight_row IN (1, 3, 5)",
        "flight_row raising_feature raising_effect lowering_feature lowering_effect",
        [
            (1, "sched_turn_slack", math.log(4), None, None),
            (3, None, None, None, None),
            (5, None, None, "sched_turn_slack", -math.log(8)),
        ],
    ),
    "input_drift": (
        "feature = 'sched_turn_slack'",
        "flight_count mean_value shift drifted",
        [(5, 0.2, 0.1, False), (1, 4.0, 2.0, True)],
    ),
    "history_delay_calendar": (
        "feature IN ('weekofyear', 'is_weekend', 'planned_hour')",
        "feature feature_value flight_count late_flights",
        [("weekofyear", 53, 2, 1), ("weekofyear", None, 1, 1)]
        + [("is_weekend", 1, 2, 1), ("is_weekend", 0, 1, 1)]
        + [("planned_hour", 9, 2, 1), ("planned_hour", 24, 1, 1)],
    ),
    "history_column_roles": (
        "column_name IN ('carrier', 'route_miles', 'received_at')",
        "*",
        [
            ("carrier", "categorical", True, 3, 2),
            ("route_miles", "numeric", False, 1, 1),
            ("received_at", "neither", False, 0, 0),
        ],
    ),
}


@pytest.fixture(scope="module")
def week(tmp_path_factory):
    def make_flight(row_id, flight_number, route, slack, **overrides):
        stations = dict(zip((ORIGIN, DESTINATION), route.split("-")))
        return flight(
            row_id,
            flight_number,
            scheduled_ground_time_minutes=40 + slack,
            **stations,
            **overrides
        )

    history_columns = ("fl_date", "crs_dep_time", "dep_delay", "carrier", "route_miles")
    tables = {
        "flights": [
            make_flight(1, 1, "AAA-BBB", -2, delay=30),
            make_flight(2, 2, "AAA-BBB", -1),
            make_flight(3, 3, "AAA-CCC", 0, delay=15),
            make_flight(4, 3, "DDD-CCC", 1, hour=9),
            make_flight(5, 5, "DDD-CCC", 3, hour=9),
            make_flight(6, 1, "AAA-BBB", 4, day=1),
        ],
        "pnr_flight": [
            *(side_row(1, is_child=flag) for flag in ("Y", " yes", "2", " ")),
            *[side_row(2, received_at=datetime(2024, 1, 4)), side_row(99)] * 2,
            side_row(1, day=None),
        ],
        "pnr_remarks": [side_row(1)],
        "bag_records": [
            side_row(1, bag_count=4, transfer_bag_count=2),
            side_row(2, bag_count=math.nan),
        ],
        "airports": [
            {"airport_row": 1, "station_code": "BBB", "iso_country_code": "USA"}
        ],
        "saved_model": [
            {
                "fold_id": 0,
                **make_fold_parameters(
                    weight_sched_turn_slack=-math.log(4), scale_sched_turn_slack=2.0
                ),
            }
        ],
        "flight_history": [
            dict(zip(history_columns, ("2021-01-03", "930", "15", "AX", 100.0))),
            dict(zip(history_columns, ("1/2/2021", "09:59", "n/a", "AX", math.nan))),
            dict(zip(history_columns, ("2021-02-30", "2400", "1.5e1", "ax", None))),
        ],
    }
    data_dir = tmp_path_factory.mktemp("week")
    for table_name, rows in tables.items():
        append_table_file(data_dir, table_name, rows)
    return data_dir


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(spark, week, name):
    condition, columns, expected = CASES[name]
    actual_df = (
        named_queries()[name](spark, week).filter(condition).select(*columns.split())
    )
    assert_same_rows(actual_df.collect(), expected)


def test_known_differences_between_model_and_warehouse_feature_tables(spark, tmp_path):
    flights = [
        flight(1, 1, total_seats=1),
        flight(2, None, **{DESTINATION: "CCC"}),
        flight(3, 3, total_seats=0, **{DESTINATION: "ZZZ", ACTUAL_TIME: None}),
        flight(4, 4, **{SCHEDULED_TIME: None}),
    ]
    bookings = [side_row(1, lap_child="2"), side_row(1, child_flag="Y"), side_row(None)]
    airports = [
        {"station_code": "BBB", "iso_country_code": "USA"},
        {"station_code": "CCC"},
    ]
    append_table_file(tmp_path, "flights", flights)
    append_table_file(tmp_path, "pnr_flight", bookings)
    append_table_file(tmp_path, "pnr_remarks", [side_row(1, day=None)])
    append_table_file(
        tmp_path, "bag_records", [side_row(1, bag_count=2.5), side_row(1, bags=3)]
    )
    append_table_file(
        tmp_path,
        "airports",
        [{"airport_row": n, **row} for n, row in enumerate(airports)],
    )

    model_rows, warehouse_rows = (
        {
            row.flight_row: row
            for row in named_queries()[name](spark, tmp_path).collect()
        }
        for name in ("feature_table", "feature_table_sql")
    )

    # Reason -> (flight_row, column, model table value, warehouse table value).
    differences = {
        "second column of a pair": (1, "is_child_count", 0, 1),
        "a flag of 2": (1, "lap_child_count", 2, 0),
        "undated remarks": (1, "ssr_count", 1, None),
        "bags": (1, "bags_total", 2, 5.5),
        "null keys": (2, "total_pax", 1, None),
        "no match": (3, "total_pax", 0, None),
        "ratio above 1": (1, "load_factor", 1, 2),
        "zero denominator": (3, "load_factor", 0, None),
        "USA": (1, "is_international", False, 1),
        "no country": (2, "is_international", True, 0),
        "unlisted airport": (3, "is_international", False, None),
        "no actual time": (3, "dep_delay_min", 0, None),
    }
    for reason, (row_id, column, *expected) in differences.items():
        assert [
            model_rows[row_id][column],
            warehouse_rows[row_id][column],
        ] == expected, reason
    assert warehouse_rows.keys() - model_rows.keys() == {4}
    assert model_rows[1].asDict().keys() - warehouse_rows[1].asDict().keys() == {
        "dep_date",
        "dow",
    }


def test_backtest_counts_only_records_received_by_each_flight_cutoff(spark, tmp_path):
    received_times = [
        datetime(2023, 12, 1),
        *(datetime(2024, 1, 1, 6, 0, s) for s in (0, 1, 1)),
    ]
    append_table_file(
        tmp_path, "flights", [flight(n, hour=hour) for n, hour in enumerate([0, 8, 23])]
    )
    append_table_file(
        tmp_path,
        "pnr_flight",
        [side_row(received_at=t) for t in [*received_times, datetime(2024, 1, 5)]],
    )
    append_table_file(
        tmp_path, "pnr_remarks", [side_row(day=None, received_at=received_times[0])]
    )
    append_table_file(
        tmp_path,
        "bag_records",
        [side_row(bag_count=2.5, received_at=received_times[2])],
    )
    append_table_file(
        tmp_path,
        "saved_model",
        [{"fold_id": 0, **make_fold_parameters(weight_load_factor=10 * math.log(2))}],
    )

    actual = named_queries()["point_in_time_backtest"](spark, tmp_path).collect()

    assert_same_rows(
        actual,
        [
            (0, MONDAY, datetime(2023, 12, 31, 22), 1, 0, 0, 2 / 3, 32 / 33, False),
            (1, MONDAY, datetime(2024, 1, 1, 6), 2, 0, 0, 4 / 5, 32 / 33, False),
            (2, MONDAY, datetime(2024, 1, 1, 21), 4, 0, 2, 16 / 17, 32 / 33, False),
        ],
    )
