"""Test point-in-time features for synthetic flights as of their cutoff times."""

import random
from datetime import datetime, timedelta

import pytest

from gatewatch.model.backtest import (
    MAX_INLINE_CUTOFFS,
    backtest,
    build_point_in_time_features,
)
from gatewatch.model.risk_model import RiskModel
from gatewatch.schemas import SCHEDULED_TIME, SIDE_TABLES
from gatewatch.sources.inputs import read_inputs
from tests.metrics import records_moved
from tests.tables import flight, make_fold_parameters, append_table_file, side_row

MIDNIGHT = datetime(2024, 1, 1)
COMPARED_COLUMNS = ("flight_row", "cutoff_at", "total_pax", "ssr_count", "bags_total")


def prepare_inputs(spark, directory, **tables):
    for name, rows in tables.items():
        append_table_file(directory, name, rows)
    return read_inputs(spark, directory)


def compute_expected_counts(
    flight_record: dict, side_tables: dict, lead_minutes: int
) -> tuple:
    scheduled = flight_record[SCHEDULED_TIME]
    flight_key = (
        flight_record["company_id"],
        flight_record["flight_number"],
        scheduled.date(),
    )
    cutoff = scheduled - timedelta(minutes=lead_minutes)

    def matches_as_of_cutoff(row: dict) -> bool:
        row_key = (row["company_id"], row["flight_number"], row["flight_day"])
        return row_key == flight_key and (row["received_at"] or datetime.max) <= cutoff

    bookings, remarks, bags = (
        list(filter(matches_as_of_cutoff, side_tables[name])) for name in SIDE_TABLES
    )
    bags_total = round(sum(row["bag_count"] or 0 for row in bags))
    return flight_record["flight_row"], cutoff, len(bookings), len(remarks), bags_total


@pytest.mark.parametrize("lead_minutes", [120, 0, 1_500])
def test_counts_match_brute_force_with_duplicate_and_null_join_keys(
    spark, tmp_path, many_tasks, lead_minutes
):
    rng = random.Random(lead_minutes)
    hours_by_number = {
        None: [6, 18],
        1: [0, 8, 8, 9, 23],
        2: [12],
        3: [7, 7],
        4: [10, 20],
    }
    departures = [
        (number, hour) for number, hours in hours_by_number.items() for hour in hours
    ]
    flights = [
        flight(row, number, hour=hour) for row, (number, hour) in enumerate(departures)
    ]
    flights += [
        flights[3],
        flight(20, company_id=None),
        flight(21, day=1),
        flight(22, number=5),
    ]
    flights += [
        flight(40 + hour, number=6, hour=hour) for hour in range(2 * MAX_INLINE_CUTOFFS)
    ]

    def random_side_row() -> dict:
        received_offset = timedelta(
            hours=rng.randrange(-30, 50), microseconds=rng.randrange(2)
        )
        return side_row(
            number=rng.choice([None, 1, 2, 3, 6, 9]),
            day=rng.choice([None, 0, 0, 1]),
            company_id=rng.choice([None, "AX", "AX"]),
            received_at=MIDNIGHT + received_offset if rng.random() < 0.95 else None,
            bag_count=rng.choice([None, -1, 0.5, 2]),
        )

    side_tables = {
        name: [random_side_row() for _ in range(1_500)] for name in SIDE_TABLES
    }
    excluded_flights = [flight(None, hour=15), flight(30, **{SCHEDULED_TIME: None})]
    inputs = prepare_inputs(
        spark, tmp_path, flights=flights + excluded_flights, **side_tables
    )

    features_df = build_point_in_time_features(inputs, lead_minutes)

    expected = [
        compute_expected_counts(flight_record, side_tables, lead_minutes)
        for flight_record in flights
    ]
    assert sorted(features_df.select(*COMPARED_COLUMNS).collect()) == sorted(expected)


@pytest.mark.parametrize(("copies", "rows"), [(0, 0), (2, 4)])
def test_duplicate_ids_fan_out_with_zero_counts_when_side_tables_are_empty(
    spark, tmp_path, copies, rows
):
    inputs = prepare_inputs(spark, tmp_path, flights=[flight(1)] * copies)
    result = backtest(RiskModel({0: make_fold_parameters()}), inputs)
    assert (
        result.select(*COMPARED_COLUMNS).collect()
        == [(1, datetime(2024, 1, 1, 6), 0, 0, 0)] * rows
    )


@pytest.mark.parametrize("hours", [[8], [3, 8, 15]])
def test_bag_records_received_on_flight_day_are_shuffled_once(spark, tmp_path, hours):
    bags = [
        side_row(
            number=n % 10, bag_count=1, received_at=MIDNIGHT + timedelta(seconds=10 * n)
        )
        for n in range(5_000)
    ]
    flights = [
        flight(24 * n + hour, number=n, hour=hour) for n in range(10) for hour in hours
    ]
    inputs = prepare_inputs(spark, tmp_path, flights=flights, bag_records=bags)
    with records_moved(spark) as record_counts:
        feature_rows = build_point_in_time_features(inputs, 120).collect()
    assert sum(row.bags_total for row in feature_rows) == sum(
        (hour - 2) * 360 + 1 for hour in hours
    )
    assert record_counts["shuffled"] < 1.1 * len(bags)
