"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from gatewatch import build_feature_table
from gatewatch.plans import (
    checks,
    exploration,
    extracts,
    features,
    history,
    modelling,
    triage,
)
from gatewatch.sources.inputs import read_inputs


def get_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def find_table_scans(table: str, plan: str) -> list[str]:
    return [node for node in plan.split("\n\n") if f"/{table}.parquet" in node]


@pytest.mark.parametrize(
    "query",
    [
        modelling.predict_probability,
        features.feature_table_sql,
        extracts.extract_request_counts,
        history.history_feature_bundle,
        exploration.transfer_density_by_class,
        checks.check_all_exports,
    ],
)
def test_plan_has_no_python_udfs_cross_joins_or_windows(spark, tiny_dir, capsys, query):
    plan = get_plan(query(spark, tiny_dir), capsys)
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|Window", plan)


def test_bookings_use_single_pruned_scan_and_partial_aggregation(
    spark, tiny_dir, capsys
):
    load_factor_df = build_feature_table(**read_inputs(spark, tiny_dir)).select(
        "load_factor"
    )
    plan = get_plan(load_factor_df, capsys)
    (scan,) = find_table_scans("pnr_flight", plan)
    assert "PushedFilters: [IsNotNull(scheduled_departure_date_local)]" in scan
    assert "is_child" not in scan and "record_locator" not in scan
    assert "partial_sum" in plan


def test_delay_summary_scans_only_required_tables(spark, tiny_dir, capsys):
    plan = get_plan(exploration.delay_summary(spark, tiny_dir), capsys)
    assert find_table_scans("bag_records", plan) and not find_table_scans(
        "pnr_flight", plan
    )


def test_extract_pushes_down_file_id_filter(spark, tiny_dir, capsys):
    (scan,) = find_table_scans(
        "extract_lines", get_plan(extracts.extract_flights(spark, tiny_dir), capsys)
    )
    assert "In(file_id" in scan


def test_daily_top_n_applies_partial_limit_before_shuffle(spark, tiny_dir, capsys):
    plan = get_plan(triage.top_difficult_per_day(spark, tiny_dir), capsys)
    assert re.search(r"row_number\(\), 5, Partial", plan)
