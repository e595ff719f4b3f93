"""Tests for raw delivery job outputs. Data is synthetic, and malformed lines are intentional."""

from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import udf

from gatewatch import RiskModel
from gatewatch.extracts import scan
from gatewatch.extracts.features import DeliveryFeatures
from gatewatch.extracts.scan import Extracts
from gatewatch.jobs.bundle_loading import load_bundles, read_loaded_table
from gatewatch.jobs.deliveries import score_deliveries, write_delivery_features
from gatewatch.operators import joins
from gatewatch.schemas import DESTINATION, EXPORT_COLUMNS, FLIGHT_KEY_TYPES, ORIGIN
from tests.tables import (
    make_fold_parameters,
    make_df,
    read,
    read_csv_parts,
    read_text_parts,
)


def extracts(spark, files: dict[tuple[str, str], list[str]]) -> Extracts:
    headers = [
        (file_id, *key, lines[0]) for file_id, (key, lines) in enumerate(files.items())
    ]
    data_lines = [
        (file_id, text)
        for file_id, lines in enumerate(files.values())
        for text in lines[1:]
    ]
    return Extracts(
        make_df(
            spark,
            "file_id bigint, delivery string, dataset string, header_line string",
            headers,
        ),
        make_df(
            spark,
            "line_id bigint, file_id bigint, line_text string",
            [(line_id, *line) for line_id, line in enumerate(data_lines)],
        ),
    )


def test_loads_files_as_typed_tables_and_overwrites_on_rerun(spark, tmp_path):
    flights = [
        "Flight Number,Actual Departure Datetime Local,delivery",
        "0101,3/4/2025 08:05,x",
        *["7,soon"] * 3,
        "12D",
        '"broken',
    ]
    files = {
        ("a/b", "flights"): flights,
        ("twin", "flights"): flights[:2],
        ("twin", "airports"): ["iata"],
        ("refused", "airports"): ["iata", "AAA"],
    }
    load_bundles(extracts(spark, {("gone", "flights"): flights}), tmp_path)
    load_bundles(extracts(spark, files), tmp_path)

    df = read_loaded_table(spark, tmp_path, "a/b", "flights")
    source_columns = ["flight_number", "actual_departure_datetime_local", "delivery"]
    assert set(df.columns) == {*source_columns, *FLIGHT_KEY_TYPES}
    assert df.select(source_columns).orderBy("flight_number").collect() == [
        (None, None, None),
        *[(7, None, None)] * 3,
        (101, datetime(2025, 3, 4, 8, 5), "x"),
    ]
    assert read_loaded_table(spark, tmp_path, "twin", "flights").count() == 1
    assert read_loaded_table(spark, tmp_path, "twin", "airports").isEmpty()
    rejected = read(tmp_path, "rejected_lines").select(
        ["delivery", "line_id", "line_text"]
    )
    assert rejected.to_pylist() == [
        {"delivery": "a/b", "line_id": 5, "line_text": '"broken'}
    ]
    assert not (tmp_path / "loaded.parquet/file__delivery=gone").exists()
    with pytest.raises(LookupError):
        read_loaded_table(spark, tmp_path, "refused", "airports")


def test_batches_writes_across_schemas_preserving_names_and_precision(
    spark, tmp_path, monkeypatch
):
    ids = [10**17 + 1, -(10**17) - 1]
    lines = [f"{number},x" for number in ids]
    files = {(f"d{n}", "flights"): [f"dataset,own{n}", *lines] for n in range(100)}
    files["other", "flights"] = ["dataset,file_id", "0.5,7"]
    written_paths = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        written_paths.append(path)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)

    load_bundles(extracts(spark, files), tmp_path)

    assert written_paths.count(f"{tmp_path}/loaded.parquet") == 3
    df = read_loaded_table(spark, tmp_path, "d42", "flights").drop(*FLIGHT_KEY_TYPES)
    assert df.columns == ["dataset", "own42"] and set(df.collect()) == {
        (i, "x") for i in ids
    }
    other_df = read_loaded_table(spark, tmp_path, "other", "flights")
    assert other_df.select("dataset", "file_id").collect() == [(0.5, 7)]


def test_features_scan_lines_once_when_file_count_exceeds_listing_limit(
    spark, tmp_path
):
    dated = ["flight_date", "2025-03-04"]
    undated = ["note", "x", "y"]
    datasets = {"flights": dated, "pnr_flight": dated, "pnr_remarks": undated}
    source = extracts(
        spark,
        {("a", name): lines for name, lines in datasets.items()}
        | {(f"d{n}", "bag_records"): dated for n in range(scan.MAX_LISTED_FILES + 1)},
    )
    lines_read = spark.sparkContext.accumulator(0)
    count_line_udf = udf(
        lambda _: lines_read.add(1) or True, "boolean"
    ).asNondeterministic()
    instrumented_source = Extracts(
        source.files, source.lines.filter(count_line_udf("line_id"))
    )

    features = write_delivery_features(instrumented_source, tmp_path)

    assert features.select("total_pax", "ssr_count").collect() == [(1, 2)]
    assert lines_read.value == source.lines.count()


def test_writes_features_partitioned_by_delivery_with_notes(spark, tmp_path):
    lines = ["flight_date", "2025-03-04"]
    files = {
        ("a", "flights"): lines,
        ("b", "flights"): lines,
        ("b", "bag_records"): lines,
    }
    features = write_delivery_features(extracts(spark, files), tmp_path)

    assert dict(features.select("delivery", "bags_total").collect()) == {"a": 0, "b": 1}
    assert len(list((tmp_path / "features.parquet").glob("delivery=*"))) == 2
    notes = read_text_parts(tmp_path / "notes")
    assert (
        notes == sorted(set(notes))
        and len(notes) == 10
        and "a/bag_records: no file" in notes
    )


def test_failed_delivery_does_not_block_other_exports(spark, tmp_path, many_tasks):
    header = (
        f"company_id,flight_number,{ORIGIN},{DESTINATION},flight_date,min_turn_minutes"
    )
    varied_lines = [
        f"AX,{n},AAA,BBB,2025-03-0{1 + n % 3},{n * 17 % 200}" for n in range(200)
    ]
    files = {
        ("varied", "flights"): [header, ",1,AAA,BBB,2025-03-01,0", *varied_lines],
        ("alike", "flights"): [header, *[varied_lines[0]] * 20],
    }
    model = RiskModel({0: make_fold_parameters(weight_sched_turn_slack=0.01)})

    flights = score_deliveries(extracts(spark, files), model, tmp_path)

    export_status = dict(flights.select("delivery", "exported").collect())
    assert export_status == {"varied": True, "alike": False}
    assert [path.name for path in (tmp_path / "exports").glob("delivery=*")] == [
        "delivery=varied"
    ]
    export_pdf = read_csv_parts(tmp_path / "exports/delivery=varied")
    sort_keys = list(zip(export_pdf.dep_date, export_pdf.daily_rank.astype(int)))
    assert (
        tuple(export_pdf.columns) == EXPORT_COLUMNS
        and len(sort_keys) == 200
        and sort_keys == sorted(sort_keys)
    )
    assert read(tmp_path, "set_aside")["line_id"].to_pylist() == [0]


def test_totals_are_correct_above_listing_and_broadcast_limits(
    spark, monkeypatch, many_tasks
):
    monkeypatch.setattr(scan, "MAX_LISTED_FILES", 1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    lines = ["dep_date,bags", *["2025-03-04,2", "2025-03-04,3"] * joins.HOT_KEY_ROWS]
    files = {
        ("a", "bag_records"): lines,
        ("b", "bag_records"): lines[:2],
        ("a", "flights"): lines,
    }
    totals = DeliveryFeatures(extracts(spark, files)).bag_totals()
    bags_by_delivery = dict(totals.select("delivery", "bags_total").collect())
    assert bags_by_delivery == {"a": 5 * joins.HOT_KEY_ROWS, "b": 2}
