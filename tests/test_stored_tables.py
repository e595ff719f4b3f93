"""Tests for incrementally updated tables: batch upserts, streaming, failure recovery and replays."""

import random
from datetime import date, datetime
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from gatewatch.features import by_key
from gatewatch.features.store import FeatureStore, to_ledger_entries, ledger_entries
from gatewatch.jobs.incremental import upsert_weekly_batches
from gatewatch.operators import joins
from gatewatch.operators.frames import stack
from gatewatch.operators.scratch import staged
from gatewatch.plans import features, streams
from gatewatch.plans.definitions import load_sql_definition
from gatewatch.schemas import FEEDS, TABLE_TYPES
from gatewatch.sources.batch_table import FOLDERS_PER_COMPACTION, BatchTable
from gatewatch.streaming.feeds import Feeds
from gatewatch.streaming.totals import track_passenger_mix, track_transfer_alerts
from tests.comparing import assert_matches_sql
from tests.metrics import records_moved
from tests.tables import (
    flight,
    make_df,
    append_table_file,
    read,
    side_row,
    make_standard_table,
)

STREAM_SOURCES = {
    "stream_passenger_mix": ["pnr_flight"],
    "stream_transfer_bag_alerts": ["bag_records"],
    "stream_daily_delays": ["flights"],
    "stream_feature_table": FEEDS,
    "stream_score_flights": ["flights"],
    "stream_daily_top_risk": ["flights"],
    "stream_extract_ingest": ["extract_lines"],
}


def make_key_value_df(spark, *rows):
    return make_df(spark, "key string, value int", rows)


def test_batches_upsert_and_delete_by_key_across_compactions(spark, tmp_path):
    table = BatchTable(spark, tmp_path, ["key"], folders_per_merge=2)
    batches = [
        {"a": 1, None: 1, "b": 1},
        {None: 2},
        {"a": 0},
        {"b": 4},
        {"a": 5},
        {"b": 0},
    ]
    expected = {}
    for batch_id, changes in enumerate(batches):
        assert table.apply(
            batch_id,
            make_key_value_df(spark, *changes.items()),
            removed=col("value") == 0,
        )
        expected = {key: value for key, value in (expected | changes).items() if value}
        actual = BatchTable(spark, tmp_path, ["key"]).read().collect()
        assert dict(actual) == expected and len(actual) == len(expected)
    folders = {Path(file).parts[-3:-1] for file in table.read().inputFiles()}
    assert folders == {("level=2", "batch=3"), ("level=1", "batch=5")}


def test_writer_deletes_own_compacted_folders_and_lists_others_as_superseded(
    spark, tmp_path
):
    BatchTable(spark, tmp_path, folders_per_merge=3).apply(
        0, make_key_value_df(spark, ("a", 0))
    )
    table = BatchTable(spark, tmp_path, folders_per_merge=3)
    for batch_id in (1, 2, 3):
        table.apply(batch_id, make_key_value_df(spark, ("a", batch_id)))
    assert sorted(path.name for path in (tmp_path / "level=0").iterdir()) == [
        "batch=0",
        "batch=3",
    ]
    assert table.superseded_folders() == [f"{tmp_path}/level=0/batch=0"]
    assert sorted(row.value for row in table.read().collect()) == [0, 1, 2, 3]


def test_batches_are_idempotent_and_visible_only_after_commit(spark, tmp_path):
    table = BatchTable(spark, tmp_path)
    table.apply(1, make_key_value_df(spark, ("a", 1)))
    table.apply(2, make_key_value_df(spark, ("half", 2)))
    (tmp_path / "level=0/batch=2/_SUCCESS").unlink()
    table = BatchTable(spark, tmp_path)
    assert table.last_batch() == 1 and table.read().collect() == [("a", 1)]

    assert not table.apply(1, make_key_value_df(spark, ("again", 1)))
    assert table.apply(2, make_key_value_df(spark, ("a", 2)))
    assert sorted(table.read().collect()) == [("a", 1), ("a", 2)]
    assert not table.apply(0, make_key_value_df(spark, ("older", 0)))


def delete_last_commit(out_dir: Path) -> None:
    """Simulate a crash after the sink wrote the last micro-batch but before the checkpoint commit."""
    last_commit = max(
        (out_dir / "progress/commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAM_SOURCES)
def test_streams_handle_restart_and_out_of_order_data(spark, tiny_dir, tmp_path, name):
    data_dir = tmp_path / "data"
    out_dir = tmp_path / "out"
    run_stream = getattr(streams, name)
    late_rows = {}
    for index, table_name in enumerate(TABLE_TYPES):
        rows = read(tiny_dir, table_name)
        if table_name in STREAM_SOURCES[name]:
            rows = rows.take(random.Random(index).sample(range(len(rows)), len(rows)))
            initial_count = len(rows) * (index % 3 + 1) // 4
            rows, late_rows[table_name] = rows[:initial_count], rows[initial_count:]
        append_table_file(data_dir, table_name, rows)

    run_stream(spark, data_dir, out_dir)
    delete_last_commit(out_dir)
    for table_name, rows in late_rows.items():
        append_table_file(data_dir, table_name, rows)

    assert_matches_sql(
        run_stream(spark, data_dir, out_dir), load_sql_definition(name), tiny_dir
    )


def test_stream_with_many_micro_batches_reads_compacted_folders(spark, tmp_path):
    for index in range(FOLDERS_PER_COMPACTION + 2):
        append_table_file(
            tmp_path, "pnr_flight", [side_row(index % 3), side_row(None, is_child="Y")]
        )
    result_df = track_passenger_mix(
        Feeds(spark, tmp_path, files_per_batch=1), tmp_path / "out"
    )
    assert_matches_sql(result_df, load_sql_definition("passenger_mix"), tmp_path)
    assert len({Path(file).parent for file in result_df.inputFiles()}) == 3


def test_alert_is_retracted_when_ratio_drops_below_threshold(spark, tmp_path):
    def refresh_alerts():
        feeds = Feeds(spark, tmp_path, files_per_batch=1)
        alerts_df = track_transfer_alerts(feeds, tmp_path / "out")
        return dict(alerts_df.select("flight_number", "transfer_bag_ratio").collect())

    (tmp_path / "bag_records.parquet").mkdir()
    assert refresh_alerts() == {}
    append_table_file(
        tmp_path,
        "bag_records",
        [side_row(n, bag_count=4, transfer_bag_count=3) for n in (1, 2)],
    )
    assert refresh_alerts() == {1: 0.75, 2: 0.75}
    append_table_file(tmp_path, "bag_records", [side_row(1, bag_count=6)])
    append_table_file(tmp_path, "bag_records", [side_row(2, bag_count=2)])
    assert refresh_alerts() == {2: 0.5}


@pytest.mark.parametrize("limit", [joins.MAX_BROADCAST_BYTES, 0])
def test_ingest_maps_fields_to_header_and_quarantines_malformed_lines(
    spark, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    file_record = {
        "file_id": 1,
        "delivery": "a",
        "dataset": "airports",
        "header_line": "Iata,Country",
    }
    append_table_file(tmp_path, "extract_files", [file_record])
    lines = ["AAA", "too,many,fields"]
    append_table_file(
        tmp_path, "extract_lines", [{"file_id": 1, "line_text": line} for line in lines]
    )

    streams.stream_extract_ingest(spark, tmp_path, tmp_path / "out")

    ingested_df = spark.read.parquet(str(tmp_path / "out/lines")).orderBy("status")
    assert ingested_df.select("status", "fields", "line_text").collect() == [
        ("accepted", {"iata": "AAA", "country": None}, None),
        ("quarantined", None, "too,many,fields"),
    ]


def test_weekly_upsert_updates_existing_flights_and_resumes_after_interruption(
    spark, tmp_path, monkeypatch
):
    def received_in_week(week_number: int) -> dict:
        """Return `received_at` set to the last minute of a Monday-to-Sunday week of January 2024."""
        return {"received_at": datetime(2024, 1, 7 * week_number, 23, 59)}

    def run_upsert(**options) -> dict:
        rows = upsert_weekly_batches(
            spark, tmp_path, tmp_path / "store", **options
        ).collect()
        return {
            row.flight_row: (row.total_pax, row.last_received_at.day) for row in rows
        }

    append_table_file(
        tmp_path,
        "flights",
        [flight(1, 1, **received_in_week(1)), flight(2, 2, **received_in_week(2))],
    )
    append_table_file(
        tmp_path,
        "pnr_flight",
        [side_row(2, **received_in_week(1)), *[side_row(1, **received_in_week(3))] * 2],
    )
    assert run_upsert(today=date(2024, 1, 7)) == {}
    assert run_upsert(today=date(2024, 1, 8)) == {1: (0, 7)}

    original_apply = BatchTable.apply

    def fail_between_ledger_and_feature_writes(table, batch_id, df):
        if "last_received_at" in df.columns:
            raise InterruptedError
        return original_apply(table, batch_id, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BatchTable, "apply", fail_between_ledger_and_feature_writes)
        run_upsert()
    assert run_upsert() == run_upsert() == {1: (2, 21), 2: (1, 14)}


def test_late_arriving_rows_are_merged_into_partially_loaded_week(
    spark, tiny_dir, tmp_path
):
    data_dir = tmp_path / "data"
    out_dir = tmp_path / "out"
    late_rows = {}
    append_table_file(data_dir, "airports", read(tiny_dir, "airports"))
    for name in FEEDS:
        # The bag feed lags a week behind the other feeds, which are cut off on a Wednesday.
        before_cutoff = pc.field("received_at") < datetime(
            2025, 3, 5 if name == "bag_records" else 12
        )
        append_table_file(data_dir, name, read(tiny_dir, name).filter(before_cutoff))
        late_rows[name] = read(tiny_dir, name).filter(~before_cutoff)
    features.incremental_feature_upsert(spark, data_dir, out_dir)
    # Late bookings arrive in a rewrite of the existing file; the other feeds add new files.
    pq.write_table(
        read(tiny_dir, "pnr_flight"), data_dir / "pnr_flight.parquet/part-000.parquet"
    )
    for name in set(FEEDS) - {"pnr_flight"}:
        append_table_file(data_dir, name, late_rows[name])

    expected_sql = load_sql_definition("incremental_feature_upsert")
    assert_matches_sql(
        features.incremental_feature_upsert(spark, data_dir, out_dir),
        expected_sql,
        tiny_dir,
    )
    files_before_rerun = set(out_dir.rglob("*"))
    assert_matches_sql(
        features.incremental_feature_upsert(spark, data_dir, out_dir),
        expected_sql,
        tiny_dir,
    )
    assert set(out_dir.rglob("*")) == files_before_rerun


def test_small_batch_reads_and_shuffles_few_records_from_large_ledger(spark, tmp_path):
    store = FeatureStore(
        spark, tmp_path, make_standard_table(spark, "airports", []), folders_per_merge=3
    )

    def merge_batch(**feeds) -> None:
        entries_by_feed = to_ledger_entries(
            {
                name: make_standard_table(spark, name, feeds.get(name, []))
                for name in FEEDS
            }
        )
        batch_id = store.next_batch()
        store.merge(
            batch_id,
            ledger_entries(stack(entries_by_feed.values())).withColumn(
                "period", lit(batch_id)
            ),
        )

    for offset in range(3):
        merge_batch(flights=[flight(n, n, day=n % 4) for n in range(offset, 60_000, 3)])
    with records_moved(spark) as metrics:
        merge_batch(pnr_flight=[side_row(8, day=0), side_row(9, day=1)])

    rows_per_page = int(by_key.WRITE_OPTIONS["parquet.page.row.count.limit"])
    assert metrics["shuffled"] < 50 and 0 < metrics["read"] < 10 * rows_per_page
    assert sorted(
        row.flight_row for row in store.read().filter("total_pax = 1").collect()
    ) == [8, 9]


def test_staged_totals_are_pruned_to_batch_partitions_and_buckets(spark, capsys):
    totals_df = spark.range(40_000).selectExpr(
        "'AX' company_id",
        "id flight_number",
        "DATE '2024-01-01' + int(id % 4) flight_day",
    )
    with staged(
        by_key.cluster_by_flight_key(totals_df), "flight_day", **by_key.WRITE_OPTIONS
    ) as staged_df:
        filtered_df = by_key.filter_by_batch_keys(
            staged_df, totals_df.filter("flight_number = 5")
        )
        with records_moved(spark) as metrics:
            assert [row.flight_number for row in filtered_df.collect()] == [5]
        filtered_df.explain("formatted")
    assert metrics["shuffled"] == 0 and 0 < metrics["read"] <= 512
    assert "PartitionFilters: [isnotnull(flight_day" in capsys.readouterr().out
