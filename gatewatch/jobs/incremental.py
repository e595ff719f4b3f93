"""Incrementally update a stored feature table from weekly batches of incoming records."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    date_from_unix_date,
    expr,
    lit,
    trunc,
    unix_date,
)

from gatewatch.features.store import FeatureStore, to_ledger_entries, ledger_entries
from gatewatch.folders import FolderPath, join_path, exists
from gatewatch.operators.frames import stack
from gatewatch.operators.scratch import checkpoint, staged
from gatewatch.schemas import FEEDS
from gatewatch.sources.batch_table import BatchTable
from gatewatch.sources.inputs import read_input, read_inputs
from gatewatch.sources.tables import table_path

# Includes size and modification time, so a rewritten file is treated as a new one.
_FILE_VERSION_SQL = (
    "concat_ws(' ', _metadata.file_path, _metadata.file_size,"
    " unix_micros(_metadata.file_modification_time)) AS file"
)


def upsert_weekly_batches(
    spark: SparkSession,
    data_dir: FolderPath,
    store_dir: FolderPath,
    today: date | None = None,
) -> DataFrame:
    """Merge each Monday-to-Sunday week of ``received_at`` that has new rows, oldest first.

    The store tracks which weeks of which input files have been merged. When late rows arrive, their
    week is re-aggregated and replaces its previous contribution. The job can therefore run at any
    time, and a week's files need only be retained while late rows may still arrive. If ``today``
    is given, its week and any later ones are deferred. Returns the stored table.
    """
    store = FeatureStore(spark, store_dir, read_input(spark, data_dir, "airports"))
    merge_log = BatchTable(spark, join_path(store_dir, "merged_files"))
    pending_weeks_df = _find_pending_weeks(spark, data_dir, merge_log)
    # List the feeds after finding pending weeks, so no file is marked as merged without being read.
    feed_dfs = to_ledger_entries(read_inputs(spark, data_dir, FEEDS)).values()
    if today is not None:
        pending_weeks_df = pending_weeks_df.filter(
            col("period") < _week_start_epoch_day(lit(today))
        )
    weeks = sorted(
        week for (week,) in pending_weeks_df.select("period").distinct().collect()
    )
    if not weeks:
        return store.read()

    # Scan the inputs once for all pending weeks. Pre-aggregate each feed before the union widens it.
    received_at = col("received_at")
    is_pending = (
        received_at >= date_from_unix_date(lit(weeks[0]))
    ) & _week_start_epoch_day(received_at).isin(weeks)
    pending_feed_dfs = (
        df.filter(is_pending).withColumn("period", _week_start_epoch_day(received_at))
        for df in feed_dfs
    )
    with staged(
        ledger_entries(stack(map(ledger_entries, pending_feed_dfs))), "period"
    ) as pending_entries_df:
        for week in weeks:
            batch_id = store.next_batch()
            store.merge(batch_id, pending_entries_df.filter(col("period") == week))
            merge_log.apply(batch_id, pending_weeks_df.filter(col("period") == week))
    return store.read()


def _find_pending_weeks(
    spark: SparkSession, data_dir: FolderPath, merge_log: BatchTable
) -> DataFrame:
    """Find unmerged ``file`` and ``period`` pairs. Files whose last week is merged are not read."""
    table_paths = [
        path for name in FEEDS if exists(spark, path := table_path(data_dir, name))
    ]
    listing_df = spark.read.load(
        table_paths, format="binaryFile", recursiveFileLookup=True
    )
    files_df = listing_df.selectExpr("path", _FILE_VERSION_SQL)
    merged_df = None if merge_log.last_batch() is None else merge_log.read()
    if merged_df is not None:
        files_df = files_df.join(
            merged_df.filter("period = last_period"), "file", "left_anti"
        )
    file_paths = [path for (path,) in files_df.select("path").collect()]
    file_weeks_df = (
        spark.read.schema("received_at timestamp_ntz")
        .parquet(*file_paths)
        .select(
            expr(_FILE_VERSION_SQL),
            _week_start_epoch_day(col("received_at")).alias("period"),
        )
        .groupBy("file")
        .agg(collect_set("period").alias("periods"))
        .selectExpr(
            "file", "explode(periods) AS period", "array_max(periods) AS last_period"
        )
    )
    return checkpoint(
        file_weeks_df
        if merged_df is None
        else file_weeks_df.join(merged_df, ["file", "period"], "left_anti")
    )


def _week_start_epoch_day(timestamp: Column) -> Column:
    """Return the Monday of the timestamp's week, as days since the Unix epoch."""
    return unix_date(trunc(timestamp.cast("date"), "week"))
