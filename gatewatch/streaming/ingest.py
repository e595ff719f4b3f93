"""Ingest raw CSV lines as they arrive and quarantine malformed ones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, map_from_arrays, when

from gatewatch.extracts.scan import pad_fields_to_header, split_lines
from gatewatch.folders import FolderPath, join_path
from gatewatch.functions.csv_text import deduplicate_column_names, with_header_names
from gatewatch.operators.frames import named
from gatewatch.operators.joins import join_lookup
from gatewatch.operators.scratch import checkpoint
from gatewatch.sources.tables import read_table
from gatewatch.streaming.feeds import Feeds

_FILE_KEY = ("file_id", "delivery", "dataset")


def ingest_lines(feeds: Feeds, out_dir: FolderPath) -> DataFrame:
    """Append lines from known files to the ``lines`` table and return the full table.

    The ``status=accepted`` partition stores each line's ``fields`` keyed by column name,
    ``status=quarantined`` stores the raw text of malformed lines, and ``status=empty`` stores only
    the position of empty lines. A single sink commits all three partitions together.
    """
    files_df = read_table(feeds.spark, feeds.data_dir, "extract_files")
    field_keys = deduplicate_column_names(col("column_names")).alias("keys")
    headers_df = with_header_names(files_df, "header_line").select(
        *_FILE_KEY, "column_names", field_keys
    )
    joined_df = join_lookup(
        feeds.read("extract_lines"), checkpoint(headers_df), ["file_id"], ["line_id"]
    )
    status = (
        when(col("line_text") == "", "empty")
        .when(col("accepted"), "accepted")
        .otherwise("quarantined")
    )
    lines_df = split_lines(joined_df.filter("column_names IS NOT NULL")).select(
        "line_id",
        *_FILE_KEY,
        *named(
            fields=when(
                status == "accepted", map_from_arrays("keys", pad_fields_to_header())
            ),
            line_text=when(status == "quarantined", col("line_text")),
            status=status,
        ),
    )
    path = join_path(out_dir, "lines")
    writer = (
        lines_df.writeStream.format("parquet")
        .partitionBy("status")
        .option("path", path)
    )
    feeds.run(writer, out_dir)
    return feeds.spark.read.schema(lines_df.schema).parquet(path)


def ingest_summary(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Count the accepted, rejected and empty lines stored for each file."""
    status = col("status")
    counts_df = lines_df.groupBy("file_id").agg(
        *named(
            accepted_lines=count_if(status == "accepted"),
            rejected_lines=count_if(status == "quarantined"),
            empty_lines=count_if(status == "empty"),
        )
    )
    return files_df.select(*_FILE_KEY).join(counts_df, "file_id", "left").fillna(0)
