"""Load raw deliveries into typed tables, one per file, each with its file's own schema."""

from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import (
    array_except,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    desc,
    explode,
    expr,
    get,
    inline,
    lit,
    mode,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from gatewatch.extracts.scan import Extracts
from gatewatch.folders import FolderPath
from gatewatch.functions import parsing
from gatewatch.functions.csv_text import deduplicate_column_names, unquote
from gatewatch.operators.frames import ensure_columns, pages, run_concurrently
from gatewatch.operators.joins import join_group_summary
from gatewatch.operators.scratch import checkpoint, staged
from gatewatch.schemas import ACTUAL_TIME, FLIGHT_KEY_TYPES, SCHEDULED_TIME, to_ddl
from gatewatch.sources.csv_files import INFERRED_SPARK_TYPES
from gatewatch.sources.tables import table_path, write_table

# Files share a write if they differ only in which of the N most common columns they have.
MAX_SHARED_COLUMNS = 200

_FILE_KEY = ("delivery", "dataset", "file_id")
# Normalized names never contain a double underscore, so source columns cannot collide with these.
_PARTITION_COLUMNS = {
    "delivery": "file__delivery",
    "dataset": "file__dataset",
    "file_id": "file__id",
}

_INFERRED_TYPES = ("number", "timestamp", "text")
_PARSERS = {
    "integer": parsing.as_whole_number,
    "number": parsing.as_number,
    "timestamp": parsing.as_wall_clock,
    "text": lambda text: text,
}


def load_bundles(extracts: Extracts, out_dir: FolderPath) -> DataFrame:
    """Load every delivery that has a flights file, and return a report on all five datasets.

    Overwrites ``loaded`` (partitioned by file; see :func:`read_loaded_table`), ``loaded_columns``,
    ``rejected_lines`` and ``load_report``. Integer-only numeric columns are stored as ``bigint``.

    A write can only have one schema, so the split lines are first staged and partitioned by layout
    (a schema shared by many files). Each layout's write then reads only its own partition.
    """
    deliveries_with_flights = extracts.files.filter("dataset = 'flights'").select(
        "delivery"
    )
    loadable_extracts = extracts.narrowed_to(
        extracts.files.join(deliveries_with_flights, "delivery", "left_semi")
    )
    files_df = checkpoint(
        _assign_layouts(checkpoint(_infer_file_schemas(loadable_extracts)))
    )
    fields = transform("places", lambda position: unquote(get("pieces", position)))
    lines_df = loadable_extracts.split(
        files_df.select(*_FILE_KEY, "column_names", "layout", "places")
    ).select(
        *_FILE_KEY,
        "line_id",
        expr("if(accepted, layout, 'rejected') AS layout"),
        expr("if(accepted, NULL, line_text) AS line_text"),
        when(col("accepted"), fields).alias("fields"),
    )
    with staged(lines_df, "layout") as staged_df:
        malformed_df = staged_df.filter("layout = 'rejected'").drop("layout", "fields")
        rejected_df, *_ = run_concurrently(
            files_df.sparkSession,
            [
                lambda: write_table(malformed_df, out_dir, "rejected_lines"),
                lambda: write_table(
                    files_df.select(*_FILE_KEY, "columns"), out_dir, "loaded_columns"
                ),
                lambda: _write_typed_tables(staged_df, files_df, out_dir),
            ],
        )
    return write_table(
        _build_load_report(extracts, files_df, rejected_df), out_dir, "load_report"
    )


def read_loaded_table(
    spark: SparkSession, out_dir: FolderPath, delivery: str, dataset: str
) -> DataFrame:
    """Read one loaded file as a typed table. Raises ``LookupError`` if it was not loaded."""
    file_filter = (col("delivery") == delivery) & (col("dataset") == dataset)
    file_metadata = (
        spark.read.parquet(table_path(out_dir, "loaded_columns"))
        .filter(file_filter)
        .first()
    )
    if file_metadata is None:
        raise LookupError(f"No {dataset} table was loaded for delivery {delivery}")
    column_types = {
        name: INFERRED_SPARK_TYPES[inferred_type]
        for name, inferred_type in file_metadata.columns
    }
    reader = spark.read.schema(to_ddl({**column_types, "file__id": "bigint"}))
    df = reader.parquet(table_path(out_dir, "loaded")).filter(
        col("file__id") == file_metadata.file_id
    )
    return _ensure_key_columns(df.select(*column_types), dataset)


def _infer_file_schemas(extracts: Extracts) -> DataFrame:
    """Return each file's inferred ``columns`` (``name`` and ``kind``) and its summary counts."""
    is_departure_time_sql = (
        f"dataset = 'flights' AND column_name IN ('{SCHEDULED_TIME}', '{ACTUAL_TIME}')"
    )
    parsed_count_sql = (
        "CASE kind WHEN 'number' THEN number_count WHEN 'timestamp' THEN time_count END"
    )
    storage_type_sql = (
        "if(kind = 'number' AND whole_count = number_count, 'integer', kind)"
    )
    agg_exprs = (
        f"sort_array(collect_list(struct(column_position, {storage_type_sql} AS kind))).kind AS kinds",
        "max(row_count) AS row_count",
        *(
            f"int(count_if(kind = '{inferred_type}')) AS {inferred_type}_columns"
            for inferred_type in _INFERRED_TYPES
        ),
        f"sum(filled_rows - {parsed_count_sql}) AS nulled_values",
    )
    file_stats_df = (
        extracts.profile()
        .withColumn(
            "kind", expr(f"if({is_departure_time_sql}, 'timestamp', inferred_type)")
        )
        .groupBy("file_id")
        .agg(*map(expr, agg_exprs))
    )
    return (
        extracts.headers.join(file_stats_df, "file_id", "left")
        .withColumn("names", deduplicate_column_names(col("column_names")))
        .withColumn(
            "columns",
            expr("transform(names, (name, i) -> struct(name, kinds[i] kind))"),
        )
    )


def _assign_layouts(files_df: DataFrame) -> DataFrame:
    """Add each file's ``layout``, ``layout_columns`` and their positions in the file (``places``).

    A common column is shared only in its most frequent type. This ensures that files in a layout
    agree on every column's type, and bounds how many columns a layout adds to a file's own.
    """
    common_columns_df = (
        files_df.select("dataset", inline("columns"))
        .groupBy("dataset", "name")
        .agg(mode("kind", deterministic=True).alias("kind"), count("*").alias("files"))
        .orderBy(desc("files"), "dataset", "name")
        .limit(MAX_SHARED_COLUMNS)
        .groupBy("dataset")
        .agg(collect_list(struct("name", "kind")).alias("common"))
    )
    unshared_columns = sort_array(
        coalesce(array_except("columns", "common"), "columns")
    )
    files_df = join_group_summary(files_df, common_columns_df, ["dataset"])
    files_df = files_df.withColumn(
        "layout", sha2(concat("dataset", to_json(unshared_columns)), 256)
    )
    layouts_df = (
        files_df.select("layout", explode("columns"))
        .groupBy("layout")
        .agg(sort_array(collect_set("col")).alias("layout_columns"))
    )
    positions = expr(
        "transform(layout_columns, c -> int(array_position(names, c.name)) - 1)"
    )
    return (
        join_group_summary(files_df, layouts_df, ["layout"])
        .withColumn("places", positions)
        .drop("common")
    )


def _write_typed_tables(
    lines_df: DataFrame, files_df: DataFrame, out_dir: FolderPath
) -> None:
    lines_df, partition_cols = (
        lines_df.withColumnsRenamed(_PARTITION_COLUMNS),
        _PARTITION_COLUMNS.values(),
    )
    # Truncate the table first to remove stale partitions for files that no longer exist.
    write_table(
        lines_df.select(*partition_cols, "line_id").limit(0),
        out_dir,
        "loaded",
        *partition_cols,
    )

    def write_layout(layout: Row) -> None:
        typed_columns = (
            _PARSERS[inferred_type](get("fields", position)).alias(name)
            for position, (name, inferred_type) in enumerate(layout.layout_columns)
        )
        typed_df = lines_df.filter(col("layout") == layout.layout).select(
            *partition_cols, *typed_columns
        )
        writer = _ensure_key_columns(typed_df, layout.dataset).write.partitionBy(
            *partition_cols
        )
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.parquet(table_path(out_dir, "loaded"))

    layouts_df = (
        files_df.filter("row_count > 0")
        .select("layout", "dataset", "layout_columns")
        .distinct()
    )
    for page in pages(layouts_df, "layout"):
        run_concurrently(
            files_df.sparkSession, (partial(write_layout, layout) for layout in page)
        )


def _ensure_key_columns(df: DataFrame, dataset: str) -> DataFrame:
    return ensure_columns(df, FLIGHT_KEY_TYPES) if dataset == "flights" else df


def _build_load_report(
    extracts: Extracts, files_df: DataFrame, rejected_df: DataFrame
) -> DataFrame:
    has_file = col("file_id").isNotNull()
    is_flights = col("dataset") == "flights"
    has_flights = bool_or(has_file & is_flights).over(Window.partitionBy("delivery"))
    status = when(~has_flights, "refused").when(has_file, "loaded").otherwise("missing")
    missing_keys = array_except(lit(list(FLIGHT_KEY_TYPES)), "column_names")
    rejected_counts_df = rejected_df.groupBy("file_id").agg(
        count("*").alias("rejected_lines")
    )
    return (
        extracts.catalog()
        .join(files_df.drop("delivery", "dataset", "column_names"), "file_id", "left")
        .join(rejected_counts_df, "file_id", "left")
        .select(
            "delivery",
            "dataset",
            status.alias("status"),
            "row_count",
            "rejected_lines",
            *(f"{inferred_type}_columns" for inferred_type in _INFERRED_TYPES),
            "nulled_values",
            when(is_flights, array_size(missing_keys)).alias("added_key_columns"),
        )
        .fillna(0)
    )
