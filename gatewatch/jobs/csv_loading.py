"""Convert a directory of CSV inputs to typed Parquet tables and profile every column."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, length, lit, struct

from gatewatch.folders import FolderPath
from gatewatch.functions.arithmetic import seconds_between
from gatewatch.operators.frames import (
    ensure_columns,
    create_local_table,
    named,
    explode_structs,
    run_concurrently,
    stack,
)
from gatewatch.schemas import (
    ACTUAL_TIME,
    FLIGHT_KEY_TYPES,
    SCHEDULED_TIME,
    offset_column,
)
from gatewatch.session import compilable_methods, halved_tasks
from gatewatch.sources.csv_files import INFERRED_SPARK_TYPES, CsvTable, read_csv_table
from gatewatch.sources.inputs import Inputs, find_inputs
from gatewatch.sources.notes import write_input_report, is_undated
from gatewatch.sources.tables import write_table

_DEPARTURE_TIME_COLUMNS = (SCHEDULED_TIME, ACTUAL_TIME)
_SPARK_TYPE_NAMES = {
    spark_type: inferred_type
    for inferred_type, spark_type in INFERRED_SPARK_TYPES.items()
}
_REPORT_SCHEMA = (
    "table_name string, column_name string, column_type string, row_count bigint, "
    "filled_rows bigint, distinct_values bigint, value_sum double"
)


def load_csv_folder(
    spark: SparkSession,
    data_dir: FolderPath,
    out_dir: FolderPath,
    keep_acronyms: bool = False,
) -> DataFrame:
    """Write each CSV input as a table with an inferred schema; only flights are required.

    Missing flight key columns are added as nulls. Malformed records go to ``rejected_records``,
    and ``notes`` lists missing or unusable data. Returns one row per stored column with its type,
    non-null count, distinct count and control total, for reconciliation against the source.
    """
    paths = find_inputs(spark, data_dir, ["flights"], suffix=".csv")

    def load_table(name: str) -> tuple[CsvTable, DataFrame | None]:
        type_overrides = dict.fromkeys(
            _DEPARTURE_TIME_COLUMNS if name == "flights" else (), "timestamp_ntz"
        )
        csv_table = read_csv_table(
            spark, paths[name], type_overrides, keep_acronyms=keep_acronyms
        )
        output_df = ensure_columns(
            csv_table.rows, FLIGHT_KEY_TYPES if name == "flights" else {}
        )
        if not output_df.columns:
            return csv_table, None
        stored_df = write_table(output_df, out_dir, name)
        return (
            CsvTable(stored_df.select(*csv_table.rows.columns), csv_table.rejected),
            stored_df,
        )

    with compilable_methods(spark):
        csv_tables, written_dfs = zip(
            *run_concurrently(spark, (partial(load_table, name) for name in paths))
        )
    inputs = Inputs(dict(zip(paths, csv_tables)))
    stored_tables = {name: df for name, df in zip(paths, written_dfs) if df is not None}
    # Use smaller tasks: each keeps its distinct cells in memory, which are large for its input size.
    with halved_tasks(spark):
        profile_jobs = (
            partial(_profile_table, stored_tables[name], name, inputs[name].columns)
            for name in stored_tables
        )
        reports, undated_counts = zip(*run_concurrently(spark, profile_jobs))
    write_input_report(inputs, out_dir, dict(zip(stored_tables, undated_counts)))
    return stack(reports)


def _profile_table(
    stored: DataFrame, table_name: str, own_columns: list[str]
) -> tuple[DataFrame, int]:
    """Compute a table's column profile and undated row count in a single scan."""
    undated_flag = is_undated(stored.select(*own_columns), table_name)
    stored = stored.drop(*map(offset_column, _DEPARTURE_TIME_COLUMNS))
    # The flag is never null, so its non-null count is the row count and its sum the undated count.
    flagged_df = stored.withColumn("_undated", undated_flag.cast("bigint"))
    *column_stats, (row_count, _, undated_count) = _compute_column_stats(flagged_df)
    report_rows = [
        (
            table_name,
            name,
            _SPARK_TYPE_NAMES[dtype] if name in own_columns else "added",
            row_count,
            *stats,
        )
        for (name, dtype), stats in zip(stored.dtypes, column_stats, strict=True)
    ]
    return create_local_table(stored.sparkSession, report_rows, _REPORT_SCHEMA).fillna(
        0
    ), int(undated_count)


def _compute_column_stats(stored: DataFrame) -> list[tuple[int, int, float]]:
    """Return each column's non-null count, distinct count and control total, in column order.

    Values are grouped first, so each distinct value is evaluated once. Each cell is unpivoted to a
    struct with one field per data type and populates only its own, so no value needs casting.
    """
    dtypes = sorted({dtype for _, dtype in stored.dtypes})
    null_fields = {dtype: lit(None).cast(dtype) for dtype in dtypes}
    cell_structs = [
        struct(*named(index=lit(index), **(null_fields | {dtype: col(name)})))
        for index, (name, dtype) in enumerate(stored.dtypes)
    ]
    control_value = coalesce(
        *(_control_total_value(col(dtype), dtype).cast("double") for dtype in dtypes)
    )
    stats_df = (
        stored.select(explode_structs(cell_structs))
        .dropna("all", subset=dtypes)
        .groupBy("index", *dtypes)
        .count()
        .groupBy("index")
        .agg(F.sum("count"), count("*"), F.sum(control_value * col("count")))
    )
    stats_by_index = {row[0]: row[1:] for row in stats_df.collect()}
    return [
        stats_by_index.get(index, (0, 0, 0.0)) for index in range(len(cell_structs))
    ]


def _control_total_value(value: Column, dtype: str) -> Column:
    """Return the value to sum for a control total: string length, epoch seconds or the number."""
    if dtype == "string":
        return length(value)
    if dtype in ("date", "timestamp_ntz"):
        return seconds_between(
            expr("TIMESTAMP_NTZ '1970-01-01'"), value.cast("timestamp_ntz")
        )
    return value
