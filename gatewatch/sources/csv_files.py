"""Read CSV files into typed tables with normalised column names, retaining rejected records."""

from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    col,
    collect_set,
    get,
    isnull,
    lit,
    min_by,
    posexplode,
    regexp_replace,
    rtrim,
    size,
    struct,
    when,
)

from gatewatch.folders import FolderPath
from gatewatch.functions import parsing
from gatewatch.functions.csv_text import (
    count_fields,
    deduplicate_column_names,
    split_values,
    with_header_names,
)
from gatewatch.operators.frames import with_pushdown_barrier
from gatewatch.operators.joins import join_group_summary
from gatewatch.operators.scratch import checkpoint
from gatewatch.schemas import ACTUAL_TIME, SCHEDULED_TIME, offset_column
from gatewatch.sources.csv_records import merge_multiline_records, has_unclosed_quote
from gatewatch.sources.tables import FILE_POSITION_COLUMNS, with_file_position

INFERRED_SPARK_TYPES = {
    "integer": "bigint",
    "number": "double",
    "timestamp": "timestamp_ntz",
    "text": "string",
}

_FILE, _BLOCK, _ROW = FILE_POSITION_COLUMNS


class CsvTable(NamedTuple):
    """The result of parsing CSV files. Each record is either accepted or rejected."""

    #: Accepted records, with the union of all header columns plus ``FILE_POSITION_COLUMNS``.
    placed: DataFrame
    #: Records with bad quoting or more fields than the header: ``file``, ``reason``, ``record``.
    rejected: DataFrame

    @property
    def rows(self) -> DataFrame:
        """The accepted records, without the file position columns."""
        return self.placed.drop(*FILE_POSITION_COLUMNS)


def read_csv_text(
    spark: SparkSession,
    paths: FolderPath | list[FolderPath],
    *,
    keep_acronyms: bool = False,
) -> CsvTable:
    """Read CSV files or folders as strings, using each file's header to union columns by name.

    Quoted fields may contain line breaks, and unquoted fields may contain quotes. Short records
    are padded with nulls. Empty lines and repeated headers are skipped. Large files are split
    across multiple tasks.
    """
    paths = [str(path) for path in (paths if isinstance(paths, list) else [paths])]
    records_df, files_df = _read_records(spark, paths)
    files_df = with_header_names(
        files_df, "header", keep_acronyms, lenient=True
    ).select(
        _FILE,
        "header",
        "widths",
        deduplicate_column_names(col("column_names")).alias("names"),
    )
    grouped_columns = files_df.select(_FILE, posexplode("names")).groupBy("col")
    column_names = [
        name
        for name, _ in grouped_columns.agg(F.min(struct(_FILE, "pos")))
        .orderBy(2)
        .collect()
    ]
    all_records_valid = files_df.filter(
        "exists(widths, n -> n NOT BETWEEN 1 AND size(names))"
    ).isEmpty()

    field_indices = [
        array_position("names", name).cast("int") - 1 for name in column_names
    ]
    layouts_df = files_df.select(
        _FILE, "header", size("names"), array(*field_indices).cast("array<int>")
    )
    records_df = (
        join_group_summary(
            records_df,
            layouts_df.toDF(_FILE, "header", "width", "places"),
            [_FILE],
            spread_by=[_ROW],
        )
        .filter("value != header")
        .withColumn(
            "pieces", with_pushdown_barrier(split_values(col("value"), lenient=True))
        )
    )
    reject_reason = when(isnull("pieces"), "bad_quoting").when(
        size("pieces") > col("width"), "too_many_fields"
    )
    values = (get("pieces", get("places", index)) for index in range(len(column_names)))
    fields = (
        when(value != "", value).alias(name)
        for name, value in zip(column_names, values)
    )
    return CsvTable(
        records_df.filter(reject_reason.isNull()).select(
            *fields, *FILE_POSITION_COLUMNS
        ),
        records_df.filter(lit(not all_records_valid) & reject_reason.isNotNull())
        .select(_FILE, reject_reason, "value")
        .toDF("file", "reason", "record"),
    )


def read_csv_table(
    spark: SparkSession,
    path: FolderPath,
    column_types: Mapping[str, str] | None = None,
    *,
    vote_on: Collection[str] | None = None,
    keep_acronyms: bool = False,
) -> CsvTable:
    """Read CSV files into a typed table. Values that cannot be parsed as their type become null.

    Columns in ``column_types`` use the declared type. Other types are inferred from all rows, which
    takes an extra pass; ``vote_on`` restricts inference to the given columns and leaves the rest as
    strings. Departure times are parsed as local timestamps, with UTC offsets in separate columns.
    """
    raw_table = read_csv_text(spark, path, keep_acronyms=keep_acronyms)
    column_names, column_types = raw_table.rows.columns, dict(column_types or {})
    if columns_to_infer := [
        n
        for n in column_names
        if n not in column_types and (vote_on is None or n in vote_on)
    ]:
        column_types |= infer_types(raw_table.rows.select(*columns_to_infer))
    typed_df = raw_table.placed.select(
        *(
            parse_as(col(name), column_types.get(name, "string")).alias(name)
            for name in column_names
        ),
        *(
            parsing.utc_offset_minutes(col(name)).alias(offset_column(name))
            for name in (SCHEDULED_TIME, ACTUAL_TIME)
            if name in column_names and offset_column(name) not in column_names
        ),
        *FILE_POSITION_COLUMNS,
    )
    return CsvTable(typed_df, raw_table.rejected)


def infer_types(df: DataFrame) -> dict[str, str]:
    """Infer the Spark type of each string column in a single pass over all rows.

    A column whose non-null values are all numbers is numeric regardless of its null rate. A numeric
    column is ``bigint`` if all its numbers are integers, so that long IDs do not lose precision.
    """
    value = col("value")

    def count_non_null(column: Column) -> Column:
        return F.sum(when(column.isNotNull(), col("count")).otherwise(0))

    numeric_count, integer_count, timestamp_count = (
        count_non_null(parse_as(value, data_type))
        for data_type in ("double", "bigint", "timestamp_ntz")
    )
    type_by_parse_rate = parsing.infer_column_type(
        F.sum("count"), numeric_count, timestamp_count
    )
    is_all_numeric = (numeric_count > 0) & (numeric_count == count_non_null(value))
    inferred_type = when(is_all_numeric, "number").otherwise(type_by_parse_rate)
    types_df = (
        df.select(posexplode(array(*df.columns)).alias("index", "value"))
        .groupBy("index", parsing.to_type_representative(value).alias("value"))
        .count()
        .groupBy("index")
        .agg(
            when(
                (inferred_type == "number") & (integer_count == numeric_count),
                "integer",
            ).otherwise(inferred_type)
        )
    )
    return {
        df.columns[index]: INFERRED_SPARK_TYPES[type_name]
        for index, type_name in types_df.collect()
    }


def parse_as(column: Column, data_type: str) -> Column:
    """Parse a string column as the Spark type ``data_type``, returning null for invalid values."""
    match data_type:
        case "double":
            return parsing.as_number(column)
        case "int" | "bigint":
            return parsing.as_whole_number(column).try_cast(data_type)
        case "date" | "timestamp_ntz":
            return parsing.parse_timestamp_lenient(column).cast(data_type)
        case _:
            return column.try_cast(data_type)


def _read_records(
    spark: SparkSession, paths: list[str], line_end: str | None = "\n"
) -> tuple[DataFrame, DataFrame]:
    """Return the records and per-file metadata. Records are shuffled only if any are multiline.

    Lines are split on LF, which preserves CRs inside quoted fields, unless a header shows that a
    file uses CR-only line endings.
    """
    lines_df = with_file_position(spark.read.text(paths, lineSep=line_end))
    records_df = _strip_line_endings(lines_df)
    files_df = _collect_file_metadata(records_df)
    header_has_cr = regexp_replace("header", '"[^"]*"', "").contains("\r")
    has_cr_endings, has_multiline_records = files_df.agg(
        bool_or(header_has_cr), bool_or("spans_lines")
    ).first()
    if has_cr_endings:
        return _read_records(spark, paths, line_end=None)
    if has_multiline_records:
        records_df = checkpoint(_strip_line_endings(merge_multiline_records(lines_df)))
        files_df = _collect_file_metadata(records_df)
    return records_df, files_df


def _strip_line_endings(records_df: DataFrame) -> DataFrame:
    value = col("value")
    trimmed = when(value.endswith("\r"), rtrim(value, lit("\r"))).otherwise(value)
    return records_df.withColumn("value", trimmed).filter("value != ''")


def _collect_file_metadata(records_df: DataFrame) -> DataFrame:
    """Return ``header``, field counts (``widths``, 0 if malformed) and ``spans_lines`` per file."""
    value = col("value")
    record_stats = {
        "width": count_fields(value, lenient=True),
        "opens": has_unclosed_quote(value),
    }
    return checkpoint(
        records_df.withColumns(record_stats)
        .groupBy(_FILE)
        .agg(
            min_by(value, struct(_BLOCK, _ROW)).alias("header"),
            collect_set("width").alias("widths"),
            bool_or("opens").alias("spans_lines"),
        )
    )
