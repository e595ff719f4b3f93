"""Parse the lines of many CSV files into fields and profile their columns.

``files`` has one row per file with its header, and ``lines`` has one row per line. Header
metadata is joined to the lines, so a single query plan handles any number of files and layouts,
and a large file is split across tasks according to its size.
"""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from copy import copy
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    get,
    lit,
    octet_length,
    posexplode,
    transform,
    when,
)

from gatewatch.folders import FolderPath
from gatewatch.functions import parsing
from gatewatch.functions.csv_text import split_line, unquote, with_header_names
from gatewatch.operators.frames import with_pushdown_barrier, named
from gatewatch.operators.joins import join_lookup
from gatewatch.operators.scratch import checkpoint, staged
from gatewatch.schemas import INPUT_TABLES
from gatewatch.sources.tables import read_table

# Maximum number of file ids in an IN filter, which Parquet uses to skip the lines of other files.
MAX_LISTED_FILES = 1_000


def split_lines(lines: DataFrame) -> DataFrame:
    """Add ``pieces`` and ``accepted`` to lines already joined to their file's ``column_names``.

    A line is rejected for a stray or unclosed quote, or for having more fields than its header.
    """
    is_accepted = expr("pieces IS NOT NULL AND size(pieces) <= size(column_names)")
    raw_fields = with_pushdown_barrier(split_line(col("line_text")))
    return lines.withColumn("pieces", raw_fields).withColumn("accepted", is_accepted)


def pad_fields_to_header() -> Column:
    """Return the unquoted fields of a split line, padded with nulls to the header length."""
    return transform("column_names", lambda _, index: unquote(get("pieces", index)))


def explode_header_columns(files: DataFrame) -> DataFrame:
    """Return one row per file and header column, with its raw and normalised names."""
    headers = with_header_names(files, "header_line")
    return headers.select(
        "*", posexplode("raw_names").alias("index", "raw_name")
    ).selectExpr(
        "file_id",
        "index + 1 AS column_position",
        "raw_name",
        "column_names[index] AS column_name",
    )


class Extracts:
    """The files and lines of a set of deliveries. Empty lines are skipped."""

    def __init__(self, files: DataFrame, lines: DataFrame):
        self.files = files
        self.lines = lines.filter("line_text != ''")
        self._pieces: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, folder: FolderPath) -> "Extracts":
        """Read deliveries from the ``extract_files`` and ``extract_lines`` tables in ``folder``."""
        files = read_table(spark, folder, "extract_files")
        return cls(files, read_table(spark, folder, "extract_lines"))

    def narrowed_to(self, files: DataFrame) -> "Extracts":
        """Restrict to ``files``, pushing a file id filter down to the line scan if they are few."""
        file_ids = [
            row.file_id for row in files.select("file_id").take(MAX_LISTED_FILES + 1)
        ]
        if len(file_ids) > MAX_LISTED_FILES:
            return Extracts(files, self.lines)
        return Extracts(files, self.lines.filter(col("file_id").isin(file_ids)))

    def only(self, *datasets: str) -> "Extracts":
        """Restrict to the files of the given datasets."""
        return self.narrowed_to(self.files.filter(col("dataset").isin(*datasets)))

    @cached_property
    def headers(self) -> DataFrame:
        """One row per file: ``file_id``, ``delivery``, ``dataset`` and ``column_names``."""
        headers = with_header_names(self.files, "header_line")
        return checkpoint(
            headers.select("file_id", "delivery", "dataset", "column_names")
        )

    def catalog(self) -> DataFrame:
        """Return the headers, plus a null-filled row for each dataset missing from a delivery."""
        expected_df = self.files.select("delivery").distinct()
        expected_df = expected_df.withColumn(
            "dataset", explode(lit(list(INPUT_TABLES)))
        )
        return expected_df.join(self.headers, ["delivery", "dataset"], "left")

    def split(
        self, headers: DataFrame | None = None, dataset: str | None = None
    ) -> DataFrame:
        """Join lines to their file's header, drop unmatched ones and apply :func:`split_lines`.

        Pass ``headers`` to override :attr:`headers` with a version that has extra per-file
        metadata, and ``dataset`` to keep only that dataset's files.
        """
        headers = self.headers if headers is None else headers
        dataset_filter = lit(True) if dataset is None else col("dataset") == dataset
        if self._pieces is not None:
            lines = self._pieces.filter(dataset_filter).drop("dataset")
        else:
            lines = self.lines if dataset is None else self.only(dataset).lines
        joined_df = join_lookup(
            lines, headers.filter(dataset_filter), ["file_id"], spread_by=["line_id"]
        )
        matched_df = joined_df.filter("column_names IS NOT NULL")
        return split_lines(matched_df) if self._pieces is None else matched_df

    @contextmanager
    def split_once(self, columns: Collection[str]) -> Iterator["Extracts"]:
        """Yield a pre-parsed copy for jobs that need only ``columns`` of the accepted lines.

        Lines are read and split once. The selected fields are staged, partitioned by dataset, so
        each job reads only its own partition, regardless of file count or physical data layout.
        """
        column_mask = transform("column_names", lambda name: name.isin(*columns))
        lines = self.split(self.headers.withColumn("wanted", column_mask)).filter(
            "accepted"
        )
        masked_fields_sql = (
            "transform(pieces, (piece, i) -> if(wanted[i], piece, NULL)) AS pieces"
        )
        lines = lines.selectExpr(
            "line_id", "file_id", "accepted", masked_fields_sql, "dataset"
        )
        staged_extracts = copy(self)
        with staged(lines, "dataset") as staged_extracts._pieces:
            yield staged_extracts

    def scan(self) -> DataFrame:
        """Return every line with its ``accepted`` flag and, if accepted, its parsed ``fields``."""
        fields = when(col("accepted"), pad_fields_to_header())
        return self.split().select(
            "line_id", "file_id", "accepted", fields.alias("fields")
        )

    def profile(self, columns: Collection[str] | None = None) -> DataFrame:
        """Count each column's non-null, numeric and timestamp values, and infer its type.

        All files are profiled in a single pass. Pass ``columns`` to profile only those columns.
        """
        exploded_col = posexplode("column_names").alias("index", "column_name")
        column_filter = (
            lit(True) if columns is None else col("column_name").isin(*columns)
        )
        columns_df = self.headers.select("file_id", "dataset", exploded_col).filter(
            column_filter
        )
        cells_df = (
            self.split()
            .filter("accepted")
            .select("file_id", "pieces", exploded_col)
            .filter(column_filter)
            .select("file_id", "index", unquote(get("pieces", "index")).alias("value"))
        )
        inferred_type = parsing.infer_column_type(
            col("row_count"), col("number_count"), col("time_count")
        )
        return (
            columns_df.join(_count_cell_types(cells_df), ["file_id", "index"], "left")
            .fillna(0)
            .withColumns(
                {"column_position": col("index") + 1, "inferred_type": inferred_type}
            )
            .drop("index")
        )


def _count_cell_types(cells_df: DataFrame) -> DataFrame:
    """Count total, non-null, numeric, integer and timestamp cells per file and column.

    Flags, counts and dates have low cardinality, so they are grouped first and parsed once per
    distinct value. Other values may all be unique, so they are parsed first to avoid shuffling them.
    """
    value = col("value")
    num_bytes = octet_length(value)
    is_low_cardinality = (num_bytes <= 5) | (num_bytes <= 10) & (
        value.contains("-") | value.contains("/")
    )
    numeric_type = when(parsing.as_whole_number(value).isNotNull(), "whole").otherwise(
        "fraction"
    )
    cell_type = (
        when(parsing.as_number(value).isNotNull(), numeric_type)
        .when(parsing.as_wall_clock(value).isNotNull(), "time")
        .when(value.isNotNull(), "text")
    )
    group_cols = named(
        value=when(is_low_cardinality, value),
        reading=when(~is_low_cardinality, cell_type),
    )
    agg_exprs = (
        "sum(count) AS row_count",
        "sum(count) FILTER (WHERE reading IS NOT NULL) AS filled_rows",
        "sum(count) FILTER (WHERE reading IN ('whole', 'fraction')) AS number_count",
        "sum(count) FILTER (WHERE reading = 'whole') AS whole_count",
        "sum(count) FILTER (WHERE reading = 'time') AS time_count",
    )
    return (
        cells_df.groupBy("file_id", "index", *group_cols)
        .count()
        .withColumn("reading", coalesce("reading", cell_type))
        .groupBy("file_id", "index")
        .agg(*map(expr, agg_exprs))
    )
