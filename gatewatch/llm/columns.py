"""Column expressions shared by the operators."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    regexp_replace,
    struct,
    trim,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(col_name: str = "text") -> Column:
    """Make a column safe for Python UDFs: replace null with "" and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit(""))).alias(
        col_name
    )


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace. Null counts as 0."""
    return regexp_count(coalesce(text, lit("")), lit(WORD_PATTERN)).cast("long")


def normalize_whitespace(text: Column) -> Column:
    """Collapse whitespace to single spaces and trim. Null becomes an empty string."""
    return trim(regexp_replace(coalesce(text, lit("")), r"\s{2,}|[\x09-\x0D]", " "))


def pack_row_struct(df: DataFrame, without: Collection[str] = ()) -> Column:
    """Pack the input columns into a ``row`` struct to avoid collisions with temporary columns."""
    col_names = [name for name in df.columns if name.lower() not in without]
    return struct(*(f"`{name.replace('`', '``')}`" for name in col_names)).alias("row")
