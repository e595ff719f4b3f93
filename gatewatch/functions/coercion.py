"""Coerce a column to the type a job needs, regardless of its source type."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, hour, lit, minute
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from gatewatch.functions import parsing
from gatewatch.functions.arithmetic import finite

TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType)
NUMERIC_TYPES = (NumericType, BooleanType)


def quoted_col(name: str) -> Column:
    """Reference a column whose name may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def to_number(value: Column, kind: DataType) -> Column:
    """Convert to a finite double, or null if that is not possible."""
    if isinstance(kind, NUMERIC_TYPES):
        return finite(value.cast("double"))
    return parsing.as_number(value.cast("string"))


def to_amount(value: Column, kind: DataType) -> Column:
    """Convert a flag or count to a non-null double, defaulting to 0."""
    if isinstance(kind, NUMERIC_TYPES):
        return coalesce(to_number(value, kind), lit(0.0))
    return parsing.as_amount(value.cast("string"))


def to_whole_number(value: Column, kind: DataType) -> Column:
    """Convert to ``bigint``, or null if the value is not an integer."""
    if isinstance(kind, IntegralType):
        return value.cast("bigint")
    return parsing.as_whole_number(value.cast("string"))


def to_wall_clock(value: Column, kind: DataType) -> Column:
    """Convert to ``timestamp_ntz``, or null if invalid. Dates convert to midnight."""
    if isinstance(kind, TEMPORAL_TYPES):
        return value.cast("timestamp_ntz")
    return parsing.as_wall_clock(value.cast("string"))


def to_day(value: Column, kind: DataType) -> Column:
    """Convert to the local (wall-clock) date, or null if invalid."""
    return (
        value if isinstance(kind, DateType) else to_wall_clock(value, kind).cast("date")
    )


def to_clock_minutes(value: Column, kind: DataType) -> Column:
    """Convert a timestamp or a time such as ``930`` or ``09:30`` to minutes since midnight."""
    if isinstance(kind, TEMPORAL_TYPES):
        return (hour(value) * 60 + minute(value)).cast("bigint")
    return parsing.as_clock_minutes(value.cast("string"))


def is_missing(value: Column, kind: DataType) -> Column:
    """Return whether a value is null or NaN."""
    if isinstance(kind, (FloatType, DoubleType)):
        return value.isNull() | value.isNaN()
    return value.isNull()
