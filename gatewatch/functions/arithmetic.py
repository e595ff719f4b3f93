"""Arithmetic expressions that safely handle invalid values, with ANSI mode on or off."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    covar_pop,
    floor,
    greatest,
    least,
    lit,
    rint,
    stddev_pop,
    try_divide,
    when,
    zeroifnull,
)


def finite(value: Column) -> Column:
    """Replace NaN and infinities with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < math.inf, value)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, giving 0 for a zero denominator or a missing operand."""
    return zeroifnull(try_divide(numerator, denominator))


def share(part: Column | str, whole: Column | str) -> Column:
    """Return a :func:`ratio` clipped to ``[0, 1]``."""
    return least(greatest(lit(0.0), try_divide(part, whole)), lit(1.0))


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clip a value to ``[lower, upper]``, preserving nulls."""
    return when(value <= lower, lower).when(value >= upper, upper).otherwise(value)


def whole_count(total: Column | str) -> Column:
    """Round half to even and convert to ``bigint``; null becomes 0.

    The conversion uses ``floor`` because it saturates on overflow, whereas a cast would raise.
    """
    return zeroifnull(floor(rint(total)))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the signed difference in seconds between two local timestamps.

    Subtraction ignores the session time zone, whereas ``timestamp_diff`` shifts timestamps that
    fall in a daylight-saving gap.
    """
    return (end - start).cast("decimal(18, 6)").cast("double")


def has_multiple_values(value: Column) -> Column:
    """Return whether a group has multiple distinct values. Exact, unlike a variance check."""
    return coalesce(F.min(value) < F.max(value), lit(False))


def correlation(left: Column, right: Column) -> Column:
    """Return a group's Pearson correlation over non-null pairs; null if either side is constant."""
    x = when(right.isNotNull(), left)
    y = when(left.isNotNull(), right)
    coefficient = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(
        has_multiple_values(x) & has_multiple_values(y), clip(coefficient, -1.0, 1.0)
    )
