"""Exact quantiles that never gather a group's values into a single task.

Spark's ``percentile`` merges all distinct values of a group into one task's memory. It also
computes the index in floating point, where 0.7 * 90 is 62.999..., so a threshold that should
equal a score can be off by one bit and move that flight into another class.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, percentile_approx, when

from gatewatch.operators.frames import named
from gatewatch.operators.ordering import with_running_sums

# The relative rank error of ``percentile_approx`` is at most 1 / accuracy. A single task merges
# all the partial sketches, so keep the accuracy no higher than needed.
SKETCH_ACCURACY = 2_500


def as_fraction(value: float | Fraction) -> Fraction:
    """Convert a float to the intended exact fraction, such as 0.7 to 7/10."""
    return Fraction(value).limit_denominator(1_000_000)


def exact_quantiles(
    rows: DataFrame,
    value: Column,
    quantiles: Mapping[str, float | Fraction],
    by: Sequence[str] = (),
    weight: Column | None = None,
) -> DataFrame:
    """Return one row per group with a linearly interpolated column for each of ``quantiles``.

    Null values are ignored, and each row counts ``weight`` times. Groups with no values are
    omitted; if ``by`` is empty, the result always has one row.
    """
    value_counts = (
        rows.filter(value.isNotNull())
        .groupBy(*by, value.cast("double").alias("_value"))
        .agg((count("*") if weight is None else F.sum(weight)).alias("_count"))
    )
    # Only the slices that contain a quantile's index, or the next index, need to be sorted.
    indices = (
        _quantile_index_sql("_end_total", as_fraction(q)) for q in quantiles.values()
    )
    slice_filter = " OR ".join(
        f"{i} - nvl(_end_earlier, 0) BETWEEN -1 AND _end - 1" for i in indices
    )
    ranked = with_running_sums(
        value_counts, {"_end": col("_count")}, ["_value"], by, slice_filter
    )
    aggregates = quantiles_from_ranks("_value", "_end", "_end_total", quantiles)
    return ranked.groupBy(*by).agg(*named(**aggregates))


def quantiles_from_ranks(
    value: str, rank_col: str, size_col: str, quantiles: Mapping[str, float | Fraction]
) -> dict[str, Column]:
    """Build aggregate expressions for the exact quantiles of rows that are already ranked.

    The first three arguments are column names. ``rank_col`` is the cumulative count within the
    group in ascending order, including the current row, and ``size_col`` is the group size. A
    quantile lies at the zero-based index ``quantile * (size - 1)``, which is computed with
    integer arithmetic.
    """

    def interpolate(quantile: Fraction) -> Column:
        index_sql = _quantile_index_sql(size_col, quantile)
        remainder_sql = (
            f"({size_col} - 1) * {quantile.numerator} % {quantile.denominator}"
        )
        fraction = expr(f"max({remainder_sql}) / {quantile.denominator}")
        lower = expr(f"min({value}) FILTER (WHERE {rank_col} > {index_sql})")
        upper = expr(f"min({value}) FILTER (WHERE {rank_col} > {index_sql} + 1)")
        return when(fraction == 0, lower).otherwise(lower + (upper - lower) * fraction)

    return {
        name: interpolate(as_fraction(quantile)) for name, quantile in quantiles.items()
    }


def _quantile_index_sql(size_col: str, quantile: Fraction) -> str:
    """Return SQL for the integer part of a quantile's zero-based index."""
    return f"({size_col} - 1) * {quantile.numerator} DIV {quantile.denominator}"


def approximate_quantiles(
    rows: DataFrame,
    value: Column,
    quantiles: Mapping[str, float | Fraction],
    by: Sequence[str] = (),
) -> DataFrame:
    """Approximate :func:`exact_quantiles` with a sketch, in one pass and without sorting."""
    sketch = percentile_approx(
        value, [float(q) for q in quantiles.values()], SKETCH_ACCURACY
    )
    return rows.groupBy(*by).agg(
        *(
            sketch[index].cast("double").alias(name)
            for index, name in enumerate(quantiles)
        )
    )
