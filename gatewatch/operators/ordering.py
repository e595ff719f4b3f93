"""Row numbers and running aggregates for groups too large for one task.

A window function shuffles each group into one task, and a day of departures or a delay class is
far too large for that. Instead, rows are range-partitioned on the full sort key, which splits
every group into evenly sized slices regardless of skew in the groups or their values. Each slice
(the rows of one group in one partition) is scanned independently, and an offsets table with one
row per slice supplies the aggregate of the preceding slices.

The partitioned rows are checkpointed because range boundaries come from a sample: the offsets
table and the rows it is joined to must see the same partitioning.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    greatest,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from gatewatch.operators.frames import create_local_table, named
from gatewatch.operators.joins import join_group_summary
from gatewatch.operators.scratch import checkpoint

Order = Sequence[Column | str]


class _Reduction(NamedTuple):
    """A reduction as an aggregate function, a binary column expression and a Python function."""

    of_rows: Callable[[Column | str], Column]
    of_columns: Callable[[Column, Column], Column]
    of_values: Callable


_SUM = _Reduction(F.sum, lambda offset, value: zeroifnull(offset) + value, operator.add)
_MAXIMUM = _Reduction(F.max, greatest, max)


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Order,
    by: Sequence[str] = (),
    size: str | None = None,
) -> DataFrame:
    """Add each row's 1-based position in its group as the ``bigint`` column ``output_col``.

    Rows are ordered by ``order_by``. ``size`` names an optional column for the group's row count.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*by, *order_by)
        .sortWithinPartitions(*by, *order_by)
        .withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    slice_stats = partitioned.groupBy(*by, "_slice").agg(
        count("*").alias("_rows"), F.min("_serial").alias("_first")
    )
    numbered = _with_offsets(partitioned, slice_stats, ["_rows"], by, _SUM).withColumn(
        output_col, expr("nvl(_rows_earlier, 0) + _serial - _first + 1")
    )
    if size is not None:
        numbered = numbered.withColumnRenamed("_rows_total", size)
    return numbered.drop(
        "_slice", "_serial", "_first", "_rows", "_rows_earlier", "_rows_total"
    )


def is_sorted_by(df: DataFrame, by: Sequence[str], row_number_col: str) -> bool:
    """Return whether ``df`` is already sorted ascending by ``by`` and then ``row_number_col``.

    Those columns must not contain nulls. The check reads only those columns and collects one row
    per slice, whereas a sort would shuffle every row.
    """
    position_cols = named(
        _slice=spark_partition_id(), _serial=monotonically_increasing_id()
    )
    slice_stats = (
        df.select(*by, row_number_col, *position_cols)
        .groupBy("_slice", *by)
        .agg(
            F.min("_serial").alias("_first"),
            F.min(row_number_col).alias("_low"),
            F.max(row_number_col).alias("_high"),
            expr(
                f"min(_serial - `{row_number_col}`) = max(_serial - `{row_number_col}`) AS _steady"
            ),
        )
    )
    slice_rows = sorted(slice_stats.collect(), key=operator.itemgetter("_first"))
    bounds = [
        (*(row[name] for name in by), row[bound])
        for row in slice_rows
        for bound in ("_low", "_high")
    ]
    return all(row["_steady"] for row in slice_rows) and all(
        a <= b for a, b in pairwise(bounds)
    )


def with_running_sums(
    df: DataFrame,
    measures: Mapping[str, Column],
    order_by: Order,
    by: Sequence[str] = (),
    slice_filter: str = "true",
) -> DataFrame:
    """Add each measure's running sum, including the current row. Measures must not be null.

    The group total is added as ``<name>_total``. Callers that need only a few positions can prune
    the other slices before they are sorted: ``slice_filter`` is a SQL predicate on the slice's
    own sum ``<name>``, on ``<name>_earlier`` and on ``<name>_total``.
    """
    return _with_running_aggregates(df, measures, order_by, by, _SUM, slice_filter)


def with_running_maxima(
    df: DataFrame,
    measures: Mapping[str, Column],
    order_by: Order,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add each measure's running maximum, including the current row and ignoring nulls."""
    running_df = _with_running_aggregates(df, measures, order_by, by, _MAXIMUM)
    return running_df.drop(*(f"{name}_total" for name in measures))


def _with_running_aggregates(
    df: DataFrame,
    measures: Mapping[str, Column],
    order_by: Order,
    by: Sequence[str],
    reduction: _Reduction,
    slice_filter: str = "true",
) -> DataFrame:
    partitioned = df.repartitionByRange(*by, *order_by).withColumn(
        "_slice", spark_partition_id()
    )
    partitioned = checkpoint(
        partitioned.withColumns({f"{name}_own": v for name, v in measures.items()})
    )
    aggregates = {name: reduction.of_rows(f"{name}_own") for name in measures}
    slice_stats = partitioned.groupBy(*by, "_slice").agg(*named(**aggregates))
    slice_window = _cumulative_window([*by, "_slice"], order_by)
    running_cols = {
        name: reduction.of_columns(col(f"{name}_earlier"), aggregate.over(slice_window))
        for name, aggregate in aggregates.items()
    }
    return (
        _with_offsets(
            partitioned.drop(*measures), slice_stats, list(measures), by, reduction
        )
        .filter(slice_filter)
        .withColumns(running_cols)
        .drop(
            "_slice",
            *(f"{name}_{suffix}" for name in measures for suffix in ("own", "earlier")),
        )
    )


def _with_offsets(
    partitioned: DataFrame,
    slice_stats: DataFrame,
    measure_names: Sequence[str],
    by: Sequence[str],
    reduction: _Reduction,
) -> DataFrame:
    """Join each row to its slice's stats, offset ``<name>_earlier`` and group ``<name>_total``."""
    windows = {
        "earlier": _cumulative_window(by, ["_slice"], last=-1),
        "total": _cumulative_window(by, ["_slice"], last=Window.unboundedFollowing),
    }
    offsets = slice_stats.withColumns(
        {
            f"{n}_{suffix}": reduction.of_rows(n).over(windows[suffix])
            for n in measure_names
            for suffix in windows
        }
    )
    if by:
        return join_group_summary(partitioned, offsets, [*by, "_slice"])

    # A single group has one row per partition, so accumulating on the driver beats extra Spark jobs.
    def combine(a, b):
        return b if a is None else a if b is None else reduction.of_values(a, b)

    slice_rows = sorted(slice_stats.collect(), key=operator.itemgetter("_slice"))
    offset_rows = [list(row) for row in slice_rows]
    for name in measure_names:
        cumulative = [None, *accumulate((row[name] for row in slice_rows), combine)]
        for row, offset in zip(offset_rows, cumulative):
            row += [offset, cumulative[-1]]
    offsets = create_local_table(partitioned.sparkSession, offset_rows, offsets.schema)
    return partitioned.join(broadcast(offsets), "_slice")


def _cumulative_window(
    by: Sequence[str], order_by: Order, last: int = Window.currentRow
) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, last)
    )
