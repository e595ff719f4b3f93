"""Approximate LOWESS for x in [0, 1], with a cost independent of the cardinality of x.

Rows are aggregated into a fixed number of narrow bins, each positioned at its mean x. Every
robustness iteration reweights the individual rows, using one aggregation for the median residual
and one for the bin sums. No sort or join is needed, and only aggregates are collected.
"""

from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, rint

from gatewatch.operators.frames import lookup_matrix_row
from gatewatch.operators.lowess import (
    MIN_ROWS,
    NEGLIGIBLE_RESIDUAL,
    ROBUSTNESS_ITERATIONS,
    SPAN,
    robust_weight,
)
from gatewatch.operators.quantiles import approximate_quantiles
from gatewatch.operators.scratch import checkpoint

NUM_BINS = 10_000


def binned_lowess(
    df: DataFrame,
    x_col: str,
    y_col: str,
    grid: np.ndarray,
    span: Fraction = SPAN,
    iterations: int = ROBUSTNESS_ITERATIONS,
) -> np.ndarray | None:
    """Return the smoothed ``y_col`` at each ``grid`` value, or NaN outside the range of ``x_col``.

    Returns ``None`` for ten rows or fewer.
    """
    points_df = checkpoint(
        df.select(col(x_col).alias("x"), col(y_col).alias("y")).dropna()
    )
    points_df = points_df.withColumn("bin", rint(col("x") * NUM_BINS).cast("int"))
    counts, mean_x, mean_y, min_x, max_x = _aggregate_by_bin(
        points_df, count("*"), avg("x"), avg("y"), F.min("x"), F.max("x")
    )
    if counts.sum() < MIN_ROWS:
        return None

    non_empty = counts > 0
    num_neighbors = max(int(int(counts.sum()) * span), 1)
    bandwidths = _compute_bandwidths(
        mean_x[non_empty], counts[non_empty], num_neighbors
    )
    fitted = np.zeros(NUM_BINS + 1)
    weights, weighted_y = counts, counts * mean_y
    for remaining in range(iterations, -1, -1):
        fitted[non_empty] = _fit_local_regressions(
            mean_x[non_empty],
            bandwidths,
            weights[non_empty],
            weighted_y[non_empty],
            mean_y[non_empty],
        )
        if not remaining:
            break
        residual = F.abs(col("y") - lookup_matrix_row(fitted[:, None], col("bin"))[0])
        median_residual = (
            approximate_quantiles(points_df, residual, {"m": 0.5}).first().m
        )
        if median_residual <= NEGLIGIBLE_RESIDUAL:
            break
        weighted_df = points_df.withColumn(
            "weight", robust_weight(residual, median_residual)
        )
        weights, weighted_y = _aggregate_by_bin(
            weighted_df, F.sum("weight"), expr("sum(weight * y)")
        )

    in_range = (min_x[non_empty].min() <= grid) & (grid <= max_x[non_empty].max())
    return np.where(
        in_range, np.interp(grid, mean_x[non_empty], fitted[non_empty]), np.nan
    )


def _aggregate_by_bin(points_df: DataFrame, *aggregates: Column) -> np.ndarray:
    """Collect one array per aggregate, indexed by bin, with 0 for empty bins."""
    values = np.zeros((len(aggregates), NUM_BINS + 1))
    for bin_index, *bin_values in points_df.groupBy("bin").agg(*aggregates).collect():
        values[:, bin_index] = bin_values
    return values


def _compute_bandwidths(
    mean_x: np.ndarray, counts: np.ndarray, num_neighbors: int
) -> np.ndarray:
    """Return the distance from each bin to its ``num_neighbors``-th nearest row.

    The nearest rows form a contiguous range in sorted order; binary search finds its start.
    """
    cumulative_counts = np.cumsum(counts)

    def lookup_x(row_index: np.ndarray) -> np.ndarray:
        return mean_x[
            np.searchsorted(
                cumulative_counts,
                np.minimum(row_index, cumulative_counts[-1] - 1),
                side="right",
            )
        ]

    low = np.zeros(len(mean_x))
    high = np.full(len(mean_x), cumulative_counts[-1] - num_neighbors)
    while (active := low < high).any():
        mid = (low + high) // 2
        move_right = active & (
            mean_x - lookup_x(mid) > lookup_x(mid + num_neighbors) - mean_x
        )
        low = np.where(move_right, mid + 1, low)
        high = np.where(move_right, high, mid)
    return np.maximum(
        mean_x - lookup_x(low), lookup_x(low + num_neighbors - 1) - mean_x
    )


def _fit_local_regressions(
    mean_x: np.ndarray,
    bandwidths: np.ndarray,
    weights: np.ndarray,
    weighted_y: np.ndarray,
    mean_y: np.ndarray,
) -> np.ndarray:
    """Return each bin's fitted value from a tricube-weighted local linear regression."""
    fitted = mean_y.copy()
    x, weights, weighted_y = (
        values[weights > 0] for values in (mean_x, weights, weighted_y)
    )
    y = weighted_y / weights
    starts = np.searchsorted(x, mean_x - bandwidths, side="left")
    stops = np.searchsorted(x, mean_x + bandwidths, side="right")
    for index, window in enumerate(map(slice, starts, stops)):
        offset = (x[window] - mean_x[index]) / (bandwidths[index] or 1.0)
        tricube_base = np.maximum(1 - np.abs(offset) * offset * offset, 0)
        local_weights = weights[window] * tricube_base * tricube_base * tricube_base
        if not local_weights.any():
            continue
        local_weights /= local_weights.sum()
        mean_offset = local_weights @ offset
        local_mean_y = local_weights @ y[window]
        variance = local_weights @ (offset - mean_offset) ** 2
        slope = (
            local_weights
            @ ((offset - mean_offset) * (y[window] - local_mean_y))
            / variance
            if variance > 1e-13
            else 0.0
        )
        fitted[index] = local_mean_y - slope * mean_offset
    return fitted
