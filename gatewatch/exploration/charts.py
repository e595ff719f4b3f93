"""Compute the data for the exploratory charts. Rendering is left to a plotting tool."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    expr,
    floor,
    least,
    lit,
    rint,
    stddev_samp,
    when,
)

from gatewatch.features.flights import is_tight_turn
from gatewatch.functions.arithmetic import has_multiple_values
from gatewatch.operators.binned_lowess import binned_lowess
from gatewatch.operators.frames import create_local_table, named
from gatewatch.operators.joins import broadcast_if_fits
from gatewatch.operators.lowess import lowess
from gatewatch.operators.scratch import checkpoint

HISTOGRAM_BINS = 40
DENSITY_POINTS = 100

_MICROSECONDS_PER_MINUTE = 60_000_000


def delay_histogram(flights: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Build an equal-width histogram of departure delay, including empty bins.

    Only the last bin includes its upper edge. Delays are binned as whole microseconds, so a value
    exactly on an edge falls in the upper bin even if it is not exactly representable in minutes.
    """
    delay_micros = rint(col("dep_delay_min") * _MICROSECONDS_PER_MINUTE)
    low, high = flights.agg(F.min(delay_micros), F.max(delay_micros)).first()
    bin_indices = range(0) if low is None else range(bins)
    if low is not None and low == high:
        low, high = (
            low - _MICROSECONDS_PER_MINUTE / 2,
            high + _MICROSECONDS_PER_MINUTE / 2,
        )

    def get_bin_edge(index: int) -> float:
        return (low * bins + index * (high - low)) / (bins * _MICROSECONDS_PER_MINUTE)

    edges_df = create_local_table(
        flights.sparkSession,
        (
            (index + 1, get_bin_edge(index), get_bin_edge(index + 1))
            for index in bin_indices
        ),
        "bin_number int, lower_edge double, upper_edge double",
    )
    if low is None:
        return edges_df.withColumn("flight_count", lit(0).cast("bigint"))
    bin_number = least(floor((delay_micros - low) * bins / (high - low)) + 1, lit(bins))
    counts_df = (
        flights.filter(delay_micros.isNotNull())
        .groupBy(bin_number.cast("int").alias("bin_number"))
        .agg(count("*").alias("flight_count"))
    )
    return edges_df.join(counts_df, "bin_number", "left").fillna({"flight_count": 0})


def tight_turns_by_day(flights: DataFrame) -> DataFrame:
    """Count flights and tight turns per departure date, omitting dates with no flights."""
    return flights.groupBy("dep_date").agg(
        *named(flight_count=count("*"), tight_turns=count_if(is_tight_turn()))
    )


def transfer_density_by_class(
    features: DataFrame, points: int = DENSITY_POINTS
) -> DataFrame:
    """Estimate the Gaussian kernel density of the transfer-bag ratio for on-time and late flights.

    The bandwidth follows Scott's rule. Kernels are evaluated once per distinct ratio and summed
    before the shuffle. The density is null for a class whose ratios are all equal.
    """
    ratio = col("transfer_bag_ratio")
    ratios_df = checkpoint(features.select("is_high_delay", ratio).dropna())
    class_stats_df = broadcast_if_fits(
        ratios_df.groupBy("is_high_delay").agg(
            *named(
                flight_count=count("*"),
                mean_ratio=avg(ratio),
                min_ratio=F.min(ratio),
                max_ratio=F.max(ratio),
                bandwidth=when(
                    has_multiple_values(ratio),
                    stddev_samp(ratio) * F.pow(count("*"), -0.2),
                ),
            )
        )
    )
    grid_ratio = expr(
        f"min_ratio + point_number * (max_ratio - min_ratio) / {points - 1}"
    )
    distance = (grid_ratio - ratio) / col("bandwidth")
    kernel_sums_df = (
        ratios_df.groupBy("is_high_delay", ratio)
        .count()
        .join(class_stats_df, "is_high_delay")
        .withColumn("point_number", expr(f"explode(sequence(0, {points - 1}))"))
        .groupBy("is_high_delay", "point_number")
        .agg(F.sum(col("count") * exp(-distance * distance / 2)).alias("kernel_sum"))
    )
    density = expr("kernel_sum / flight_count / bandwidth") / math.sqrt(2 * math.pi)
    return kernel_sums_df.join(class_stats_df, "is_high_delay").select(
        "is_high_delay",
        "point_number",
        "flight_count",
        "mean_ratio",
        "min_ratio",
        "max_ratio",
        *named(grid_ratio=grid_ratio, density=density),
    )


def load_delay_points(features: DataFrame) -> DataFrame:
    """Count flights for each distinct pair of load factor and delay."""
    group_cols = ["load_factor", "dep_delay_min"]
    return features.groupBy(*group_cols).agg(count("*").alias("flight_count")).dropna()


def load_delay_lowess(features: DataFrame) -> DataFrame:
    """Return the robust LOWESS estimate of delay at each distinct load factor."""
    trend_df = lowess(features, "load_factor", "dep_delay_min")
    return trend_df.toDF("load_factor", "flight_count", "smoothed_delay")


def approximate_load_delay_trend(features: DataFrame) -> DataFrame:
    """Approximate the smoothed delay at 1% load factor steps; null outside the observed range."""
    trend = binned_lowess(
        features, "load_factor", "dep_delay_min", np.arange(101) / 100
    )
    rows = [] if trend is None else enumerate(trend)
    return create_local_table(
        features.sparkSession, rows, "load_percent int, smoothed_delay double"
    )
