"""Summary statistics for delays, turns, bags, load factor and special service requests (SSRs).

A statistic is null, never NaN, when it is undefined or its input column is missing.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    percentile_approx,
    stddev_pop,
    struct,
)

from gatewatch.features.flights import is_tight_turn
from gatewatch.functions.arithmetic import correlation, has_multiple_values
from gatewatch.operators.frames import (
    ensure_columns,
    create_local_table,
    named,
    explode_structs,
)
from gatewatch.operators.joins import join_group_summary
from gatewatch.operators.logistic import fit_logistic_models
from gatewatch.operators.quantiles import SKETCH_ACCURACY, exact_quantiles
from gatewatch.operators.scratch import checkpoint
from gatewatch.schemas import CONTINUOUS_INPUTS, MODEL_INPUTS

_LOAD_FACTOR_COLUMNS = ("load_factor", "dep_delay_min", "is_high_delay")
_DELAY_COLUMNS = (
    "dep_delay_min",
    "is_high_delay",
    "turn_sched",
    "turn_min",
    "transfer_bag_ratio",
)
_EFFECT_COLUMNS = ("ssr_rate", "load_factor", "is_high_delay")
_LOAD_FACTOR_STATISTICS = (
    "load_mean",
    "load_median",
    "load_p95",
    "corr_delay",
    "corr_high_delay",
)


def delay_summary(features: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute mean delay, late-departure rate, tight-turn count and mean transfer-bag ratio."""
    numeric_df = _select_numeric_columns(features, _DELAY_COLUMNS, by)
    return numeric_df.groupBy(*by).agg(
        count("*").alias("flight_count"), *named(**_delay_aggregations())
    )


def load_factor_summary(features: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the load factor's mean, exact quantiles and correlation with delay."""
    return _aggregate_with_load_factor_stats(
        checkpoint(_select_numeric_columns(features, _LOAD_FACTOR_COLUMNS, by)), {}, by
    )


def summary_statistics(features: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the columns of :func:`delay_summary` and :func:`load_factor_summary` in one table."""
    numeric_df = checkpoint(
        _select_numeric_columns(features, (*_DELAY_COLUMNS, "load_factor"), by)
    )
    return _aggregate_with_load_factor_stats(numeric_df, _delay_aggregations(), by)


def request_effect_test(features: DataFrame) -> DataFrame:
    """Run a Wald test of SSR rate as a predictor of late departure, controlling for load factor.

    The coefficient comes from a ridge-penalised logistic regression on the unscaled SSR rate
    and load factor. Its standard error comes from the unpenalised Fisher information matrix.
    """
    numeric_df = checkpoint(_select_numeric_columns(features, _EFFECT_COLUMNS).dropna())
    fit = fit_logistic_models(
        numeric_df, ["ssr_rate", "load_factor"], col("is_high_delay"), tolerance=1e-9
    )
    coef = std_err = p_value = None
    if not np.isnan(fit.coefficients[0, 1]):
        coef = float(fit.coefficients[0, 1])
        information_matrix = fit.information[0]
        if fit.free_terms[0].all() and not _is_singular(information_matrix):
            std_err = math.sqrt(np.linalg.inv(information_matrix)[1, 1])
            p_value = math.erfc(abs(coef) / std_err / math.sqrt(2))
    return create_local_table(
        features.sparkSession,
        [(int(fit.rows[0]), coef, std_err, p_value)],
        "flight_count bigint, coef double, std_err double, p_value double",
    )


def eda_statistics(features: DataFrame) -> DataFrame:
    """Return the twelve statistics of the EDA report as a single row."""
    effect_df = request_effect_test(features).selectExpr(
        "coef AS ssr_coef", "std_err AS ssr_std_err", "p_value AS ssr_p_value"
    )
    return join_group_summary(
        summary_statistics(features).drop("flight_count"), effect_df, by=()
    )


def feature_signal_audit(features: DataFrame) -> DataFrame:
    """Profile model inputs, one row each, to find constant, sparse or uninformative features."""
    numeric_df = _select_numeric_columns(features, (*MODEL_INPUTS, "is_high_delay"))
    feature_stats = (
        named(
            feature=lit(name),
            flight_count=count("*"),
            zero_rows=count_if(value == 0),
            min_value=F.min(value),
            max_value=F.max(value),
            mean_value=avg(value),
            std_value=stddev_pop(value) * has_multiple_values(value).cast("double"),
            is_constant=~has_multiple_values(value),
            corr_high_delay=correlation(value, col("is_high_delay")),
        )
        for name, value in zip(MODEL_INPUTS, map(col, MODEL_INPUTS))
    )
    return numeric_df.select(explode_structs(struct(*stats) for stats in feature_stats))


def approximate_feature_quantiles(
    features: DataFrame, percentiles: Sequence[int] = (50, 95)
) -> DataFrame:
    """Compute approximate quantiles of every continuous model input in a single pass."""
    quantiles = [percentile / 100 for percentile in percentiles]
    quantiles_df = _select_numeric_columns(features, CONTINUOUS_INPUTS).agg(
        count("*").alias("flight_count"),
        *(
            percentile_approx(c, quantiles, SKETCH_ACCURACY).alias(c)
            for c in CONTINUOUS_INPUTS
        ),
    )
    return quantiles_df.select(
        explode_structs(
            expr(
                f"struct('{name}' AS feature, {percentile} AS quantile_percent, flight_count,"
                f" {name}[{index}] AS quantile_value)"
            )
            for name in CONTINUOUS_INPUTS
            for index, percentile in enumerate(percentiles)
        )
    )


def _select_numeric_columns(
    features: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Select ``by`` plus ``columns`` as doubles, with null for NaN values and missing columns."""
    padded_df = ensure_columns(features, dict.fromkeys(columns, "double"))
    return padded_df.selectExpr(
        *by, *(f"nanvl(double({name}), NULL) AS {name}" for name in columns)
    )


def _delay_aggregations() -> dict[str, Column]:
    return {
        "avg_dep_delay_min": avg("dep_delay_min"),
        "pct_high_delay": avg("is_high_delay"),
        "tight_turns": count_if(is_tight_turn()),
        "avg_transfer_bag_ratio": avg("transfer_bag_ratio"),
    }


def _aggregate_with_load_factor_stats(
    df: DataFrame, extra_aggs: dict[str, Column], by: Sequence[str]
) -> DataFrame:
    load_factor = col("load_factor")
    stats_df = df.groupBy(*by).agg(
        *named(
            flight_count=count("*"),
            **extra_aggs,
            load_mean=avg(load_factor),
            corr_delay=correlation(load_factor, col("dep_delay_min")),
            corr_high_delay=correlation(load_factor, col("is_high_delay")),
        )
    )
    quantiles_df = exact_quantiles(
        df, load_factor, {"load_median": 0.5, "load_p95": 0.95}, by
    )
    return join_group_summary(stats_df, quantiles_df, by).select(
        *by, "flight_count", *extra_aggs, *_LOAD_FACTOR_STATISTICS
    )


def _is_singular(information_matrix: np.ndarray) -> bool:
    """Return whether the inputs are collinear up to floating-point error, regardless of scale."""
    scale = np.sqrt(np.diag(information_matrix))
    return np.linalg.eigvalsh(information_matrix / np.outer(scale, scale))[0] < 1e-12
