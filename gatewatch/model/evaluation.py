"""Evaluation metrics for delay predictions: Brier score, ROC AUC and calibration."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, floor, least, lit

from gatewatch.model.matrix import DEFAULT_SEED
from gatewatch.model.training import prepare_training_inputs, train_on_folds
from gatewatch.operators.frames import create_local_table, named
from gatewatch.operators.ordering import with_running_sums

CALIBRATION_BINS = 10

# Number of bins for the approximate AUC. Scores in the same bin (under 0.001 apart) count as ties.
SCORE_BINS = 1024


def model_quality(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the Brier score and exact ROC AUC. The AUC is null unless both classes are present.

    Each positive (late flight) outranks all negatives with a lower score, so a running count of
    negatives replaces pairwise comparison.
    """
    levels_df = _aggregate_by_score_level(scored_df, col("risk_score"), by)
    return _compute_quality_metrics(
        with_running_sums(levels_df, {"beaten": col("others")}, ["level"], by), by
    )


def approximate_model_quality(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Like :func:`model_quality`, but with a binned ROC AUC that avoids sorting all scores."""
    levels_df = _aggregate_by_score_level(
        scored_df, floor(col("risk_score") * SCORE_BINS), by
    )
    cumulative_negatives = F.sum("others").over(
        Window.partitionBy(*by).orderBy("level")
    )
    return _compute_quality_metrics(
        levels_df.withColumn("beaten", cumulative_negatives), by
    )


def cross_validated_quality(features: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Train a model and evaluate each fold on the flights held out from fitting its weights."""
    inputs_df = prepare_training_inputs(features, seed)
    out_of_fold_score = train_on_folds(inputs_df).fold_probabilities()[col("fold_id")]
    scored_df = inputs_df.withColumns(
        {"risk_score": out_of_fold_score, "is_high_delay": col("target") == 1}
    )
    return model_quality(scored_df, by=["fold_id"])


def calibration_table(scored_df: DataFrame, bins: int = CALIBRATION_BINS) -> DataFrame:
    """Return the mean score and observed share of late flights per equal-width score bin."""
    bin_number = least(floor(col("risk_score") * bins) + 1, lit(bins)).cast("int")
    bin_stats_df = scored_df.groupBy(bin_number.alias("bin_number")).agg(
        *named(
            flight_count=count("*"),
            late_flights=count_if("is_high_delay"),
            mean_score=avg("risk_score"),
            late_share=count_if("is_high_delay") / count("*"),
        )
    )
    all_bins_df = create_local_table(
        scored_df.sparkSession, zip(range(1, bins + 1)), "bin_number int"
    )
    return all_bins_df.join(bin_stats_df, "bin_number", "left").fillna(
        0, ["flight_count", "late_flights"]
    )


def _aggregate_by_score_level(
    scored_df: DataFrame, level: Column, by: Sequence[str]
) -> DataFrame:
    error = col("risk_score") - col("is_high_delay").cast("double")
    return scored_df.groupBy(*by, level.alias("level")).agg(
        *named(
            late=count_if("is_high_delay"),
            others=count_if(~col("is_high_delay")),
            squared_error=F.sum(error * error),
        )
    )


def _compute_quality_metrics(levels_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate per-level counts into the Brier score and ROC AUC.

    ``beaten`` is the number of negatives at or below a score level. Ties get half credit.
    """
    metric_exprs = (
        "nvl(sum(late + others), 0) AS flight_count",
        "nvl(sum(late), 0) AS late_flights",
        "sum(squared_error) / sum(late + others) AS brier_score",
        "try_divide(sum(late * (beaten - others / 2)), double(sum(late)) * sum(others)) AS roc_auc",
    )
    return levels_df.groupBy(*by).agg(*map(expr, metric_exprs))
