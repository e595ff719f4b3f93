"""Prepare features for training: imputation, standardization and stratified fold assignment."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, xxhash64

from gatewatch.functions.arithmetic import finite
from gatewatch.operators.frames import lookup_matrix_row, require_columns
from gatewatch.operators.ordering import with_row_number
from gatewatch.operators.quantiles import exact_quantiles
from gatewatch.operators.scratch import checkpoint
from gatewatch.schemas import CONTINUOUS_INPUTS, MODEL_INPUTS

NUM_FOLDS = 5
DEFAULT_SEED = 17


def select_model_inputs(features: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns, the nine model inputs and ``target``.

    Continuous inputs are finite or null. The international flag and the target are 0 or 1.
    Raises ``ValueError`` if a required column is missing.
    """
    require_columns(features, [*keep, *MODEL_INPUTS, "is_high_delay"])
    return features.select(
        *keep,
        *(
            finite(col(name).try_cast("double")).alias(name)
            for name in CONTINUOUS_INPUTS
        ),
        expr("if(try_cast(is_international AS int) > 0, 1, 0) AS is_international"),
        expr("if(try_cast(is_high_delay AS int) > 0, 1, 0) AS target"),
    )


def compute_medians(
    inputs_df: DataFrame, columns: Sequence[str] = CONTINUOUS_INPUTS
) -> dict[str, float]:
    """Return the exact median of each column, or 0 if it has no non-null values."""
    unpivoted_df = inputs_df.unpivot([], list(columns), "input", "value")
    medians_df = exact_quantiles(
        unpivoted_df, col("value"), {"median": 0.5}, by=["input"]
    )
    return dict.fromkeys(columns, 0.0) | dict(medians_df.collect())


def compute_imputation_values(inputs_df: DataFrame) -> dict[str, float]:
    """Return :func:`compute_medians` for the continuous inputs that contain nulls."""
    null_counts = inputs_df.selectExpr(
        *(f"count_if({name} IS NULL)" for name in CONTINUOUS_INPUTS)
    ).first()
    columns_with_nulls = [
        name for name, null_count in zip(CONTINUOUS_INPUTS, null_counts) if null_count
    ]
    return compute_medians(inputs_df, columns_with_nulls) if columns_with_nulls else {}


def impute_features(
    features: DataFrame, keep: Sequence[str] = ("flight_row",)
) -> DataFrame:
    """Impute missing model inputs with medians and count them per row in ``imputed_values``."""
    inputs_df = checkpoint(select_model_inputs(features, keep))
    null_count = expr(" + ".join(f"int({name} IS NULL)" for name in CONTINUOUS_INPUTS))
    return inputs_df.withColumn("imputed_values", null_count).fillna(
        compute_imputation_values(inputs_df)
    )


@dataclass(frozen=True)
class Scaling:
    """Per-group class counts, means and population standard deviations of non-null inputs."""

    group: Column
    flights: np.ndarray
    late_flights: np.ndarray
    centers: np.ndarray
    scales: np.ndarray

    @classmethod
    def of(
        cls, inputs_df: DataFrame, group: Column | None = None, num_groups: int = 1
    ) -> "Scaling":
        """Compute statistics over all rows, or for ``num_groups`` groups indexed by ``group``.

        A constant input is centered on its exact value with scale 1, so it becomes exactly 0.
        """
        group = lit(0) if group is None else group

        def build_stat_array(template: str) -> Column:
            return expr(
                f"array({', '.join(template.format(x=name) for name in CONTINUOUS_INPUTS)})"
            )

        stats_df = inputs_df.groupBy(group.alias("number")).agg(
            count("*"),
            F.sum("target"),
            build_stat_array("if(min({x}) < max({x}), avg({x}), min({x}))"),
            build_stat_array(
                "if(min({x}) < max({x}) AND stddev_pop({x}) > 0, stddev_pop({x}), 1)"
            ),
        )
        shape = (num_groups, len(CONTINUOUS_INPUTS))
        arrays = (
            np.zeros(num_groups, int),
            np.zeros(num_groups, int),
            np.zeros(shape),
            np.ones(shape),
        )
        for group_id, *values in stats_df.collect():
            for array, value in zip(arrays, values):
                array[group_id] = value
        return cls(group, *arrays)

    def apply(self, inputs_df: DataFrame) -> DataFrame:
        """Standardize each row's continuous inputs using its group's statistics."""
        group_stats = {
            "_centers": lookup_matrix_row(self.centers, self.group),
            "_scales": lookup_matrix_row(self.scales, self.group),
        }
        scaled_columns = {
            name: expr(f"({name} - _centers[{i}]) / _scales[{i}]")
            for i, name in enumerate(CONTINUOUS_INPUTS)
        }
        return (
            inputs_df.withColumns(group_stats)
            .withColumns(scaled_columns)
            .drop(*group_stats)
        )


def standardize_features(
    features: DataFrame, keep: Sequence[str] = ("flight_row",)
) -> DataFrame:
    """Build the model matrix, scaling continuous inputs to mean 0 and population variance 1."""
    inputs_df = impute_features(features, keep).drop("imputed_values")
    return Scaling.of(inputs_df).apply(inputs_df)


def shuffled(seed: int, row_id: str) -> list[Column]:
    """Return pseudorandom sort keys that depend only on the seed and row ids, not partitioning."""
    return [xxhash64(lit(seed).cast("bigint"), row_id), col(row_id)]


def assign_folds(
    df: DataFrame, label_col: str, seed: int = DEFAULT_SEED, row_id: str = "flight_row"
) -> DataFrame:
    """Assign a random stratified ``fold_id`` (0 to 4); per class, sizes differ by at most 1."""
    numbered_df = with_row_number(df, "fold_id", shuffled(seed, row_id), by=[label_col])
    return numbered_df.withColumn("fold_id", (col("fold_id") - 1) % NUM_FOLDS)
