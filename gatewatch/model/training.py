"""Train the delay model: single fit, cross-validated fit with calibration, and recalibration."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, posexplode

from gatewatch.model.matrix import (
    DEFAULT_SEED,
    NUM_FOLDS,
    Scaling,
    assign_folds,
    compute_imputation_values,
    compute_medians,
    select_model_inputs,
    standardize_features,
)
from gatewatch.model.risk_model import RiskModel
from gatewatch.operators.frames import (
    create_local_table,
    lookup_matrix_row,
    run_concurrently,
)
from gatewatch.operators.logistic import fit_logistic_models, margin
from gatewatch.operators.scratch import checkpoint
from gatewatch.schemas import MODEL_INPUTS, MODEL_PARAMETERS

TERMS = ("intercept", *MODEL_INPUTS)

# Every fold needs at least one flight of each class.
MIN_CLASS_SIZE = NUM_FOLDS


def fit_logistic(features: DataFrame) -> DataFrame:
    """Fit one L2-regularized logistic regression on all flights.

    The coefficients are null if only one class is present.
    """
    fit = fit_logistic_models(
        standardize_features(features, ()), MODEL_INPUTS, col("target")
    )
    return create_local_table(
        features.sparkSession,
        zip(TERMS, fit.coefficients[0]),
        "term string, coefficient double",
    )


def train_model(
    features: DataFrame, seed: int = DEFAULT_SEED, row_id: str = "flight_row"
) -> RiskModel:
    """Train the five-fold calibrated model, storing each continuous input's median for imputation.

    Raises ``ValueError`` if a model input or the target is missing, or if either class has fewer
    than five flights.
    """
    inputs_df = prepare_training_inputs(features, seed, row_id)
    actions = [lambda: train_on_folds(inputs_df), lambda: compute_medians(inputs_df)]
    model, imputation_values = run_concurrently(features.sparkSession, actions)
    return RiskModel(model.folds, imputation_values)


def prepare_training_inputs(
    features: DataFrame, seed: int, row_id: str = "flight_row"
) -> DataFrame:
    """Checkpoint only the inputs, target and fold id, which training scans repeatedly."""
    folds_df = assign_folds(
        select_model_inputs(features, [row_id]), "target", seed, row_id
    )
    return checkpoint(folds_df.drop(row_id))


def train_on_folds(inputs_df: DataFrame) -> RiskModel:
    """Train a model on the output of :func:`prepare_training_inputs`."""
    imputation_values = compute_imputation_values(inputs_df)
    imputed_df = inputs_df.fillna(imputation_values)
    scaling = Scaling.of(imputed_df)
    (model,) = train_group_models(imputed_df, scaling)
    if model is None:
        raise ValueError(
            f"Training needs {MIN_CLASS_SIZE} late and {MIN_CLASS_SIZE} other flights; "
            f"got {scaling.late_flights[0]} late among {scaling.flights[0]}"
        )
    return RiskModel(model.folds, imputation_values)


def train_group_models(
    inputs_df: DataFrame, scaling: Scaling
) -> list[RiskModel | None]:
    """Train one model per ``scaling`` group in shared passes; ``None`` if a class is too small.

    Each fold's weights are fitted on the other four folds, then calibrated on that fold's
    held-out flights. There is no final refit.
    """
    num_groups = len(scaling.flights)
    minority_counts = np.minimum(
        scaling.late_flights, scaling.flights - scaling.late_flights
    )
    is_trainable = minority_counts >= MIN_CLASS_SIZE
    if not is_trainable.any():
        return [None] * num_groups

    scaled_df = scaling.apply(inputs_df)
    base_model_id = scaling.group * NUM_FOLDS
    other_folds = explode(
        array(*((col("fold_id") + i) % NUM_FOLDS for i in range(1, NUM_FOLDS)))
    )
    fits = fit_logistic_models(
        scaled_df.withColumn("_other_fold", other_folds),
        MODEL_INPUTS,
        col("target"),
        model=base_model_id + col("_other_fold"),
        models=num_groups * NUM_FOLDS,
    )
    weights = np.nan_to_num(fits.coefficients)

    holdout_df = (
        scaled_df.withColumn("model", base_model_id + col("fold_id"))
        .withColumn("_weights", lookup_matrix_row(weights, col("model")))
        .select("model", "target", margin("_weights", MODEL_INPUTS).alias("margin"))
    )
    holdout_counts = np.repeat(scaling.flights, NUM_FOLDS) - fits.rows
    holdout_positives = np.repeat(scaling.late_flights, NUM_FOLDS) - fits.target_sums
    calibration_params = _fit_platt_scaling(
        checkpoint(holdout_df), holdout_positives, holdout_counts - holdout_positives
    )

    def build_fold_params(group_id: int, fold_id: int) -> dict[str, float]:
        intercept, *slopes = weights[group_id * NUM_FOLDS + fold_id]
        offset, slope = calibration_params[group_id * NUM_FOLDS + fold_id]
        centers = scaling.centers[group_id]
        scales = scaling.scales[group_id]
        values = [intercept, slope, offset, *slopes, *centers, *scales]
        return dict(zip(MODEL_PARAMETERS, map(float, values), strict=True))

    return [
        (
            RiskModel({i: build_fold_params(group_id, i) for i in range(NUM_FOLDS)})
            if is_trainable[group_id]
            else None
        )
        for group_id in range(num_groups)
    ]


def recalibrate(model: RiskModel, features: DataFrame) -> DataFrame:
    """Refit each fold's Platt scaling on all of ``features``, keeping its weights fixed."""
    margins_df = checkpoint(
        select_model_inputs(features).select("target", model.margins().alias("margins"))
    )
    positive_count, negative_count = margins_df.selectExpr(
        "count_if(target = 1)", "count_if(target = 0)"
    ).first()
    calibration_params = _fit_platt_scaling(
        margins_df.select("target", posexplode("margins").alias("model", "margin")),
        np.full(len(model.folds), positive_count),
        np.full(len(model.folds), negative_count),
    )
    return create_local_table(
        features.sparkSession,
        (
            (fold_id, positive_count, negative_count, slope, offset)
            for fold_id, (offset, slope) in zip(sorted(model.folds), calibration_params)
        ),
        "fold_id bigint, late_flights bigint, other_flights bigint,"
        " calib_slope double, calib_offset double",
    )


def _fit_platt_scaling(
    margins_df: DataFrame, positive_counts: np.ndarray, negative_counts: np.ndarray
) -> np.ndarray:
    """Fit each model's offset and slope following Platt (1999); soft targets keep them finite."""
    targets = np.column_stack(
        [1 / (negative_counts + 2), (positive_counts + 1) / (positive_counts + 2)]
    )
    soft_target = lookup_matrix_row(targets, col("model"))[col("target")]
    return fit_logistic_models(
        margins_df,
        ["margin"],
        soft_target,
        model=col("model"),
        models=len(targets),
        penalty=0.0,
    ).coefficients
