"""Queries that prepare inputs for, train and evaluate the delay model."""

from pyspark.sql import DataFrame, SparkSession

from gatewatch.folders import FolderPath
from gatewatch.jobs.reports import write_feature_importance
from gatewatch.model import (
    backtest,
    evaluation,
    matrix,
    monitoring,
    retraining,
    training,
)
from gatewatch.model.risk_model import RiskModel
from gatewatch.operators.scratch import checkpoint
from gatewatch.plans.common import (
    load_features,
    resolve_output_folder,
    load_scored_features,
)
from gatewatch.plans.features import feature_table_sql, prepare_flights
from gatewatch.schemas import MODEL_INPUTS
from gatewatch.sources.inputs import read_inputs


def impute_features(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Return model inputs from the warehouse feature table, imputing nulls with medians."""
    return matrix.impute_features(feature_table_sql(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Build the model matrix: eight standardised inputs, the international flag and the target."""
    return matrix.standardize_features(load_features(spark, data_dir))


def stratified_folds(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Assign flights to five shuffled folds, stratified by the delay label."""
    labelled_df = prepare_flights(spark, data_dir).select("flight_row", "is_high_delay")
    return matrix.assign_folds(labelled_df, "is_high_delay")


def fit_logistic(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Fit a single regularised logistic regression on all flights and return its coefficients."""
    return training.fit_logistic(load_features(spark, data_dir))


def train_calibrated_model(
    spark: SparkSession, data_dir: FolderPath, out_dir: FolderPath | None = None
) -> DataFrame:
    """Train and save the five-fold calibrated model, and return its per-fold parameters."""
    model = training.train_model(load_features(spark, data_dir))
    model.save(spark, resolve_output_folder(spark, out_dir))
    return model.to_frame(spark)


def feature_importance(
    spark: SparkSession, data_dir: FolderPath, out_dir: FolderPath | None = None
) -> DataFrame:
    """Train the model and write its features ranked by the magnitude of their mean coefficient."""
    model = training.train_model(load_features(spark, data_dir))
    return write_feature_importance(spark, model, resolve_output_folder(spark, out_dir))


def model_roundtrip(
    spark: SparkSession, data_dir: FolderPath, out_dir: FolderPath | None = None
) -> DataFrame:
    """Train, save and reload a model, then score every flight with both copies."""
    model_dir = resolve_output_folder(spark, out_dir)
    columns = ("flight_row", "is_high_delay", *MODEL_INPUTS)
    features_df = checkpoint(load_features(spark, data_dir).select(*columns))
    model = training.train_model(features_df)
    model.save(spark, model_dir)
    reloaded_model = RiskModel.load(spark, model_dir)
    return reloaded_model.score(model.score(features_df), "reloaded_score").drop(
        *MODEL_INPUTS
    )


def score_incomplete_flights(
    spark: SparkSession, data_dir: FolderPath, out_dir: FolderPath | None = None
) -> DataFrame:
    """Train, save and reload a model, then score the warehouse table using median imputation."""
    model_dir = resolve_output_folder(spark, out_dir)
    training.train_model(load_features(spark, data_dir)).save(spark, model_dir)
    model = RiskModel.load(spark, model_dir)
    scored_df = model.completed(model.score(feature_table_sql(spark, data_dir)))
    return scored_df.select("flight_row", *MODEL_INPUTS, "imputed_values", "risk_score")


def cross_validated_quality(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Compute the Brier score and ROC AUC of a newly trained model on each held-out fold."""
    return evaluation.cross_validated_quality(load_features(spark, data_dir))


def recalibrate_saved_model(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Refit the saved model's sigmoid calibration on current flights."""
    return training.recalibrate(
        RiskModel.load(spark, data_dir), load_features(spark, data_dir)
    )


def rolling_retrain_scores(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Score each day's flights with a model trained only on the preceding two weeks."""
    return retraining.rolling_scores(load_features(spark, data_dir))


def station_models(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Fit a separate logistic regression for each departure airport."""
    return retraining.station_models(load_features(spark, data_dir))


def predict_probability(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Predict each flight's calibrated probability of a late departure with the saved model."""
    return load_scored_features(spark, data_dir).select(
        "flight_row", "dep_date", "risk_score"
    )


def point_in_time_backtest(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Return each flight's point-in-time score two hours before departure and its final score."""
    return backtest.backtest(
        RiskModel.load(spark, data_dir), read_inputs(spark, data_dir)
    )


def model_quality(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Compute the saved model's Brier score and exact ROC AUC on current flights."""
    return evaluation.model_quality(load_scored_features(spark, data_dir))


def approx_daily_model_quality(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Compute approximate daily metrics for the saved model, to show when it needs retraining."""
    return evaluation.approximate_model_quality(
        load_scored_features(spark, data_dir), by=["dep_date"]
    )


def calibration_table(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Compare the saved model's predicted probabilities with observed late departure rates."""
    return evaluation.calibration_table(load_scored_features(spark, data_dir))


def score_explanations(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Return the features with the largest positive and negative effect on each flight's score."""
    return monitoring.explain_scores(
        RiskModel.load(spark, data_dir), load_features(spark, data_dir)
    )


def input_drift(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Measure daily feature drift relative to the saved model's training data."""
    return monitoring.input_drift(
        RiskModel.load(spark, data_dir), load_features(spark, data_dir)
    )
