"""Queries over the flight history, a flat table with a legacy schema."""

from pyspark.sql import DataFrame, SparkSession

from gatewatch.features import history
from gatewatch.folders import FolderPath
from gatewatch.sources.tables import read_table


def history_feature_bundle(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Return the target, context columns and date and time features for each historical flight."""
    return _load_feature_bundle(spark, data_dir).rows


def history_delay_calendar(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Compute the late departure rate by month, week, weekday and scheduled hour."""
    return history.delay_rates_by_calendar(_load_feature_bundle(spark, data_dir))


def history_column_roles(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Profile each feature's type (numeric or categorical), completeness and cardinality."""
    return history.profile_feature_columns(_load_feature_bundle(spark, data_dir))


def _load_feature_bundle(
    spark: SparkSession, data_dir: FolderPath
) -> history.FeatureBundle:
    return history.build_feature_bundle(read_table(spark, data_dir, "flight_history"))
