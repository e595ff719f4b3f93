"""Helpers shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from gatewatch.features.table import build_feature_table
from gatewatch.folders import FolderPath
from gatewatch.model.risk_model import RiskModel
from gatewatch.operators.scratch import new_scratch_folder
from gatewatch.schemas import INPUT_TABLES
from gatewatch.sources.inputs import read_inputs


def load_features(
    spark: SparkSession, data_dir: FolderPath, *side_tables: str
) -> DataFrame:
    """Build the feature table. Pass the required ``side_tables`` to avoid scanning the others."""
    table_names = ("flights", *side_tables) if side_tables else INPUT_TABLES
    return build_feature_table(**read_inputs(spark, data_dir, table_names))


def load_scored_features(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Build the feature table and add ``risk_score`` using the model saved in ``data_dir``."""
    return RiskModel.load(spark, data_dir).score(load_features(spark, data_dir))


def resolve_output_folder(
    spark: SparkSession, out_dir: FolderPath | None
) -> FolderPath:
    """Return ``out_dir``, defaulting to a new scratch folder in shared storage."""
    return new_scratch_folder(spark, "output") if out_dir is None else out_dir
