"""Queries that run the end-to-end pipelines with their default settings."""

from pyspark.sql import DataFrame, SparkSession

from gatewatch.folders import FolderPath
from gatewatch.jobs import daily_export, scoring
from gatewatch.plans.common import resolve_output_folder

RUN_NAME = "departures"


def train_score_export_run(
    spark: SparkSession, data_dir: FolderPath, out_dir: FolderPath | None = None
) -> DataFrame:
    """Build features, report, train, rank, band, validate and export; return the ranked flights."""
    return scoring.train_and_score(
        spark, data_dir, resolve_output_folder(spark, out_dir), RUN_NAME
    ).flights


def saved_model_scoring_run(
    spark: SparkSession, data_dir: FolderPath, out_dir: FolderPath | None = None
) -> DataFrame:
    """Rank, band, validate and export with the saved model; return the ranked flights."""
    output_dir = resolve_output_folder(spark, out_dir)
    return scoring.score_with_saved_model(
        spark, data_dir, data_dir, output_dir, RUN_NAME
    ).flights


def resumable_daily_export(
    spark: SparkSession, data_dir: FolderPath, out_dir: FolderPath | None = None
) -> DataFrame:
    """Publish any missing daily exports, then read back and summarise all published days."""
    output_dir = resolve_output_folder(spark, out_dir)
    daily_export.publish_daily_exports(spark, data_dir, data_dir, output_dir)
    return daily_export.summarise_daily_exports(
        daily_export.read_published_exports(spark, output_dir)
    )
