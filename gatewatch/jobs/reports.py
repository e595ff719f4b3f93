"""Write a run's supporting tables: features, the EDA report and feature importances."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gatewatch.exploration import charts
from gatewatch.exploration.summary import eda_statistics
from gatewatch.features.table import sort_by_flight_key
from gatewatch.folders import FolderPath
from gatewatch.model.risk_model import RiskModel
from gatewatch.operators.frames import run_concurrently
from gatewatch.sources.tables import write_csv, write_table

REPORT_TABLES = {
    "eda_summary": eda_statistics,
    "delay_histogram": charts.delay_histogram,
    "tight_turns_by_day": charts.tight_turns_by_day,
    "transfer_density_by_class": charts.transfer_density_by_class,
    "load_delay_points": charts.load_delay_points,
}

REPORT_COLUMNS = (
    "dep_date",
    "turn_sched",
    "turn_min",
    "load_factor",
    "ssr_rate",
    "transfer_bag_ratio",
    "dep_delay_min",
    "is_high_delay",
)


def write_feature_table(features_df: DataFrame, out_dir: FolderPath) -> DataFrame:
    """Overwrite ``features``, sorted by company, date and flight number, and read it back."""
    return write_table(sort_by_flight_key(features_df), out_dir, "features")


def write_eda_report(features_df: DataFrame, out_dir: FolderPath) -> DataFrame:
    """Overwrite the summary and the four chart tables, and return the summary.

    ``features_df`` is evaluated several times, so checkpoint it if it is expensive to compute.
    """

    def write_report_table(name: str) -> DataFrame:
        return write_table(REPORT_TABLES[name](features_df), out_dir, name)

    write_jobs = (partial(write_report_table, name) for name in REPORT_TABLES)
    summary_df, *_ = run_concurrently(features_df.sparkSession, write_jobs)
    return summary_df


def write_feature_importance(
    spark: SparkSession, model: RiskModel, out_dir: FolderPath
) -> DataFrame:
    """Overwrite the ``feature_importance`` CSV, highest first; return the nine ranked features."""
    importance_df = model.importance(spark)
    write_csv(
        importance_df.drop("importance_rank").coalesce(1), out_dir, "feature_importance"
    )
    return importance_df
