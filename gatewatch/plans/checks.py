"""Queries that validate the archived exports in ``score_exports``."""

from pyspark.sql import DataFrame, SparkSession

from gatewatch.folders import FolderPath
from gatewatch.jobs.checking import check_latest_in_archive
from gatewatch.sources.tables import read_table
from gatewatch.triage import checks

_EXPORT_KEY = ("export_name",)


def check_completeness(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Check each export for missing values in required columns."""
    return checks.check_completeness(_read_score_exports(spark, data_dir), _EXPORT_KEY)


def check_daily_ranks(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Check that each date's ranks run from 1 to n without gaps or duplicates."""
    return checks.check_daily_ranks(_read_score_exports(spark, data_dir), _EXPORT_KEY)


def check_class_shares(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Check that each export's class shares match the quantiles within five percentage points."""
    return checks.check_class_shares(_read_score_exports(spark, data_dir), _EXPORT_KEY)


def check_slack(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Check that no flight flagged as a tight turn has positive slack."""
    return checks.check_slack(_read_score_exports(spark, data_dir), _EXPORT_KEY)


def check_all_exports(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Run all checks and return each export's violation counts and overall result."""
    return checks.run_all_checks(
        _read_score_exports(spark, data_dir), _EXPORT_KEY, greatest=["modified_at"]
    )


def check_latest_export(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Return PASS or FAIL for the latest export."""
    return check_latest_in_archive(_read_score_exports(spark, data_dir))


def _read_score_exports(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    return read_table(spark, data_dir, "score_exports")
