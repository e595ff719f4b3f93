"""Exploratory queries over the flights: summary statistics and chart data."""

from pyspark.sql import DataFrame, SparkSession

from gatewatch.exploration import charts, summary
from gatewatch.folders import FolderPath
from gatewatch.jobs.reports import REPORT_COLUMNS, write_eda_report
from gatewatch.operators.scratch import checkpoint
from gatewatch.plans.common import load_features, resolve_output_folder
from gatewatch.plans.features import prepare_flights
from gatewatch.schemas import ORIGIN


def eda_report(
    spark: SparkSession, data_dir: FolderPath, out_dir: FolderPath | None = None
) -> DataFrame:
    """Write the twelve summary statistics and four chart tables, and return the statistics."""
    features_df = checkpoint(load_features(spark, data_dir).select(*REPORT_COLUMNS))
    return write_eda_report(features_df, resolve_output_folder(spark, out_dir))


def delay_summary(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Summarise mean delay, share of late departures, tight turns and mean transfer-bag ratio."""
    return summary.delay_summary(load_features(spark, data_dir, "bag_records"))


def load_factor_summary(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Summarise load factor and its correlation with delay."""
    return summary.load_factor_summary(load_features(spark, data_dir, "pnr_flight"))


def station_delay_summary(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Return the summary statistics for each departure airport."""
    features_df = load_features(spark, data_dir, "pnr_flight", "bag_records")
    return summary.summary_statistics(features_df, by=[ORIGIN])


def request_effect_test(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Test whether service requests are associated with late departures, controlling for load."""
    return summary.request_effect_test(
        load_features(spark, data_dir, "pnr_flight", "pnr_remarks")
    )


def feature_signal_audit(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Report which model features are constant, mostly zero or unrelated to late departure."""
    return summary.feature_signal_audit(load_features(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Return approximate medians and 95th percentiles of the continuous model features."""
    return summary.approximate_feature_quantiles(load_features(spark, data_dir))


def delay_histogram(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Return a histogram of departure delay with 40 equal-width bins."""
    return charts.delay_histogram(prepare_flights(spark, data_dir))


def tight_turns_by_day(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Count flights per day whose scheduled ground time is at most the minimum turn time."""
    return charts.tight_turns_by_day(prepare_flights(spark, data_dir))


def transfer_density_by_class(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Return the distribution of the transfer-bag ratio for on-time and for late flights."""
    return charts.transfer_density_by_class(
        load_features(spark, data_dir, "bag_records")
    )


def load_delay_points(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Return the weighted points for the scatter plot of delay against load factor."""
    return charts.load_delay_points(load_features(spark, data_dir, "pnr_flight"))


def load_delay_lowess(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Return the exact robust LOWESS trend of delay against load factor."""
    return charts.load_delay_lowess(load_features(spark, data_dir, "pnr_flight"))


def approx_load_delay_trend(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Approximate :func:`load_delay_lowess` on a fixed grid, for high-cardinality load factors."""
    return charts.approximate_load_delay_trend(
        load_features(spark, data_dir, "pnr_flight")
    )
