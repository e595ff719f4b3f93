"""Queries that build the feature table, its intermediate aggregates and its data quality audits."""

from pyspark.sql import DataFrame, SparkSession

from gatewatch.features import audits, flights, totals
from gatewatch.features.warehouse import build_warehouse_table
from gatewatch.folders import FolderPath
from gatewatch.jobs.incremental import upsert_weekly_batches
from gatewatch.jobs.reports import write_feature_table
from gatewatch.plans.common import load_features, resolve_output_folder
from gatewatch.schemas import FEEDS, SIDE_TABLES
from gatewatch.sources.inputs import read_input, read_inputs


def prepare_flights(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Return scheduled flights with calendar features, turn slack, delay and the delay label."""
    return flights.prepare_flights(read_input(spark, data_dir, "flights"))


def passenger_mix(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Count passengers, basic economy fares, children, lap infants and strollers per flight-day."""
    return totals.passenger_mix(read_input(spark, data_dir, "pnr_flight"))


def request_counts(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Count special service requests per flight and day."""
    remarks_df = read_input(spark, data_dir, "pnr_remarks")
    return totals.request_counts(remarks_df, passenger_mix(spark, data_dir))


def backfill_request_days(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Count requests against every day their flight has bookings, ignoring the request's date."""
    remarks_df = read_input(spark, data_dir, "pnr_remarks")
    return totals.backfill_request_days(remarks_df, passenger_mix(spark, data_dir))


def bag_totals(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Count total bags and transfer bags per flight and day."""
    return totals.bag_totals(read_input(spark, data_dir, "bag_records"))


def feature_table(
    spark: SparkSession, data_dir: FolderPath, out_dir: FolderPath | None = None
) -> DataFrame:
    """Build and write the feature table, with one row per scheduled flight."""
    return write_feature_table(
        load_features(spark, data_dir), resolve_output_folder(spark, out_dir)
    )


def feature_table_sql(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Build the warehouse feature table, which keeps all flights, nulls and unclipped ratios."""
    return build_warehouse_table(**read_inputs(spark, data_dir))


def incremental_feature_upsert(
    spark: SparkSession, data_dir: FolderPath, out_dir: FolderPath | None = None
) -> DataFrame:
    """Upsert the inputs into a stored feature table in weekly batches, by ingestion time."""
    return upsert_weekly_batches(spark, data_dir, resolve_output_folder(spark, out_dir))


def column_coverage(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Report the completeness of every column in the five input tables."""
    return audits.column_coverage(read_inputs(spark, data_dir))


def indicator_spellings(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """List each distinct raw value of the booking flags with its frequency and parsed value."""
    return audits.indicator_spellings(read_input(spark, data_dir, "pnr_flight"))


def international_flags(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Report whether each arrival station is in the airport lookup and is international."""
    return audits.audit_international_flags(
        **read_inputs(spark, data_dir, ("flights", "airports"))
    )


def join_coverage(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Count unmatched rows on both sides of the joins between flights and the side tables."""
    side_tables = read_inputs(spark, data_dir, SIDE_TABLES)
    return audits.join_coverage(prepare_flights(spark, data_dir), side_tables)


def feed_lateness(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Report each feed's ingestion lag in days, to show when a day's features are final."""
    return audits.feed_lateness(read_inputs(spark, data_dir, FEEDS))


def repeated_flight_keys(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Find flights with duplicate join keys, which all receive the same passenger counts."""
    return audits.repeated_flight_keys(
        prepare_flights(spark, data_dir), passenger_mix(spark, data_dir)
    )


def feature_variant_diff(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Reconcile the feature table with its warehouse variant, column by column."""
    return audits.feature_variant_diff(
        load_features(spark, data_dir), feature_table_sql(spark, data_dir)
    )
