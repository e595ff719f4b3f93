"""Queries that run each streaming job over all available input and return its sink table."""

from pyspark.sql import DataFrame, SparkSession

from gatewatch.folders import FolderPath
from gatewatch.model.risk_model import RiskModel
from gatewatch.plans.common import resolve_output_folder
from gatewatch.sources.tables import read_table
from gatewatch.streaming import features, ingest, scores, totals
from gatewatch.streaming.feeds import Feeds


def stream_passenger_mix(
    spark: SparkSession, data_dir: FolderPath, out_dir: FolderPath | None = None
) -> DataFrame:
    """Incrementally update each flight's passenger counts from the bookings stream."""
    return totals.track_passenger_mix(
        Feeds(spark, data_dir), resolve_output_folder(spark, out_dir)
    )


def stream_transfer_bag_alerts(
    spark: SparkSession, data_dir: FolderPath, out_dir: FolderPath | None = None
) -> DataFrame:
    """Maintain the list of flights whose transfer bag ratio exceeds 30%."""
    return totals.track_transfer_alerts(
        Feeds(spark, data_dir), resolve_output_folder(spark, out_dir)
    )


def stream_daily_delays(
    spark: SparkSession, data_dir: FolderPath, out_dir: FolderPath | None = None
) -> DataFrame:
    """Incrementally update each airport's daily delay and tight-turn metrics."""
    return totals.track_daily_delays(
        Feeds(spark, data_dir), resolve_output_folder(spark, out_dir)
    )


def stream_feature_table(
    spark: SparkSession, data_dir: FolderPath, out_dir: FolderPath | None = None
) -> DataFrame:
    """Maintain the feature table from the flight, booking, service request and bag streams."""
    features_df = features.track_features(
        Feeds(spark, data_dir), resolve_output_folder(spark, out_dir)
    )
    return features_df.drop("last_received_at")


def stream_score_flights(
    spark: SparkSession, data_dir: FolderPath, out_dir: FolderPath | None = None
) -> DataFrame:
    """Score each flight with the saved model as soon as its record arrives."""
    model = RiskModel.load(spark, data_dir)
    return scores.track_scores(
        Feeds(spark, data_dir), model, resolve_output_folder(spark, out_dir)
    )


def stream_daily_top_risk(
    spark: SparkSession, data_dir: FolderPath, out_dir: FolderPath | None = None
) -> DataFrame:
    """Maintain the five highest-risk departures for each day."""
    model = RiskModel.load(spark, data_dir)
    top_risks_df = scores.track_top_risks(
        Feeds(spark, data_dir), model, resolve_output_folder(spark, out_dir)
    )
    return top_risks_df.select(
        "dep_date",
        "daily_rank",
        "flight_row",
        "company_id",
        "flight_number",
        "risk_score",
    )


def stream_extract_ingest(
    spark: SparkSession, data_dir: FolderPath, out_dir: FolderPath | None = None
) -> DataFrame:
    """Ingest raw lines as they arrive, and count the valid, malformed and empty lines per file."""
    lines_df = ingest.ingest_lines(
        Feeds(spark, data_dir), resolve_output_folder(spark, out_dir)
    )
    return ingest.ingest_summary(read_table(spark, data_dir, "extract_files"), lines_df)
