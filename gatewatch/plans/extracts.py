"""Queries over the raw CSV deliveries in ``extract_files`` and ``extract_lines``."""

from pyspark.sql import DataFrame, SparkSession

from gatewatch.extracts import features
from gatewatch.extracts.features import DeliveryFeatures
from gatewatch.extracts.scan import Extracts, explode_header_columns
from gatewatch.folders import FolderPath
from gatewatch.jobs import deliveries
from gatewatch.jobs.bundle_loading import load_bundles
from gatewatch.model.risk_model import RiskModel
from gatewatch.plans.common import resolve_output_folder
from gatewatch.sources.tables import read_table


def scan_extract_files(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Parse each line into fields, or flag it as malformed."""
    return Extracts.read(spark, data_dir).scan()


def normalize_headers(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Return the normalised name of each raw column, numbering any duplicate names."""
    return explode_header_columns(read_table(spark, data_dir, "extract_files"))


def infer_column_types(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Infer each raw column's type from all its rows, using an 80% match threshold."""
    count_cols = ("row_count", "number_count", "time_count")
    profile = Extracts.read(spark, data_dir).profile()
    return profile.select(
        "file_id", "column_position", "column_name", *count_cols, "inferred_type"
    )


def resolve_aliases(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Map each file's standard fields to their source columns and report their completeness."""
    return features.resolve_aliases(Extracts.read(spark, data_dir))


def input_notes(
    spark: SparkSession, data_dir: FolderPath, out_dir: FolderPath | None = None
) -> DataFrame:
    """Write data quality notes on each delivery's missing files and columns and affected rows."""
    extracts = Extracts.read(spark, data_dir)
    return deliveries.write_data_quality_notes(
        extracts, resolve_output_folder(spark, out_dir)
    )


def load_extract_bundles(
    spark: SparkSession, data_dir: FolderPath, out_dir: FolderPath | None = None
) -> DataFrame:
    """Load deliveries into typed tables, rejecting any without flights, and return a load report."""
    return load_bundles(
        Extracts.read(spark, data_dir), resolve_output_folder(spark, out_dir)
    )


def extract_flights(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Combine all flight files into one typed table with calendar, turn and delay columns."""
    return _load_delivery_features(spark, data_dir, "flights").flights()


def extract_passenger_mix(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Return passenger counts and mix per delivery, flight and day."""
    return _load_delivery_features(spark, data_dir, "pnr_flight").passenger_mix()


def extract_request_counts(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Count service requests per delivery, flight and day; undated files get dates from bookings."""
    return _load_delivery_features(
        spark, data_dir, "pnr_flight", "pnr_remarks"
    ).request_counts()


def extract_bag_totals(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Return total and transfer bags per delivery, flight and day, from counts, flags or rows."""
    return _load_delivery_features(spark, data_dir, "bag_records").bag_totals()


def extract_feature_table(
    spark: SparkSession, data_dir: FolderPath, out_dir: FolderPath | None = None
) -> DataFrame:
    """Build and write each delivery's feature table, with data quality notes on missing inputs."""
    extracts = Extracts.read(spark, data_dir)
    return deliveries.write_delivery_features(
        extracts, resolve_output_folder(spark, out_dir)
    )


def extract_scoring_run(
    spark: SparkSession, data_dir: FolderPath, out_dir: FolderPath | None = None
) -> DataFrame:
    """Score every delivery with the saved model, and export those that pass validation."""
    model = RiskModel.load(spark, data_dir)
    extracts = Extracts.read(spark, data_dir)
    return deliveries.score_deliveries(
        extracts, model, resolve_output_folder(spark, out_dir)
    )


def _load_delivery_features(
    spark: SparkSession, data_dir: FolderPath, *datasets: str
) -> DeliveryFeatures:
    return DeliveryFeatures(Extracts.read(spark, data_dir).only(*datasets))
