"""Publish one ranked CSV partition per day, resuming after an interrupted run.

A day is published once its partition has a success marker, which is written only after Spark has
committed all of its part files. Classes are assigned per day, so days are independent and a
restart can skip those already published.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from gatewatch.features.flights import build_destination_flags, prepare_flights
from gatewatch.features.table import join_features, aggregate_side_tables
from gatewatch.folders import (
    FolderPath,
    join_path,
    has_success_marker,
    mark_finished,
    list_partition_values,
)
from gatewatch.jobs.scoring import score_for_export
from gatewatch.model.risk_model import RiskModel
from gatewatch.operators.frames import named
from gatewatch.operators.scratch import staged
from gatewatch.schemas import EXPORT_COLUMNS, SIDE_TABLES
from gatewatch.sources.exports import read_export
from gatewatch.sources.inputs import load_inputs
from gatewatch.sources.notes import write_input_report
from gatewatch.sources.tables import CSV_OPTIONS
from gatewatch.triage.bands import CLASSES, TRIAGE_RULE, BandRule
from gatewatch.triage.ranking import DAY_KEY, rank_and_band

DAYS_PER_COMMIT = 7


def publish_daily_exports(
    spark: SparkSession,
    data_dir: FolderPath,
    model_dir: FolderPath,
    out_dir: FolderPath,
    *,
    rule: BandRule = TRIAGE_RULE,
    days_per_commit: int = DAYS_PER_COMMIT,
) -> list[str]:
    """Write ``daily/day=<date>`` for every unpublished date, and return those dates.

    Days are written in batches of ``days_per_commit``, so an interruption loses at most one batch.
    Missing input data is reported in ``notes``, and malformed CSV records in ``rejected_records``.
    """
    model = RiskModel.load(spark, model_dir)
    inputs = load_inputs(spark, data_dir)
    write_input_report(inputs, out_dir)
    features_df = _build_features_excluding_days(
        inputs, list_published_days(spark, out_dir)
    )
    scored_df = score_for_export(features_df, model, "flight_row")
    with staged(
        rank_and_band(scored_df, rule, band_by=DAY_KEY).select(*EXPORT_COLUMNS)
    ) as ranked_df:
        days = sorted(
            row.dep_date.isoformat()
            for row in ranked_df.select(*DAY_KEY).distinct().collect()
        )
        for start in range(0, len(days), days_per_commit):
            _write_day_partitions(
                ranked_df, days[start : start + days_per_commit], out_dir
            )
    return days


def list_published_days(spark: SparkSession, out_dir: FolderPath) -> list[str]:
    """List the dates whose partition has a success marker."""
    days = list_partition_values(spark, join_path(out_dir, "daily"), "day")
    return [
        day
        for day in days
        if has_success_marker(spark, _day_partition_path(out_dir, day))
    ]


def read_published_exports(spark: SparkSession, out_dir: FolderPath) -> DataFrame:
    """Read the rows of all published days."""
    return read_export(
        spark,
        [
            _day_partition_path(out_dir, day)
            for day in list_published_days(spark, out_dir)
        ],
    )


def summarise_daily_exports(exported_df: DataFrame) -> DataFrame:
    """Return the row count, flight count per class and top-ranked flight for each date."""

    def top_ranked_value(col_name: str) -> Column:
        return F.max(when(col("daily_rank") == 1, col(col_name)))

    return exported_df.groupBy(*DAY_KEY).agg(
        count("*").alias("row_count"),
        *(
            count_if(col("daily_class") == c).alias(f"{c.lower()}_flights")
            for c in CLASSES
        ),
        *named(
            top_company_id=top_ranked_value("company_id"),
            top_flight_number=top_ranked_value("flight_number"),
            top_score=top_ranked_value("risk_score"),
        ),
    )


def _build_features_excluding_days(
    inputs: dict[str, DataFrame], excluded_days: Sequence[str]
) -> DataFrame:
    """Build features for all but ``excluded_days``. Filters also push down to side table scans."""
    totals_df = aggregate_side_tables(*map(inputs.get, SIDE_TABLES))
    excluded_dates = [lit(day).cast("date") for day in excluded_days]
    return join_features(
        prepare_flights(inputs["flights"]).filter(
            ~col("dep_date").isin(excluded_dates)
        ),
        (
            None
            if totals_df is None
            else totals_df.filter(~col("flight_day").isin(excluded_dates))
        ),
        build_destination_flags(inputs["airports"]) if "airports" in inputs else None,
    )


def _write_day_partitions(
    ranked_df: DataFrame, days: Sequence[str], out_dir: FolderPath
) -> None:
    """Write and mark ``days``. Dynamic overwrite replaces partial output for these days only."""
    batch_df = ranked_df.filter(col("dep_date").between(days[0], days[-1]))
    batch_df = batch_df.withColumn("day", col("dep_date")).orderBy("day", "daily_rank")
    writer = batch_df.write.mode("overwrite").options(
        partitionOverwriteMode="dynamic", **CSV_OPTIONS
    )
    writer.partitionBy("day").csv(join_path(out_dir, "daily"))
    for day in days:
        mark_finished(ranked_df.sparkSession, _day_partition_path(out_dir, day))


def _day_partition_path(out_dir: FolderPath, day: str) -> str:
    return join_path(out_dir, f"daily/day={day}")
