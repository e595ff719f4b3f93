"""Revalidate the latest export without building features or training."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from gatewatch.folders import FolderPath, has_success_marker
from gatewatch.operators.frames import named
from gatewatch.sources.exports import (
    EXPORT_PREFIX,
    EXPORT_SUFFIX,
    find_latest_export,
    read_export,
    run_folder,
    read_run_id,
)
from gatewatch.sources.tables import table_path
from gatewatch.triage.bands import EXPORT_RULE, BandRule
from gatewatch.triage.checks import FAILURE_COUNT_COLUMNS, run_all_checks


def check_latest_in_folder(
    spark: SparkSession, out_dir: FolderPath, rule: BandRule = EXPORT_RULE
) -> DataFrame:
    """Validate the latest export in ``out_dir`` and return one result row; no export is a failure.

    The export is ``stale`` if a later run of the same name failed validation and left it in place.
    """
    latest_export = find_latest_export(spark, out_dir)
    if latest_export is None:
        return _missing_export_result(spark).withColumn("stale", lit(False))
    validation_path = table_path(run_folder(out_dir, latest_export.name), "validation")
    last_run = (
        spark.read.parquet(validation_path).first()
        if has_success_marker(spark, validation_path)
        else None
    )
    is_stale = last_run is not None and last_run.run_id != read_run_id(
        spark, latest_export.path
    )
    result_df = run_all_checks(
        read_export(spark, latest_export.path), rule=rule
    ).withColumn("stale", lit(is_stale))
    return _with_export_metadata(
        result_df, latest_export.name, latest_export.modified_at
    )


def check_latest_in_archive(
    archive_df: DataFrame, rule: BandRule = EXPORT_RULE
) -> DataFrame:
    """Validate the latest export in an archive table with ``export_name`` and ``modified_at``."""
    export_name = col("export_name")
    latest_export = (
        archive_df.filter(
            export_name.startswith(EXPORT_PREFIX) & export_name.endswith(EXPORT_SUFFIX)
        )
        .select("export_name", "modified_at")
        .orderBy(desc("modified_at"), export_name.desc())
        .first()
    )
    if latest_export is None:
        return _missing_export_result(archive_df.sparkSession)
    return _with_export_metadata(
        run_all_checks(
            archive_df.filter(export_name == latest_export.export_name), rule=rule
        ),
        *latest_export,
    )


def _missing_export_result(spark: SparkSession) -> DataFrame:
    zero_counts = (
        f"0L AS {col_name}"
        for col_name in ("row_count", *FAILURE_COUNT_COLUMNS.values())
    )
    result_df = spark.range(1).selectExpr(
        *zero_counts, "'no_export' first_failure", "'FAIL' verdict"
    )
    return _with_export_metadata(result_df, None, None)


def _with_export_metadata(
    result_df: DataFrame, export_name: str | None, modified_at: datetime | None
) -> DataFrame:
    # Cast from a string to stay timezone-naive; a datetime literal would use the local time zone.
    modified_at_col = lit(modified_at and modified_at.isoformat()).cast("timestamp_ntz")
    return result_df.select(
        *named(
            export_name=lit(export_name).cast("string"), modified_at=modified_at_col
        ),
        "*",
    )
