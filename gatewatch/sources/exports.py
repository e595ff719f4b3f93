"""Read and write ranked exports: CSV with a header, sorted by date and rank."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from gatewatch.folders import (
    DirectoryEntry,
    FolderPath,
    join_path,
    list_entries,
    has_success_marker,
    mark_finished,
    touch,
)
from gatewatch.operators.frames import ensure_columns, require_columns
from gatewatch.operators.ordering import is_sorted_by
from gatewatch.schemas import EXPORT_COLUMNS, EXPORT_TYPES
from gatewatch.sources.csv_files import parse_as, read_csv_text
from gatewatch.sources.tables import write_csv

EXPORT_PREFIX = "test_"
EXPORT_SUFFIX = ".csv"

# Prefix of the empty marker file in an export folder. The suffix is the ID of the writing run.
_RUN_MARKER = "_RUN_"


def export_name(run_name: str) -> str:
    """Return ``test_`` plus the run name, normalized to lowercase letters, digits and underscores."""
    return EXPORT_PREFIX + (
        "_".join(re.findall("[a-z0-9]+", run_name.lower())) or "output"
    )


def run_folder(out_dir: FolderPath, name: str) -> str:
    """Return the folder for the notes, checks and summaries of export ``name``'s latest run."""
    return join_path(out_dir, f"runs/{name}")


def write_export(
    ranked_df: DataFrame,
    out_dir: FolderPath,
    name: str,
    by: Sequence[str] = (),
    run_id: str | None = None,
) -> str:
    """Overwrite the export ``name``, partitioned by the ``by`` columns, and return its path.

    Sorting uses a range shuffle, so large exports are written as many part files in parallel. The
    sort is skipped if ``run_id`` is given, ``by`` is empty and the rows are already in rank order.
    """
    require_columns(ranked_df, EXPORT_COLUMNS)
    export_df = ranked_df.select(*by, *EXPORT_COLUMNS)
    if run_id is None or by or not is_sorted_by(export_df, ["dep_date"], "daily_rank"):
        export_df = export_df.orderBy(*by, "dep_date", "daily_rank")
    path = write_csv(export_df, out_dir, name, *by)
    if run_id is not None:
        touch(ranked_df.sparkSession, join_path(path, _RUN_MARKER + run_id))
    mark_finished(ranked_df.sparkSession, path)
    return path


def read_run_id(spark: SparkSession, export_path: FolderPath) -> str | None:
    """Return the ID of the run that wrote an export, or ``None`` if it or its marker is missing."""
    marker_names = (
        entry.name
        for entry in list_entries(spark, export_path)
        if entry.name.startswith(_RUN_MARKER)
    )
    return next((name.removeprefix(_RUN_MARKER) for name in marker_names), None)


def read_export(spark: SparkSession, paths: FolderPath | list[FolderPath]) -> DataFrame:
    """Read export files or folders with the export schema, matching columns by name.

    Missing columns and unparseable values become nulls, which the checks count as missing values.
    """
    raw_df = read_csv_text(spark, paths).rows
    raw_df = ensure_columns(raw_df, dict.fromkeys(EXPORT_COLUMNS, "string"))

    def cast_column(name: str, data_type: str) -> Column:
        # Unlike inputs, exports may contain infinite values.
        value = (
            col(name).try_cast(data_type)
            if data_type == "double"
            else parse_as(col(name), data_type)
        )
        return value.alias(name)

    return raw_df.select(
        *(cast_column(name, data_type) for name, data_type in EXPORT_TYPES.items())
    )


def find_latest_export(
    spark: SparkSession, out_dir: FolderPath
) -> DirectoryEntry | None:
    """Return the most recently modified ``test_*.csv`` file or completed ``test_*`` folder.

    Ties are broken by choosing the name that sorts last.
    """

    def is_export(entry: DirectoryEntry) -> bool:
        if entry.is_folder:
            return has_success_marker(spark, entry.path)
        return entry.name.endswith(EXPORT_SUFFIX)

    candidates = (
        e for e in list_entries(spark, out_dir) if e.name.startswith(EXPORT_PREFIX)
    )
    return max(
        filter(is_export, candidates),
        key=lambda e: (e.modified_at, e.name),
        default=None,
    )
