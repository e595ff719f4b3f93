"""Data quality notes on missing input files, missing columns and unusable rows."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    array_sort,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    format_string,
    lit,
    when,
)

from gatewatch.aliases import EXPECTED_COLUMNS, KEY_COLUMNS
from gatewatch.features.fields import TableFieldResolver
from gatewatch.folders import FolderPath, join_path
from gatewatch.operators.frames import create_local_table, stack
from gatewatch.operators.scratch import checkpoint
from gatewatch.schemas import FEEDS, INPUT_TABLES
from gatewatch.sources.inputs import Inputs
from gatewatch.sources.tables import write_table

NO_FINDINGS_NOTE = "Every file and every expected column was found."


def find_missing_inputs(catalog_df: DataFrame) -> DataFrame:
    """Return datasets with a missing file or columns, adding ``finding`` and ``missing_columns``.

    ``catalog_df`` has one row per expected ``dataset``. Its ``column_names`` value is null if the
    dataset's file is missing.
    """
    expected_columns = create_map(
        *(
            key_or_value
            for dataset, names in EXPECTED_COLUMNS.items()
            for key_or_value in (lit(dataset), lit(list(names)).cast("array<string>"))
        )
    )
    missing_columns = array_sort(
        array_except(expected_columns[col("dataset")], "column_names")
    )
    finding = when(col("column_names").isNull(), "missing_file").when(
        array_size(missing_columns) > 0, "missing_columns"
    )
    return catalog_df.withColumns(
        {"finding": finding, "missing_columns": array_join(missing_columns, ", ")}
    ).filter("finding IS NOT NULL")


def write_notes(
    findings_df: DataFrame, out_dir: FolderPath, scope: Sequence[str] = ()
) -> None:
    """Overwrite ``notes`` with one line per finding, sorted, or ``NO_FINDINGS_NOTE`` if none."""
    notes_df = checkpoint(_format_findings(findings_df, scope).distinct())
    if notes_df.isEmpty():
        notes_df = create_local_table(
            findings_df.sparkSession, [(NO_FINDINGS_NOTE,)], "note string"
        )
    notes_df.orderBy("note").write.mode("overwrite").text(join_path(out_dir, "notes"))


def write_input_report(
    inputs: Inputs, out_dir: FolderPath, undated_counts: Mapping[str, int] | None = None
) -> list[str]:
    """Overwrite ``rejected_records`` and ``notes`` for the loaded inputs, and return the notes.

    The notes list missing files and columns, and count malformed records and undated rows.
    Pass per-table ``undated_counts``, computed with :func:`is_undated`, to avoid rescanning.
    """
    spark, undated_counts = inputs.rejected.sparkSession, undated_counts or {}
    catalog_rows = (
        (name, inputs[name].columns if name in inputs else None)
        for name in INPUT_TABLES
    )
    catalog_df = create_local_table(
        spark, catalog_rows, "dataset string, column_names array<string>"
    )
    findings = [
        *(
            note
            for (note,) in _format_findings(find_missing_inputs(catalog_df)).collect()
        ),
        *_describe_missing_keys(inputs),
    ]

    rejected_df = write_table(inputs.rejected, out_dir, "rejected_records")
    uncounted_inputs = {
        name: df for name, df in inputs.items() if name not in undated_counts
    }
    invalid_dfs = [
        rejected_df.selectExpr("dataset", "'malformed records' kind"),
        *_undated(uncounted_inputs),
    ]
    counts = stack(invalid_dfs).groupBy("dataset", "kind").count().collect()
    counts += [
        (name, "undated rows", count) for name, count in undated_counts.items() if count
    ]

    notes = sorted(
        [
            *(findings or [NO_FINDINGS_NOTE]),
            *(": ".join(map(str, row)) for row in counts),
        ]
    )
    notes_df = create_local_table(spark, zip(notes), "note string").coalesce(1)
    notes_df.write.mode("overwrite").text(join_path(out_dir, "notes"))
    return notes


def is_undated(df: DataFrame, name: str) -> Column:
    """Return whether a row of the input ``name`` has no date. Only feed tables require one."""
    if name == "flights":
        # Resolving the time only needs the schema; limit(0) avoids numbering rows that lack IDs.
        return (
            TableFieldResolver(df.limit(0), name).wall_clock("scheduled_time").isNull()
        )
    return (
        TableFieldResolver(df, name).flight_day().isNull()
        if name in FEEDS
        else lit(False)
    )


def _format_findings(findings_df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    message = coalesce(
        concat(lit("missing columns: "), "missing_columns"), lit("no file")
    )
    line = format_string("%s: %s", concat_ws("/", *scope, "dataset"), message)
    return findings_df.select(line.alias("note"))


def _describe_missing_keys(inputs: Mapping[str, DataFrame]) -> Iterable[str]:
    for name, df in inputs.items():
        if missing_keys := [key for key in KEY_COLUMNS[name] if key not in df.columns]:
            yield f"{name}: missing key columns: {', '.join(missing_keys)}"


def _undated(inputs: Mapping[str, DataFrame]) -> Iterable[DataFrame]:
    for name in (name for name in FEEDS if name in inputs):
        undated_df = inputs[name].filter(is_undated(inputs[name], name))
        yield undated_df.selectExpr(f"'{name}' dataset", "'undated rows' kind")
