"""Load the five input tables from a folder. Only the flights table is required."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gatewatch.aliases import ACCEPTED_COLUMN_NAMES, FLIGHT_DAY_ALIASES
from gatewatch.folders import FolderPath, join_path, exists
from gatewatch.operators.frames import create_local_table, run_concurrently, stack
from gatewatch.operators.ordering import with_row_number
from gatewatch.schemas import INPUT_TABLES, ROW_IDS, TABLE_TYPES
from gatewatch.sources.csv_files import CsvTable, read_csv_table
from gatewatch.sources.tables import (
    FILE_POSITION_COLUMNS,
    empty_table,
    read_table,
    table_path,
    with_file_position,
)

# File names of the CSV extracts produced by airline systems; ``<table>.csv`` is also accepted.
EXTRACT_FILE_NAMES = {
    "flights": "Flight Level Data.csv",
    "pnr_flight": "PNR+Flight+Level+Data.csv",
    "pnr_remarks": "PNR Remark Level Data.csv",
    "bag_records": "Bag+Level+Data.csv",
    "airports": "Airports Data.csv",
}


class Inputs(dict[str, DataFrame]):
    """Loaded tables keyed by name, with unparseable CSV records in ``rejected``."""

    def __init__(self, tables: Mapping[str, CsvTable]):
        super().__init__({name: table.rows for name, table in tables.items()})
        self.rejected = stack(
            table.rejected.select(lit(name).alias("dataset"), "*")
            for name, table in tables.items()
        )


def read_input(spark: SparkSession, folder: FolderPath, name: str) -> DataFrame:
    """Read an input in the standard Parquet layout, treating a missing side table as empty."""
    if name == "flights" or exists(spark, table_path(folder, name)):
        return read_table(spark, folder, name)
    return empty_table(spark, name)


def read_inputs(
    spark: SparkSession, folder: FolderPath, names: Iterable[str] = INPUT_TABLES
) -> dict[str, DataFrame]:
    """Read inputs with :func:`read_input`, keyed by name. Does not trigger a Spark job."""
    return {name: read_input(spark, folder, name) for name in names}


def load_inputs(
    spark: SparkSession,
    folder: FolderPath,
    required: Iterable[str] = ("flights",),
    keep_acronyms: bool = False,
) -> Inputs:
    """Load the Parquet or CSV inputs in ``folder`` without enforcing the standard column set.

    Raises ``FileNotFoundError`` if any input in ``required`` is missing.
    """
    paths = find_inputs(spark, folder, required)
    loaders = (
        partial(_load_input, spark, name, path, keep_acronyms)
        for name, path in paths.items()
    )
    return Inputs(dict(zip(paths, run_concurrently(spark, loaders), strict=True)))


def find_inputs(
    spark: SparkSession, folder: FolderPath, required: Iterable[str], suffix: str = ""
) -> dict[str, str]:
    """Return the path of each input in ``folder`` whose file name ends with ``suffix``."""
    paths = {}
    for name in INPUT_TABLES:
        for file_name in (f"{name}.parquet", f"{name}.csv", EXTRACT_FILE_NAMES[name]):
            if file_name.endswith(suffix) and exists(
                spark, join_path(folder, file_name)
            ):
                paths.setdefault(name, join_path(folder, file_name))
    if missing := [name for name in required if name not in paths]:
        raise FileNotFoundError(
            f"Required inputs not found in {folder}: {', '.join(missing)}"
        )
    return paths


def _load_input(
    spark: SparkSession, name: str, path: str, keep_acronyms: bool
) -> CsvTable:
    if path.endswith(".parquet"):
        df = spark.read.parquet(path)
        rejected_df = create_local_table(
            spark, [], "file string, reason string, record string"
        )
        with_position_df = with_file_position(df)
    else:
        with_position_df, rejected_df = read_csv_table(
            spark,
            path,
            dict.fromkeys(FLIGHT_DAY_ALIASES, "timestamp_ntz") | TABLE_TYPES[name],
            vote_on={
                alias
                for aliases in ACCEPTED_COLUMN_NAMES[name].values()
                for alias in aliases
            },
            keep_acronyms=keep_acronyms,
        )
        df = with_position_df
    if name in ROW_IDS and ROW_IDS[name] not in df.columns:
        # Row IDs determine fold assignment and tie-breaking, so they must not depend on file splits.
        df = with_row_number(
            with_position_df, ROW_IDS[name], list(FILE_POSITION_COLUMNS)
        )
    return CsvTable(df, rejected_df)
