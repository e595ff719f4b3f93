"""Read and write Parquet tables in the standard layout, and write CSV job outputs.

A table is stored at ``<folder>/<name>.parquet``, as one file or a folder of part files. Writers
also take a folder and a name, and overwrite only the named output, never the parent folder.
"""

import math
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gatewatch.folders import FolderPath, join_path, exists, resolve_hadoop_path
from gatewatch.operators.frames import create_local_table
from gatewatch.schemas import TABLE_TYPES, to_ddl

# Use RFC 4180 quoting and preserve whitespace, which Spark trims on write by default.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A row's position in its source files. Sorting by all three columns restores input order.
FILE_POSITION_COLUMNS = {
    "_file": "_metadata.file_path",
    "_block": "_metadata.file_block_start",
    "_row": "monotonically_increasing_id()",
}

# Typical size of a Parquet row group, the smallest unit that a task can read.
ROW_GROUP_BYTES = 128 * 2**20


def table_path(folder: FolderPath, name: str) -> str:
    """Return the path of the table ``name`` in ``folder``."""
    return join_path(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: FolderPath, name: str) -> DataFrame:
    """Read a standard table with its declared schema; raise ``FileNotFoundError`` if missing."""
    path = table_path(folder, name)
    if not exists(spark, path):
        raise FileNotFoundError(f"Table {name} not found: {path}")
    return spark.read.schema(to_ddl(TABLE_TYPES[name])).parquet(path)


def repartition_if_needed(table: DataFrame) -> DataFrame:
    """Repartition a table with few input splits across all cores before expensive per-row work.

    This applies only if the scan would leave more than half of the cores idle. Otherwise the
    table is returned unchanged, without a shuffle.
    """
    spark = table.sparkSession
    files = table.inputFiles()
    cores = spark.sparkContext.defaultParallelism

    def estimate_row_groups(file: str) -> int:
        file_system, hadoop_path = resolve_hadoop_path(spark, unquote(file))
        return math.ceil(
            file_system.getFileStatus(hadoop_path).getLen() / ROW_GROUP_BYTES
        )

    has_few_splits = (
        0 < len(files) < cores / 2 and sum(map(estimate_row_groups, files)) < cores / 2
    )
    return table.repartition(cores) if has_few_splits else table


def with_file_position(df: DataFrame) -> DataFrame:
    """Add the ``FILE_POSITION_COLUMNS`` to a DataFrame read directly from a file source."""
    return df.withColumns(
        {name: expr(sql) for name, sql in FILE_POSITION_COLUMNS.items()}
    )


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the schema of the standard table ``name``."""
    return create_local_table(spark, [], to_ddl(TABLE_TYPES[name]))


def stream_table(
    spark: SparkSession,
    folder: FolderPath,
    name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a standard table as a streaming file source."""
    if not exists(spark, table_path(folder, name)):
        raise FileNotFoundError(f"Feed {name} not found: {table_path(folder, name)}")
    reader = spark.readStream.schema(to_ddl(TABLE_TYPES[name]))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a literal path to a single file, but accepts a glob matching it.
    return reader.parquet(join_path(folder, f"{{{name}.parquet}}"))


def write_table(
    df: DataFrame, folder: FolderPath, name: str, *partition_by: str
) -> DataFrame:
    """Overwrite the Parquet table ``name`` and return a DataFrame that reads it back."""
    path = table_path(folder, name)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_csv(df: DataFrame, folder: FolderPath, name: str, *partition_by: str) -> str:
    """Overwrite the CSV folder ``name`` and return its path. Part file names sort in row order."""
    path = join_path(folder, name)
    writer = df.write.mode("overwrite").options(
        partitionOverwriteMode="static", **CSV_OPTIONS
    )
    writer.partitionBy(*partition_by).csv(path)
    return path
