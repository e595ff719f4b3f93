"""Directory helpers built on the Hadoop FileSystem API, supporting any URI that Spark can read."""

from dataclasses import dataclass
from datetime import UTC, datetime
from os import PathLike

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

FolderPath = str | PathLike

# Written last, once all part files in a directory are committed. Some clusters disable this
# marker, so the jobs that depend on it write it explicitly.
SUCCESS_MARKER = "_SUCCESS"


@dataclass(frozen=True)
class DirectoryEntry:
    """Metadata for a file or directory; ``modified_at`` is a naive UTC datetime."""

    name: str
    path: str
    is_folder: bool
    modified_at: datetime


def join_path(folder: FolderPath, name: str) -> str:
    """Append ``name`` to ``folder``, preserving any URI scheme."""
    return f"{str(folder).rstrip('/')}/{name}"


def exists(spark: SparkSession, path: FolderPath) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_entries(spark: SparkSession, folder: FolderPath) -> list[DirectoryEntry]:
    """List ``folder`` non-recursively; return an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    entries = []
    for status in file_system.listStatus(hadoop_path):
        name = status.getPath().getName()
        modified_at = datetime.fromtimestamp(status.getModificationTime() / 1000, UTC)
        entries.append(
            DirectoryEntry(
                name,
                join_path(folder, name),
                status.isDirectory(),
                modified_at.replace(tzinfo=None),
            )
        )
    return entries


def has_success_marker(spark: SparkSession, folder: FolderPath) -> bool:
    """Return whether ``folder`` has a ``_SUCCESS`` marker, indicating a completed write."""
    return exists(spark, join_path(folder, SUCCESS_MARKER))


def mark_finished(spark: SparkSession, folder: FolderPath) -> None:
    """Create the ``_SUCCESS`` marker in ``folder`` to record a completed write."""
    touch(spark, join_path(folder, SUCCESS_MARKER))


def touch(spark: SparkSession, path: FolderPath) -> None:
    """Create an empty file if it does not already exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def list_partition_values(
    spark: SparkSession, folder: FolderPath, column: str
) -> list[str]:
    """List the values of the ``column=value`` partitions in ``folder``, in lexicographic order."""
    prefix = f"{column}="
    names = (entry.name for entry in list_entries(spark, folder))
    return sorted(
        name.removeprefix(prefix) for name in names if name.startswith(prefix)
    )


def resolve_hadoop_path(
    spark: SparkSession, path: FolderPath
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
