"""A Parquet table that applies numbered batches exactly once.

Plain Parquet does not support in-place updates, and rewriting a full day of flights for every
micro-batch would cost far more than the batch itself. Instead, each batch writes only its own
rows to a separate folder and is committed by that folder's success marker. The folder serves as
both the data and the commit record, so writes are atomic: after an interruption, a batch is
either fully applied or not applied at all.
"""

import math
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number

from gatewatch.folders import (
    FolderPath,
    join_path,
    has_success_marker,
    resolve_hadoop_path,
    mark_finished,
    list_partition_values,
)

FOLDERS_PER_COMPACTION = 16


class BatchTable:
    """A table that appends batches in order, or upserts them if a ``key`` is given.

    Batches are written to ``level=0/batch=<n>``. When a level reaches ``folders_per_merge``
    folders, they are compacted into a single folder at the next level, so readers open few folders
    and each row is rewritten only a logarithmic number of times. Within a folder, rows may be
    partitioned by ``partition_by``, and compaction sorts them by ``sort_by``.

    A writer deletes its own superseded folders one batch after compaction, so that in-flight reads
    can finish. It does not delete folders from earlier runs; :meth:`superseded_folders` lists them.

    Only a single writer is supported. An instance caches the folder listing and then tracks only
    its own writes, so readers must create a new instance to see newer batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: FolderPath,
        key: Sequence[str] = (),
        folders_per_merge: int = FOLDERS_PER_COMPACTION,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        self._folder = folder
        self._key = key
        self._folders_per_merge = folders_per_merge
        self._partition_by = partition_by
        self._order = [*partition_by, *sort_by]
        self._options = options or {}
        self._reader = spark.read.option("basePath", str(folder))
        self._written: list[tuple[int, int]] = []

    def last_batch(self) -> int | None:
        """Return the latest committed batch ID, or None if there is none."""
        return max((batch_id for _, batch_id in self._live), default=None)

    def has(self, batch_id: int) -> bool:
        """Return whether this batch or a later one has been committed."""
        last_batch_id = self.last_batch()
        return last_batch_id is not None and batch_id <= last_batch_id

    def apply(
        self, batch_id: int, df: DataFrame, removed: Column | None = None
    ) -> bool:
        """Apply a batch idempotently, returning True if it was written and False if skipped.

        Rows matching ``removed`` are written as tombstones, which delete their key from the table.
        """
        removed = lit(False) if removed is None else removed
        batch_df = df.withColumns(
            {"_batch": lit(batch_id).cast("bigint"), "_removed": removed}
        )
        self._reader = self._reader.schema(batch_df.schema)
        if self.has(batch_id):
            return False
        self._remove_own_superseded()
        self._add(batch_df, 0, batch_id)
        return True

    def read(self) -> DataFrame:
        """Return the current snapshot. Filters on key columns are pushed down to Parquet."""
        if not self._live:
            raise FileNotFoundError(f"No batch has been applied to {self._folder}")
        return (
            self._newest_rows(self._live)
            .filter("NOT _removed")
            .drop("_batch", "_removed")
        )

    def superseded_folders(self) -> list[str]:
        """List folders replaced by compaction. They are no longer read and can be deleted."""
        return [
            self._path(*f)
            for f in self._folders()
            if self.has(f[1]) and f not in self._live
        ]

    def _remove_own_superseded(self) -> None:
        for folder in set(self._written) - set(self._live):
            file_system, hadoop_path = resolve_hadoop_path(
                self._spark, self._path(*folder)
            )
            file_system.delete(hadoop_path, True)
            self._written.remove(folder)

    def _add(self, df: DataFrame, level: int, batch_id: int) -> None:
        """Write a folder that supersedes all lower levels, then compact its level if it is full."""
        retained_folders = [folder for folder in self._live if folder[0] >= level]
        writer = df.write.options(partitionOverwriteMode="static", **self._options)
        writer = writer.mode("overwrite")
        writer.partitionBy(*self._partition_by).parquet(self._path(level, batch_id))
        mark_finished(self._spark, self._path(level, batch_id))
        self._written.append((level, batch_id))
        self._live = [*retained_folders, (level, batch_id)]
        level_folders = [folder for folder in self._live if folder[0] == level]
        if len(level_folders) >= self._folders_per_merge:
            df = self._newest_rows(level_folders)
            df = df.sortWithinPartitions(*self._order) if self._order else df
            self._add(df, level + 1, batch_id)

    def _newest_rows(self, folders: Sequence[tuple[int, int]]) -> DataFrame:
        paths = (self._path(*folder) for folder in folders)
        df = self._reader.parquet(*paths).drop("level", "batch")
        if not self._key or len(folders) == 1:
            return df
        recency_rank = row_number().over(
            Window.partitionBy(*self._key).orderBy(desc("_batch"))
        )
        return df.withColumn("_age", recency_rank).filter("_age = 1").drop("_age")

    @cached_property
    def _live(self) -> list[tuple[int, int]]:
        """The (level, last batch ID) of each committed folder not superseded by a higher level."""
        active_folders, high_water_mark = [], -math.inf
        for level, batch_id in self._folders():
            if batch_id > high_water_mark and has_success_marker(
                self._spark, self._path(level, batch_id)
            ):
                active_folders.append((level, batch_id))
                high_water_mark = batch_id
        return active_folders

    def _folders(self) -> list[tuple[int, int]]:
        """List the (level, last batch ID) of every folder, highest level first."""
        return [
            (level, batch_id)
            for level in reversed(self._numbers(self._folder, "level"))
            for batch_id in self._numbers(
                join_path(self._folder, f"level={level}"), "batch"
            )
        ]

    def _numbers(self, folder: FolderPath, partition_column: str) -> list[int]:
        return sorted(
            map(int, list_partition_values(self._spark, folder, partition_column))
        )

    def _path(self, level: int, batch_id: int) -> str:
        return join_path(self._folder, f"level={level}/batch={batch_id}")
