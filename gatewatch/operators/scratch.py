"""Checkpoint and stage intermediate results in shared storage so they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gatewatch.folders import resolve_hadoop_path


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``.

    Only a local session may do without one, since all its tasks see the same temporary folder.
    That folder is made here and removed when the process ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="gatewatch-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder, without creating it."""
    return f"{get_shared_folder(spark)}/gatewatch/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so later reads do not recompute it."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def staged(rows: DataFrame, *partition_by: str, **options: str) -> Iterator[DataFrame]:
    """Like :func:`checkpoint`, but write Parquet so readers can prune columns and partitions.

    The data is written to a new scratch folder, which is deleted when the context exits.
    """
    spark = rows.sparkSession
    folder = new_scratch_folder(spark, "stage")
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    try:
        rows.write.options(**options).partitionBy(*partition_by).parquet(folder)
        yield spark.read.schema(rows.schema).parquet(folder)
    finally:
        file_system.delete(hadoop_path, True)
