"""SparkSession builder and configuration tuned for the jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # The jobs salt their most skewed keys explicitly; AQE handles the remaining skew.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Compress checkpoints and clean them up once no DataFrame references them.
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state holds a row for every flight ever seen, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The JVM does not JIT-compile methods above this size, so Spark should split them up.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A full run compiles more stages than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column operation triples plan-building time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Config keys that control how scans and shuffles are partitioned.
_PARTITION_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize",
)
_PARTITION_COUNT_KEYS = (
    "spark.sql.files.minPartitionNum",
    "spark.sql.shuffle.partitions",
)


def build_session(
    master: str | None = None, conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, applying ``conf_overrides`` on top of ``DEFAULT_SPARK_CONF``.

    Sizing (executors, memory, shuffle partitions) and ``spark.checkpoint.dir`` are left to the
    cluster configuration.
    """
    builder = SparkSession.builder.appName("gatewatch").config(
        map={**DEFAULT_SPARK_CONF, **(conf_overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def compilable_methods(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap codegen method size at the JIT limit, even in externally built sessions."""
    key = "spark.sql.codegen.hugeMethodLimit"
    original_limit = spark.conf.get(key)
    spark.conf.set(key, min(original_limit, DEFAULT_SPARK_CONF[key], key=int))
    try:
        yield
    finally:
        spark.conf.set(key, original_limit)


@contextmanager
def halved_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily halve partition sizes and double partition counts for scans and shuffles."""
    conf = spark.conf
    default_parallelism = spark.sparkContext.defaultParallelism
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    overrides = {
        key: max(parse_bytes(conf.get(key)) // 2, 1) for key in _PARTITION_SIZE_KEYS
    }
    overrides |= {
        key: 2 * int(conf.get(key) or default_parallelism)
        for key in _PARTITION_COUNT_KEYS
    }
    original_conf = {key: conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                conf.unset(key)
            else:
                conf.set(key, value)
