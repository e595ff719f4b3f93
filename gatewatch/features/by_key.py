"""Storage layout that supports data skipping on flight key lookups.

Data is partitioned by flight day. Within a partition, rows are sorted by a hash bucket of their
key and written in small pages, so Parquet's page index can skip unneeded buckets. Partitioning
by bucket would skip less data and make every batch write thousands of files.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod

from gatewatch.operators.joins import broadcast_if_fits, join_null_safe
from gatewatch.schemas import FLIGHT_KEY

PARTITION_COLUMN = "flight_day"
WRITE_OPTIONS = {"parquet.page.row.count.limit": "256"}

NUM_KEY_BUCKETS = 4_096


def cluster_by_flight_key(df: DataFrame) -> DataFrame:
    """Rebalance and sort rows for a write partitioned by ``PARTITION_COLUMN``.

    Skewed partitions are split across multiple tasks.
    """
    bucketed_df = df.withColumn("key_bucket", _key_bucket()).hint(
        "rebalance", PARTITION_COLUMN
    )
    return bucketed_df.sortWithinPartitions(PARTITION_COLUMN, "key_bucket")


def filter_by_batch_keys(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the rows of ``stored_df`` whose flight key occurs in ``batch_df``.

    ``stored_df`` must use the :func:`cluster_by_flight_key` layout. A small batch's keys are
    broadcast to avoid shuffling the stored table.
    """
    keys = broadcast_if_fits(batch_df.select(*FLIGHT_KEY).distinct())
    days, buckets = keys.agg(
        collect_set(PARTITION_COLUMN), collect_set(_key_bucket())
    ).first()
    pruned_df = stored_df.filter(col(PARTITION_COLUMN).isin(days))
    # Above a quarter of the buckets, the filter is not selective enough to be worth evaluating.
    if 0 < len(buckets) <= NUM_KEY_BUCKETS // 4:
        pruned_df = pruned_df.filter(f"key_bucket IN ({', '.join(map(str, buckets))})")
    return join_null_safe(pruned_df.drop("key_bucket"), keys, FLIGHT_KEY, "left_semi")


def _key_bucket() -> Column:
    return pmod(F.hash(*FLIGHT_KEY), lit(NUM_KEY_BUCKETS))
