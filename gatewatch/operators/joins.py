"""Skew-tolerant, null-safe joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from gatewatch.operators.frames import create_local_table
from gatewatch.operators.scratch import checkpoint

# Measured as JSON, which overestimates the actual broadcast size.
MAX_BROADCAST_BYTES = 64 * 2**20

# Keys with more rows than this are salted. Only the most frequent keys are collected; any other
# key then has under 0.1% of the rows, and adaptive query execution splits it if needed.
HOT_KEY_ROWS = 1_000
MAX_HOT_KEYS = 1_000
ROWS_PER_SALT = 100
MAX_SALTS = 50_000

# Hot keys are detected from a sample. A key at the threshold has about this many sampled rows.
SAMPLED_ROWS_PER_HOT_KEY = 25

# Key frequencies in a stream are not known in advance, so every key gets this many salts.
STREAM_SALTS = 64


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_keys.items())
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def join_salted(
    left: DataFrame, right: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Left-join a possibly skewed ``left`` to a ``right`` of any size with one row per key.

    Rows with a hot key are salted with a hash of ``spread_by``, and the matching row of ``right``
    is replicated for each salt. Salting never changes the result, so key frequencies in ``left``
    can safely be estimated from a sample.
    """
    if left.isStreaming:
        return _join_on_salts(left, right, keys, spread_by, lit(STREAM_SALTS))
    sample_fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / HOT_KEY_ROWS)
    hot_keys_df = (
        left.select(*keys)
        .sample(sample_fraction, seed=0)
        .groupBy(*keys)
        .agg((count("*") / sample_fraction).alias("_key_rows"))
        .filter(col("_key_rows") > HOT_KEY_ROWS)
        .orderBy(desc("_key_rows"))
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = hot_keys_df.collect()
    if not hot_keys:
        return join_null_safe(left, right, keys, "left")

    key_counts = broadcast(
        create_local_table(left.sparkSession, hot_keys, hot_keys_df.schema)
    )
    num_salts = expr(f"least(nvl(ceil(_key_rows / {ROWS_PER_SALT}), 1), {MAX_SALTS})")
    left, right = (
        join_null_safe(side, key_counts, keys, "left") for side in (left, right)
    )
    return _join_on_salts(left, right, keys, spread_by, num_salts)


def _join_on_salts(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    num_salts: Column,
) -> DataFrame:
    left = left.withColumn("_salt", pmod(xxhash64(*spread_by), num_salts)).drop(
        "_key_rows"
    )
    right = right.withColumn("_salt", explode(sequence(lit(0), num_salts - 1))).drop(
        "_key_rows"
    )
    return join_null_safe(left, right, [*keys, "_salt"], "left").drop("_salt")


def fits_broadcast(table: DataFrame) -> bool:
    """Scan a table and return whether it is small enough to broadcast."""
    (size_bytes,) = table.selectExpr("sum(octet_length(to_json(struct(*))))").first()
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_fits(table: DataFrame) -> DataFrame:
    """Checkpoint a lookup table and add a broadcast hint if it is small enough."""
    table = checkpoint(table)
    return broadcast(table) if fits_broadcast(table) else table


def join_lookup(
    df: DataFrame, table: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Left-join a lookup table with one row per key, using a broadcast or salted join by size.

    The size check scans the table an extra time, so checkpoint it if it is expensive to compute.
    """
    if fits_broadcast(table):
        return join_null_safe(df, broadcast(table), keys, "left")
    return join_salted(df, table, keys, spread_by)


def join_group_summary(
    df: DataFrame, summary: DataFrame, by: Sequence[str], spread_by: Sequence[str] = ()
) -> DataFrame:
    """Add the columns of ``summary``, which has one row per group, to each row of that group.

    This replaces a window over the whole group, which would shuffle the group into one task. A
    small summary is broadcast; a large one uses a salted join that hashes ``spread_by`` (all
    columns by default). If ``by`` is empty, the summary must be a single row, and its values are
    added as literals.
    """
    if not by:
        (summary_row,) = summary.collect()
        return df.withColumns(
            {
                field.name: lit(summary_row[field.name]).cast(field.dataType)
                for field in summary.schema
            }
        )
    return join_lookup(df, checkpoint(summary), by, spread_by or df.columns)
