"""Exact top-k inner product search on a bit-sliced index (Rinfret, O'Neil and O'Neil 2001).

The index stores rows in blocks. Within a block, each bit of each component is stored as a bitmap
over the rows, called a *slice*, so one machine word operation processes 64 rows. Query scores are
also computed as slices, using shift-and-add. The top rows are then selected by scanning from the
most significant slice down, without materializing the scores of the other rows.

Every query block is paired with every index block through an equi-join on a grid, and each pair
emits at most ``k`` rows per query. Neither side is broadcast or collected.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
)

from gatewatch.llm.arrays import flatten_list_array, parent_indices, concat_ranges

# By the Cauchy-Schwarz inequality, inner products of vectors with norm <= 2**31 fit in a bigint.
MAX_SQUARED_NORM = 2.0**62

# Maximum words per slice that the adders process at once, across all queries and components.
_MAX_BUFFER_WORDS = 2**17


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize ``embedding`` with ``floor(scale * x)`` and return ``vec_id`` and ``vector``.

    Rows are dropped if the id or embedding is null, if any component is null or non-finite, or if
    the norm is large enough for a score to overflow. Other columns are dropped.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    is_valid = col("vec_id").isNotNull() & (squared_norm <= MAX_SQUARED_NORM)
    return embeddings.filter(is_valid).select(
        col("vec_id").cast("long"),
        transform(scaled, lambda x: floor(x)).alias("vector"),
    )


def build_index(vectors: DataFrame, block_rows: int = 10_000) -> DataFrame:
    """Build a bit-sliced index of quantized vectors, without a shuffle. It can be saved for reuse.

    Each output row is one block: ``ids`` in ascending order, the per-component minimums in ``lows``,
    and the offsets from those minimums in ``slices``, as 64-bit words by bit, component and row.
    """

    def build_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, block_rows):
                block = batch.slice(start, block_rows).sort_by("vec_id")
                matrix = _to_matrix(block["vector"])
                lows = matrix.min(axis=0)
                deltas = (matrix - lows).T
                bit_width = max(int(deltas.max()).bit_length(), 1)
                slices = b"".join(
                    _pack_bitmaps(deltas >> bit & 1).tobytes()
                    for bit in range(bit_width)
                )
                ids = block["vec_id"].to_numpy()
                yield pa.record_batch(
                    {"ids": [ids], "lows": [lows], "slices": [slices]}
                )

    schema = "ids array<bigint>, lows array<bigint>, slices binary"
    return vectors.select("vec_id", "vector").mapInArrow(build_blocks, schema)


def search(
    index: DataFrame, queries: DataFrame, k: int = 5, block_queries: int = 4_096
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each quantized query's top ``k``.

    Rows with the same id as the query are excluded. Ties are broken by the smaller id, and all
    candidates are returned if there are fewer than ``k``. Duplicate index rows count as separate
    candidates, but identical queries are deduplicated. Shorter vectors are zero-padded. Empty input
    returns no rows.
    """
    num_groups = max(math.ceil(queries.count() / block_queries), 1)
    num_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_lanes = math.ceil(num_partitions / num_groups)
    query_blocks = (
        queries.select(
            "vec_id", "vector", xxhash64("vec_id", "vector").alias("query_key")
        )
        .distinct()
        .groupBy(pmod("query_key", lit(num_groups)).cast("int").alias("group"))
        .agg(collect_list(struct("vec_id", "query_key", "vector")).alias("queries"))
        .withColumn("lane", explode(sequence(lit(0), lit(num_lanes - 1))))
    )
    index_blocks = index.withColumn(
        "lane", pmod(F.hash("ids"), lit(num_lanes))
    ).withColumn("group", explode(sequence(lit(0), lit(num_groups - 1))))
    # Block pairs are small but CPU-heavy, so fix the partition count to prevent AQE coalescing.
    join_keys = ["group", "lane"]
    block_pairs = index_blocks.repartition(num_partitions, *join_keys).join(
        query_blocks.repartition(num_partitions, *join_keys).hint("shuffle_hash"),
        join_keys,
    )

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_pair in batch.to_struct_array():
                yield from _search_blocks(block_pair, k)

    schema = "query_id long, query_key long, vec_id long, score long"
    rank_window = Window.partitionBy("query_id", "query_key").orderBy(
        desc("score"), "vec_id"
    )
    return (
        block_pairs.mapInArrow(search_partition, schema)
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _search_blocks(block_pair: pa.StructScalar, k: int) -> Iterator[pa.RecordBatch]:
    ids = block_pair["ids"].values.to_numpy()
    lows = block_pair["lows"].values.to_numpy()
    slices = np.frombuffer(block_pair["slices"].as_py(), "<u8")
    slices = slices.reshape(-1, len(lows), math.ceil(len(ids) / 64))
    highs = lows + (2 ** len(slices) - 1)
    # Append each component's complement (its distance from ``highs``) for use with negative
    # weights, and a zero term for padding.
    terms = np.concatenate([slices, ~slices, np.zeros_like(slices[:, :1])], axis=1)

    all_queries = block_pair["queries"].values
    batch_size = max(_MAX_BUFFER_WORDS // slices[0].size, 1)
    for start in range(0, len(all_queries), batch_size):
        query_ids, query_keys, vectors = all_queries.slice(start, batch_size).flatten()
        weights = _to_matrix(vectors, len(lows))[:, : len(lows)]
        score_slices = _bit_sliced_scores(terms, weights)
        query_idx, row_idx = _select_top_k(
            score_slices, _pack_bitmaps(query_ids.to_numpy()[:, None] != ids), k
        )

        scores = (weights * np.where(weights < 0, highs, lows)).sum(axis=1)[query_idx]
        for bit, bitmaps in enumerate(score_slices.view(np.int64)[:64]):
            scores += (bitmaps[query_idx, row_idx // 64] >> row_idx % 64 & 1) << bit
        columns = [
            query_ids.take(query_idx),
            query_keys.take(query_idx),
            ids[row_idx],
            scores,
        ]
        yield pa.record_batch(columns, ["query_id", "query_key", "vec_id", "score"])


def _bit_sliced_scores(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each row's score minus a per-query constant, as slices of shape (bit, query, word)."""
    num_queries, dim = weights.shape
    magnitudes = np.abs(weights)
    term_indices = np.arange(dim) + dim * (weights < 0)
    bit_width = int(magnitudes.max()).bit_length()
    score_slices = np.zeros((bit_width + 1, num_queries, terms.shape[2]), np.uint64)
    for bit in range(bit_width):
        is_bit_set = (magnitudes >> bit & 1).astype(bool)
        if max_addends := is_bit_set.sum(axis=1).max():
            addends = terms[
                :,
                np.sort(np.where(is_bit_set, term_indices, 2 * dim))[:, :max_addends].T,
            ]
            while (num_addends := addends.shape[1]) > 1:
                if num_addends % 2:
                    addends = np.concatenate(
                        [addends, np.zeros_like(addends[:, :1])], axis=1
                    )
                addends = _add(*np.split(addends, 2, axis=1))
            score_slices = np.concatenate(
                [score_slices[:bit], _add(score_slices[bit:], addends[:, 0])]
            )
    return score_slices


def _add(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add two bit-sliced arrays by ripple carry along axis 0, least significant slice first."""
    shorter, longer = sorted((left, right), key=len)
    total = np.empty((len(longer) + 1, *longer.shape[1:]), np.uint64)
    carry = np.zeros(longer.shape[1:], np.uint64)
    for bit, a in enumerate(longer):
        b = shorter[bit] if bit < len(shorter) else 0
        half_sum = a ^ b
        np.bitwise_xor(half_sum, carry, out=total[bit])
        carry &= half_sum
        carry |= a & b
    total[-1] = carry
    return total if carry.any() else total[:-1]


def _select_top_k(
    score_slices: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and row indices of each query's top ``k`` scores among ``candidates``."""
    selected = np.zeros_like(candidates)
    for bitmaps in score_slices[::-1]:
        tentative = selected | candidates & bitmaps
        exceeds_k = np.bitwise_count(tentative).sum(axis=1, keepdims=True) > k
        candidates = candidates & np.where(exceeds_k, bitmaps, ~bitmaps)
        selected = np.where(exceeds_k, selected, tentative)
    # The remaining candidates have equal scores, so break the tie by smallest id.
    selected, candidates = (
        np.unpackbits(rows.view(np.uint8), axis=1, bitorder="little").view(bool)
        for rows in (selected, candidates)
    )
    remaining_slots = k - selected.sum(axis=1, keepdims=True)
    return np.nonzero(
        selected
        | candidates & (candidates.cumsum(axis=1, dtype=np.int32) <= remaining_slots)
    )


def _pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack each row of flags into 64-bit words."""
    padded = np.zeros((len(flags), math.ceil(flags.shape[1] / 64) * 64), bool)
    padded[:, : flags.shape[1]] = flags
    return np.packbits(padded, axis=1, bitorder="little").view("<u8")


def _to_matrix(vectors: pa.Array, min_width: int = 1) -> np.ndarray:
    values, offsets = flatten_list_array(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), max(lengths.max(), min_width)), np.int64)
    matrix[parent_indices(offsets), concat_ranges(0, lengths)] = values
    return matrix
