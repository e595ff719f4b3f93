"""Exact substring deduplication using fixed-size anchor blocks.

Each document is split into non-overlapping blocks of half a window, called *anchors* (Bentley and
McIlroy 1999). Every window contains a complete anchor, so any duplicate window has a rolling block
that matches an anchor in the original. The search uses no sampling and has no false negatives.

1. **Probe.** Match anchors to rolling blocks on 32-bit keys, without positions. A key is a *hit* if
   it is an anchor and also occurs elsewhere. Hash collisions only add a little work in step 2.
2. **Expand.** Expand each hit in both directions to the surrounding windows. Group the windows by
   96-bit hash and mark all but the earliest in each group as duplicates. A passage shared by a
   million documents therefore produces a million entries rather than a million squared pairs.
3. **Remove.** Merge overlapping or adjacent duplicate windows into maximal spans and remove them.

Documents are shuffled once into size-bounded chunks, and all three steps reuse that shuffle.
A chunk emits each key at most twice, regardless of frequency, and keys are shuffled as one array
per chunk and bucket. To keep those arrays long as the number of chunks and buckets grows, the chunk
size scales with the square root of the corpus size, within fixed bounds.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gatewatch.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_list_array,
    hash_ngrams,
    hash_words,
    list_sums,
    mix64,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    split_words,
    to_utf8_buffers,
    to_list_array,
)
from gatewatch.llm.columns import pack_row_struct
from gatewatch.operators.scratch import checkpoint

CHUNKS_PER_BUCKET = 2

# Peak worker memory is roughly 25 times the size of a chunk's text.
LEAST_CHUNK_BYTES = 4 * 2**20
MOST_CHUNK_BYTES = 64 * 2**20

# Per-row size excluding the text, so that empty documents also count toward the chunk size.
_ROW_OVERHEAD_BYTES = 64

# Identical rows share a chunk as long as the duplicates take up at most this fraction of it.
_MAX_DUPLICATE_FRACTION = 1 / 4

_KEYS_SCHEMA = "bucket int, chunk int, keys array<int>"
_WINDOWS_SCHEMA = (
    "bucket int, chunk int, starts array<int>, doc_ids array<bigint>,"
    " high array<bigint>, low array<int>, leaders array<int>"
)
_REPEATS_SCHEMA = "chunk int, starts array<int>, leaders array<int>"
_RESULT_SCHEMA = "text string, n_words long, n_removed long, spans array<struct<start: long, stop: long>>"


def remove_duplicate_substrings(
    documents: DataFrame, window: int = 20, chunk_bytes: int | None = None
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` consecutive words that also occurs earlier.

    An occurrence is earlier if it has a smaller ``doc_id`` (nulls last) or starts earlier in the
    same text. Words are split on ASCII whitespace and compared without normalization, and windows
    are matched against the original input. The remaining text keeps its spacing. Adds ``n_words``,
    ``n_removed`` and ``spans``, the removed word ranges as half-open ``[start, stop)`` intervals.

    Null, empty and short texts are unchanged, and long texts are not truncated. Rows with the same
    id are not deduplicated against each other, so identical rows get identical results. Other
    columns pass through unless they share a name with an added column. Empty input returns no rows.
    """
    result_fields = StructType.fromDDL(_RESULT_SCHEMA)
    rows = documents.select(
        coalesce(col("doc_id").cast("long"), lit(2**63 - 1)).alias("doc_id"),
        "text",
        pack_row_struct(documents, without=result_fields.names),
    )
    rows, num_chunks = _assign_chunks(rows, chunk_bytes)
    by_chunk = rows.groupBy("chunk")
    num_buckets = math.ceil(num_chunks / CHUNKS_PER_BUCKET)

    def compute_keys(chunk: pa.Table) -> pa.Table:
        return _compute_block_keys(chunk, window, num_buckets)

    keys = by_chunk.applyInArrow(compute_keys, _KEYS_SCHEMA)
    hits = keys.groupBy("bucket").applyInArrow(
        _find_anchor_hits, "chunk int, keys array<int>"
    )
    windows = by_chunk.cogroup(hits.groupBy("chunk")).applyInArrow(
        lambda chunk, chunk_hits: _expand_hits_to_windows(
            chunk, chunk_hits, window, num_buckets
        ),
        _WINDOWS_SCHEMA,
    )
    duplicates = windows.groupBy("bucket").applyInArrow(
        _find_duplicate_windows, _REPEATS_SCHEMA
    )
    # Pass-through timestamps arrive in the session time zone but must be returned in UTC.
    output_schema = StructType([rows.schema["row"], *result_fields])
    arrow_schema = to_arrow_schema(output_schema)
    deduplicated = by_chunk.cogroup(duplicates.groupBy("chunk")).applyInArrow(
        lambda chunk, chunk_dups: _remove_duplicate_spans(
            chunk, chunk_dups, window
        ).cast(arrow_schema),
        output_schema,
    )
    return deduplicated.select("row.*", *result_fields.names)


def _assign_chunks(rows: DataFrame, chunk_bytes: int | None) -> tuple[DataFrame, int]:
    """Return the rows with a ``chunk`` column added, along with the number of chunks.

    Hash partitioning is deterministic across retries but cannot separate identical rows. If those
    would skew a chunk, rows are partitioned by position instead and checkpointed so that every
    step sees the same assignment.
    """
    row_hash = F.hash("doc_id", "text")
    row_bytes = zeroifnull(octet_length("text")) + _ROW_OVERHEAD_BYTES
    hash_sizes = rows.groupBy(row_hash).agg(
        F.sum(row_bytes).alias("total"), F.max(row_bytes).alias("single")
    )
    total_bytes, max_duplicate_bytes = hash_sizes.selectExpr(
        "nvl(sum(total), 1)", "nvl(max(total - single), 0)"
    ).first()
    chunk_bytes = chunk_bytes or min(
        max(16 * total_bytes**0.5, LEAST_CHUNK_BYTES), MOST_CHUNK_BYTES
    )
    num_chunks = max(
        math.ceil(total_bytes / chunk_bytes),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    if max_duplicate_bytes <= _MAX_DUPLICATE_FRACTION * chunk_bytes:
        return rows.withColumn("chunk", pmod(row_hash, lit(num_chunks))), num_chunks
    row_hash = F.hash(monotonically_increasing_id())
    return (
        checkpoint(rows.withColumn("chunk", pmod(row_hash, lit(num_chunks)))),
        num_chunks,
    )


def _compute_block_keys(chunk: pa.Table, window: int, num_buckets: int) -> pa.Table:
    """Return a chunk's block keys by bucket: 31 hash bits and a flag bit (0 = anchor, 1 = probe)."""
    block_size = _words_per_block(window)
    words, offsets = split_words(_get_chunk_texts(chunk))
    counts = np.diff(offsets)
    counts = np.where(counts >= window, counts - block_size + 1, 0)
    hashes = hash_ngrams(hash_words(words)[0], block_size)[
        concat_ranges(offsets[:-1], counts)
    ]
    is_probe = concat_ranges(0, counts) % block_size > 0
    keys = np.sort(
        _hash_to_bucket(hashes, num_buckets) << 32 | _anchor_key(hashes) | is_probe
    )
    # Keep at most two copies of each key, which is enough to detect a duplicate block.
    keys = np.concatenate([keys[:2], keys[2:][keys[2:] != keys[:-2]]])
    return _group_by_bucket(chunk, keys >> 32, keys=keys.astype(np.int32))


def _find_anchor_hits(bucket: pa.Table) -> pa.Table:
    """Return, for each chunk, the keys that match an anchor and occur more than once."""
    keys, offsets = flatten_list_array(bucket["keys"])
    sorted_keys = np.sort(keys)
    # Only an anchor key can equal the next key with its flag bit cleared.
    hits = sorted_keys[:-1][sorted_keys[:-1] == sorted_keys[1:] & ~1]
    keys = keys & ~1
    return _route_to_source_chunks(bucket, "keys", keys, offsets, _is_in(keys, hits))


def _expand_hits_to_windows(
    chunk: pa.Table, hits: pa.Table, window: int, num_buckets: int
) -> pa.Table:
    """Return the windows around a chunk's hits by bucket, emitting each distinct hash only once.

    The first of a group of equal windows is the *leader* and carries the hash. The others are
    either known duplicates, or share the leader's ``doc_id`` and inherit its result.
    """
    chunk = _sort_chunk(chunk)
    block_size = _words_per_block(window)
    words, offsets = split_words(_get_chunk_texts(chunk))
    block_hashes = [hash_ngrams(half, block_size) for half in hash_words(words)]
    keys = _anchor_key(block_hashes[0]).astype(np.int32)
    cumulative_hits = counts_to_offsets(
        _is_in(keys, flatten_list_array(hits["keys"])[0])
    )
    starts = concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - window + 1, 0))
    starts = starts[
        cumulative_hits[starts + block_size] > cumulative_hits[starts]
    ].astype(np.int32)

    # Hash each window from its first and last blocks, which together cover it.
    high, low = (
        mix64(half[starts] * GOLDEN_RATIO_64 + half[starts + window - block_size])
        for half in block_hashes
    )
    low = low.astype(np.int32)
    order = np.lexsort((low, high))
    starts, high, low = starts[order], high[order], low[order]
    row_indices = parent_indices(offsets)[starts]
    doc_ids = chunk["doc_id"].to_numpy()[row_indices]
    is_first_in_row = np.zeros(len(starts), bool)
    is_first_in_row[run_offsets(high, low, row_indices)[:-1]] = True
    group_offsets = run_offsets(high, low)
    is_duplicate = ~is_first_in_row | _has_smaller_id_in_group(doc_ids, group_offsets)
    leaders = np.repeat(starts[group_offsets[:-1]], np.diff(group_offsets))

    # Sort by position within each bucket so that the ids and starts compress well.
    bucket = _hash_to_bucket(high, num_buckets)
    leader_indices = group_offsets[:-1]
    leader_indices = leader_indices[
        np.lexsort((starts[leader_indices], bucket[leader_indices]))
    ]
    candidates = _group_by_bucket(
        chunk,
        bucket[leader_indices],
        starts=starts[leader_indices],
        doc_ids=doc_ids[leader_indices],
        high=high[leader_indices].view(np.int64),
        low=low[leader_indices],
    )
    chunk_bucket = np.full(len(starts), chunk["chunk"][0].as_py() % num_buckets)
    duplicates = _group_by_bucket(
        chunk, chunk_bucket[is_duplicate], starts=np.sort(starts[is_duplicate])
    )
    is_follower = ~is_duplicate & (starts != leaders)
    followers = _group_by_bucket(
        chunk,
        chunk_bucket[is_follower],
        starts=starts[is_follower],
        leaders=leaders[is_follower],
    )
    return pa.concat_tables(
        [candidates, duplicates, followers], promote_options="default"
    )


def _find_duplicate_windows(bucket: pa.Table) -> pa.Table:
    """Return each chunk's duplicate window start positions. Rows without a hash pass through."""
    passthrough = bucket.filter(pc.field("high").is_null()).select(
        ["chunk", "starts", "leaders"]
    )
    bucket = bucket.filter(pc.field("high").is_valid())
    starts, offsets = flatten_list_array(bucket["starts"])
    doc_ids, high, low = (
        flatten_list_array(bucket[name])[0] for name in ("doc_ids", "high", "low")
    )
    order = np.lexsort((low, high))
    is_duplicate = np.empty(len(starts), bool)
    is_duplicate[order] = _has_smaller_id_in_group(
        doc_ids[order], run_offsets(high[order], low[order])
    )
    duplicates = _route_to_source_chunks(
        bucket, "starts", starts, offsets, is_duplicate
    )
    return pa.concat_tables([duplicates, passthrough], promote_options="default")


def _resolve_duplicate_starts(duplicates: pa.Table) -> np.ndarray:
    """Return the sorted start positions of a chunk's duplicate windows and their followers."""
    is_follower = pc.field("leaders").is_valid()
    starts = flatten_list_array(duplicates.filter(~is_follower)["starts"])[0]
    follower_rows = duplicates.filter(is_follower)
    followers, leaders = (
        flatten_list_array(follower_rows[name])[0] for name in ("starts", "leaders")
    )
    followers = followers[np.isin(leaders, starts, kind="table")]
    return np.sort(np.concatenate([starts, followers])).astype(np.int64)


def _remove_duplicate_spans(
    chunk: pa.Table, duplicates: pa.Table, window: int
) -> pa.Table:
    chunk = _sort_chunk(chunk)
    data, text_offsets = to_utf8_buffers(_get_chunk_texts(chunk))
    word_starts = _find_word_starts(data, text_offsets)
    word_offsets = np.searchsorted(word_starts, text_offsets)

    starts = _resolve_duplicate_starts(duplicates)
    rows = np.searchsorted(word_offsets, starts, "right") - 1
    runs = run_offsets(rows, np.cumsum(np.diff(starts, prepend=0) > window))
    rows = rows[runs[:-1]]
    span_starts = starts[runs[:-1]]
    span_stops = starts[runs[1:] - 1] + window
    span_offsets = np.searchsorted(rows, np.arange(chunk.num_rows + 1))

    # Remove each span's trailing whitespace, and its leading whitespace too if it ends the text.
    next_word_starts = np.minimum(
        np.append(word_starts, len(data))[span_stops], text_offsets[rows + 1]
    )
    byte_ranges = (
        np.column_stack([word_starts[span_starts], next_word_starts])
        - text_offsets[rows, None]
    )
    texts = chunk["text"].cast(pa.binary()).to_pylist()
    for start, end in pairwise(run_offsets(rows)):
        text = texts[rows[start]]
        boundaries = [0, *byte_ranges[start:end].flat, len(text)]
        remaining = b"".join(
            text[a:b] for a, b in zip(boundaries[::2], boundaries[1::2])
        )
        texts[rows[start]] = (
            remaining.rstrip() if boundaries[-2] == len(text) else remaining
        )

    span_bounds = [span_starts - word_offsets[rows], span_stops - word_offsets[rows]]
    return pa.table(
        {
            "row": chunk["row"],
            "text": pa.array(texts, pa.binary()).view(pa.string()),
            "n_words": np.diff(word_offsets),
            "n_removed": list_sums(span_stops - span_starts, span_offsets),
            "spans": to_list_array(
                pa.StructArray.from_arrays(span_bounds, ["start", "stop"]), span_offsets
            ),
        }
    )


def _words_per_block(window: int) -> int:
    """Return the largest block size for which every window contains a complete anchor."""
    return (window + 1) // 2


def _sort_chunk(chunk: pa.Table) -> pa.Table:
    """Sort a chunk so that positions match across steps, since shuffle order is nondeterministic."""
    return chunk.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _get_chunk_texts(chunk: pa.Table) -> pa.Array:
    return chunk["text"].combine_chunks().fill_null("")


def _find_word_starts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    is_space = (data == 0x20) | (data >= 0x09) & (data <= 0x0D)
    follows_boundary = np.concatenate([[True], is_space])
    follows_boundary[text_offsets] = True
    return np.flatnonzero(follows_boundary[:-1] & ~is_space)


def _hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map the upper 32 bits of each hash to a bucket, preserving sort order."""
    return (hashes >> 32) * num_buckets >> 32


def _anchor_key(hashes: np.ndarray) -> np.ndarray:
    return hashes & 0xFFFFFFFE


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _has_smaller_id_in_group(
    doc_ids: np.ndarray, group_offsets: np.ndarray
) -> np.ndarray:
    """Return a mask of the entries whose group contains a smaller id."""
    return doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, group_offsets[:-1]), np.diff(group_offsets)
    )


def _group_by_bucket(
    chunk: pa.Table, bucket: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Collect ``columns`` into one row of arrays per bucket. ``bucket`` must be sorted ascending."""
    offsets = run_offsets(bucket)
    key_columns = {
        "bucket": bucket[offsets[:-1]].astype(np.int32),
        "chunk": pa.repeat(chunk["chunk"][0], len(offsets) - 1),
    }
    return pa.table(
        key_columns
        | {name: to_list_array(values, offsets) for name, values in columns.items()}
    )


def _route_to_source_chunks(
    bucket: pa.Table,
    column_name: str,
    values: np.ndarray,
    offsets: np.ndarray,
    mask: np.ndarray,
) -> pa.Table:
    """Return the values selected by ``mask``, keyed by their source chunk."""
    filtered_offsets = counts_to_offsets(mask)[offsets]
    routed = pa.table(
        {
            "chunk": bucket["chunk"],
            column_name: to_list_array(values[mask], filtered_offsets),
        }
    )
    return routed.filter(np.diff(filtered_offsets) > 0)
