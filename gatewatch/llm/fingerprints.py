"""Text fingerprints based on FracMinHash sketches (Irber et al. 2022).

A sketch keeps every shingle hash in a fixed lowest fraction of the hash range. It is therefore a
sample of the text's shingles that grows with the text and is consistent across texts. Unlike a
fixed-size sketch, it can detect a short text inside a much longer one, such as a paragraph in a
book, and the sketch of several texts is simply the union of their sketches.

Shingles are 16 bytes of UTF-8, so scripts without spaces are supported. Sketches can only be
compared or merged if they were built with the same fraction.
"""

import base64
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    lit,
    size,
    sort_array,
)

from gatewatch.llm.arrays import (
    GOLDEN_RATIO_64,
    SPLITMIX64_MULTIPLIERS,
    unique_per_list,
    to_utf8_buffers,
    to_list_array,
)
from gatewatch.operators.joins import join_group_summary
from gatewatch.operators.scratch import checkpoint

DEFAULT_SKETCH_FRACTION = 1 / 32
SHINGLE_BYTES = 16

# Number of shingles hashed per block, chosen so that intermediate arrays fit in the CPU cache.
_BLOCK_SIZE = 2**15


def fingerprint(text: Column, fraction: float = DEFAULT_SKETCH_FRACTION) -> Column:
    """Return a struct of the text's ``sketch`` (ascending hashes) and its Base64 ``code``.

    A sketch is never empty: a text with no hash below the threshold keeps its minimum hash, which
    still distinguishes it from other short texts. A text shorter than a shingle counts as one
    shingle, and null is treated as an empty string. Long texts are not truncated. Identical texts
    have identical fingerprints, regardless of the other columns.
    """
    max_hash = _max_hash_for_fraction(fraction)

    @arrow_udf("struct<sketch: array<bigint>, code: string>")
    def sketch_texts(texts: pa.Array) -> pa.Array:
        hashes, offsets = _build_sketches(texts, max_hash)
        big_endian = hashes.astype(">i8")
        codes = [
            base64.b64encode(big_endian[start:stop])
            for start, stop in pairwise(offsets)
        ]
        fields = [
            to_list_array(hashes.astype(np.int64), offsets),
            pa.array(codes, pa.string()),
        ]
        return pa.StructArray.from_arrays(fields, ["sketch", "code"])

    return sketch_texts(coalesce(text, lit("")))


def containment(query: Column, reference: Column) -> Column:
    """Estimate from two sketches the fraction of ``query`` shingles found in ``reference``."""
    return size(array_intersect(query, reference)) / size(query)


def resemblance(left: Column, right: Column) -> Column:
    """Estimate from two sketches the Jaccard similarity of the texts' shingles."""
    return size(array_intersect(left, right)) / size(array_union(left, right))


def merge(
    left: Column, right: Column, fraction: float = DEFAULT_SKETCH_FRACTION
) -> Column:
    """Merge two sketches into the sketch of the union of both texts' shingles."""
    hashes = sort_array(array_union(left, right))
    return F.filter(
        hashes,
        lambda value, index: (value <= _max_hash_for_fraction(fraction)) | (index == 0),
    )


def containment_in_corpus(
    documents_df: DataFrame,
    corpus_df: DataFrame,
    fraction: float = DEFAULT_SKETCH_FRACTION,
) -> DataFrame:
    """Estimate, per ``doc_id``, the ``containment`` of its ``text`` in the entire corpus.

    The merged corpus sketch is too large for a single array value, so it is stored as one row per
    hash. Rows with the same ID, including null, are merged in the same way. Containment is 0 if
    the corpus is empty.
    """
    hash_col = explode(fingerprint(col("text"), fraction)["sketch"]).alias("hash")
    corpus_hashes_df = (
        corpus_df.select(hash_col).distinct().withColumn("found", lit(True))
    )
    doc_hashes_df = checkpoint(documents_df.select("doc_id", hash_col).distinct())
    containment_col = (count("found") / count("*")).alias("containment")
    return (
        join_group_summary(doc_hashes_df, corpus_hashes_df, ["hash"])
        .groupBy("doc_id")
        .agg(containment_col)
    )


def _max_hash_for_fraction(fraction: float) -> int:
    if not 0 < fraction <= 1:
        raise ValueError(f"The fraction must lie in (0, 1], not {fraction}")
    return int(fraction * 2**63) - 1


def _build_sketches(texts: pa.Array, max_hash: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_utf8_buffers(pc.ascii_rpad(texts, SHINGLE_BYTES, "\0"))
    positions = [np.empty(0, np.int64)]
    hashes = [np.empty(0, np.uint64)]
    for start in range(0, len(data) - SHINGLE_BYTES + 1, _BLOCK_SIZE):
        block_hashes = _shingle_hashes(
            data[start : start + _BLOCK_SIZE + SHINGLE_BYTES - 1]
        )
        sampled_indices = np.flatnonzero(block_hashes <= max_hash)
        positions.append(start + sampled_indices)
        hashes.append(block_hashes[sampled_indices])
    positions = np.concatenate(positions)
    hashes = np.concatenate(hashes)
    in_one_text = (
        positions + SHINGLE_BYTES
        <= offsets[np.searchsorted(offsets, positions, "right")]
    )
    hashes, sketch_offsets, _ = unique_per_list(
        hashes[in_one_text], np.searchsorted(positions[in_one_text], offsets)
    )
    empty_rows = np.flatnonzero(np.diff(sketch_offsets) == 0)
    min_hashes = [
        _shingle_hashes(data[offsets[row] : offsets[row + 1]]).min()
        for row in empty_rows
    ]
    offset_shifts = np.searchsorted(empty_rows, np.arange(len(sketch_offsets)))
    return (
        np.insert(hashes, sketch_offsets[empty_rows], min_hashes),
        sketch_offsets + offset_shifts,
    )


def _shingle_hashes(data: np.ndarray) -> np.ndarray:
    """Compute a 63-bit hash of the shingle at each byte offset from its two 8-byte halves."""
    halves = (
        np.ndarray(len(data) - 7, "<u8", data, strides=1) + GOLDEN_RATIO_64
    ) * SPLITMIX64_MULTIPLIERS[0]
    halves ^= halves >> 32
    return (halves[:-8] * GOLDEN_RATIO_64 + halves[8:]) * SPLITMIX64_MULTIPLIERS[1] >> 1
