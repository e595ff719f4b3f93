"""Best-fit packing of documents into training sequences (Ding et al. 2024).

Best fit depends only on chunk lengths, and the number of distinct lengths is bounded by the
sequence capacity. The whole corpus is therefore planned from a length histogram, at a cost
independent of the document count. Each chunk is assigned a slot by its rank within its length.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Mapping
from os import PathLike
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from gatewatch.llm.arrays import (
    BATCH_BYTES,
    split_batches_by_bytes,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
)
from gatewatch.llm.columns import pack_row_struct, sanitize_text
from gatewatch.llm.tokenizing import TextEncoder, CachedWordEncoder, broadcast_tokenizer
from gatewatch.operators.frames import create_local_table
from gatewatch.operators.ordering import with_row_number
from gatewatch.operators.scratch import checkpoint


class SlotRange(NamedTuple):
    """Slots for the chunks of one length whose ranks are in ``[first_rank, stop_rank)``.

    The chunks fill consecutive sequences, ``each`` per sequence, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    stop_rank: int
    first_sequence: int
    each: int
    first_offset: int


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_path: str | PathLike,
    capacity: int,
    eos_token_id: int,
    word_by_word: bool = False,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_token_id``, and split only documents over ``capacity``.

    Returns one row per chunk: ``doc_id``, the chunk index ``piece``, its ``start`` in the document,
    its ``length`` and its ``ids`` as little-endian 32-bit integers. ``word_by_word`` produces the
    same ids several times faster, but requires a tokenizer that discards whitespace.

    A null or empty text yields one chunk containing ``eos_token_id``. Rows with null or duplicate
    ids are treated like any other. Other columns are dropped. Empty input gives empty output.
    """
    encoder_cls = CachedWordEncoder if word_by_word else TextEncoder
    get_encoder = broadcast_tokenizer(
        documents.sparkSession, tokenizer_path, encoder_cls
    )

    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Larger batches contain more repeated words, which saves lookups.
        for batch in split_batches_by_bytes(batches, size=2 * BATCH_BYTES):
            ids, offsets = get_encoder().encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_token_id).astype("<u4")
            doc_lengths = np.diff(offsets) + 1
            chunk_counts = (doc_lengths + capacity - 1) // capacity
            row_idx = parent_indices(counts_to_offsets(chunk_counts))
            chunk_idx = concat_ranges(0, chunk_counts)
            chunk_lengths = np.minimum(
                doc_lengths[row_idx] - chunk_idx * capacity, capacity
            )
            buffers = [
                None,
                pa.py_buffer(counts_to_offsets(chunk_lengths) * ids.itemsize),
                pa.py_buffer(ids),
            ]
            binary_ids = pa.Array.from_buffers(pa.large_binary(), len(row_idx), buffers)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_idx * capacity,
                    "length": chunk_lengths,
                    "ids": binary_ids.cast(pa.binary()),
                }
            )

    texts = documents.select(col("doc_id").cast("long"), sanitize_text())
    return texts.mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_sequences(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a zero-based ``sequence_id`` and a contiguous ``offset`` by its ``length``.

    Uses as many sequences as row-by-row best-fit decreasing would. Rows of equal length are ordered
    by hash, so the result is deterministic; duplicate rows each get their own slot. Both output
    columns are overwritten if present, and other columns are preserved. Empty input gives empty
    output. Rows whose length is null or outside 1 to ``capacity`` cannot be placed and get nulls.
    """
    df = checkpoint(
        chunks.select(
            col("length").cast("long"),
            pack_row_struct(chunks, ["sequence_id", "offset"]),
        )
    )
    histogram = df.filter(col("length").between(1, capacity)).groupBy("length").count()
    plan = plan_slots(dict(histogram.collect()), capacity)
    schema = ", ".join(f"{name} long" for name in SlotRange._fields)
    slots = create_local_table(chunks.sparkSession, plan, schema).withColumnRenamed(
        "length", "fits"
    )

    hashed = df.withColumn("draw", xxhash64(to_json("row")))
    ranked = with_row_number(hashed, "rank", ["draw"], by=["length"])
    in_range = expr("length = fits AND rank >= first_rank AND rank < stop_rank")
    return ranked.join(broadcast(slots), in_range, "left").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div each AS sequence_id",
        "first_offset + (rank - first_rank) % each * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks' ``ids`` into one row per sequence, bounded by the capacity."""
    sorted_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
    ids = aggregate(sorted_ids, lit(b""), lambda acc, chunk: concat(acc, chunk))
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), ids.alias("ids")
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Run best-fit decreasing over runs of identically filled sequences. Ranks start at 1.

    Each length adds at most three runs, and a run's free space at least halves whenever it is used.
    The plan therefore has ``O(capacity * log(capacity))`` entries regardless of the chunk count.
    """
    plan: list[SlotRange] = []
    runs = [(capacity, 0, sum(histogram.values()))]
    for length in sorted(histogram, reverse=True):
        placed = 0
        while remaining := histogram[length] - placed:
            free_space, first_sequence, num_sequences = runs.pop(
                bisect_left(runs, (length,))
            )
            # The best-fit sequence remains the best fit until no more chunks fit in it.
            per_sequence = min(free_space // length, remaining)
            num_used = min(num_sequences, remaining // per_sequence)
            stop = placed + num_used * per_sequence
            plan.append(
                SlotRange(
                    length,
                    placed + 1,
                    stop + 1,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            insort(runs, (free_space - per_sequence * length, first_sequence, num_used))
            if num_used < num_sequences:
                insort(
                    runs,
                    (free_space, first_sequence + num_used, num_sequences - num_used),
                )
            placed = stop
    return plan
