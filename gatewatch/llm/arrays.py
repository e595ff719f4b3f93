"""NumPy and Arrow helpers for processing record batches.

Variable-length lists are stored as one flat array plus ``offsets``: list ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Intermediate arrays are tens of times larger than the input text, so this bounds worker memory.
BATCH_BYTES = 2 * 2**20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
SPLITMIX64_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

# A word of up to this many bytes fits in two 64-bit integers, with one byte left for its length.
_SHORT_WORD_BYTES = 15

# Bitmasks that select a short word's bytes in the low and high integers, indexed by word length.
_WORD_MASKS = (np.tri(_SHORT_WORD_BYTES + 1, k=-1, dtype=np.uint8) * 0xFF).view("<u8").T


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``size`` bytes of text. Longer texts are never split."""
    for batch in batches:
        chunk_ids = np.cumsum(pc.binary_length(batch[column]).to_numpy()) // size
        for start, stop in pairwise(run_offsets(chunk_ids)):
            yield batch.slice(start, stop - start)
            # Otherwise Arrow's pool retains the chunk's memory, on top of what NumPy retains.
            pa.default_memory_pool().release_unused()


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs over which all equal-length ``keys`` arrays are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_boundary)


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for every ``i``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of integers or booleans."""
    return np.diff(counts_to_offsets(values)[offsets])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a numeric Arrow list array."""
    return pc.list_flatten(lists).to_numpy(), counts_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def unique_per_list(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each list's distinct values in ascending order, their offsets and their counts."""
    values = values.copy()
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
    runs = run_offsets(values, parent_indices(offsets))
    return values[runs[:-1]], np.searchsorted(runs, offsets), np.diff(runs)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and offsets of a string array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the non-empty words with per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    offsets = counts_to_offsets(word_lists.value_lengths().to_numpy())
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_non_empty), counts_to_offsets(is_non_empty)[offsets]


def hash_words(words: pa.Array) -> np.ndarray:
    """Return two independent 64-bit hashes per word, as an array of shape ``(2, len(words))``.

    Short words are read directly from the buffer and hashed with a vectorised bijective mix. Only
    long words, which are rare, are hashed individually.
    """
    data, offsets = to_utf8_buffers(words)
    starts, lengths = offsets[:-1], np.diff(offsets)
    uint64_view = np.ndarray(len(data) + 9, "<u8", np.pad(data, (0, 16)), strides=1)
    hashes = _WORD_MASKS.take(lengths, axis=1, mode="clip")
    low, high = hashes
    low &= uint64_view[starts]
    high &= uint64_view[8:][starts]
    high |= lengths.view(np.uint64) << 56
    low[:] = mix64(low ^ mix64(high))
    high[:] = mix64(high ^ low)

    long_indices = np.flatnonzero(lengths > _SHORT_WORD_BYTES)
    digests = map(
        xxhash.xxh3_128_digest,
        words.cast(pa.binary()).take(long_indices).to_numpy(False),
    )
    hashes[:, long_indices] = np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2).T
    return hashes


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each sliding window of ``ngram_size`` hashes, indexed by its start position."""
    ngram_hashes = np.zeros(max(len(hashes) - ngram_size + 1, 0), np.uint64)
    for shift in range(ngram_size):
        ngram_hashes *= GOLDEN_RATIO_64
        ngram_hashes ^= hashes[shift : shift + len(ngram_hashes)]
    return mix64(ngram_hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser, so each output bit depends on every input bit."""
    values = values ^ values >> 30
    values *= SPLITMIX64_MULTIPLIERS[0]
    values ^= values >> 27
    values *= SPLITMIX64_MULTIPLIERS[1]
    values ^= values >> 31
    return values
