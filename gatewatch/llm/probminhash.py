"""Weighted shingling, probability Jaccard similarity, and ProbMinHash (Ertl 2020).

A text is modeled as a probability distribution over its word shingles. Each signature register
holds one shingle sampled from that distribution, such that the collision probability of two texts
equals their probability Jaccard similarity. For texts with no repeated shingles, this reduces to
the ordinary Jaccard similarity of their shingle sets.
"""

from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gatewatch.llm.arrays import (
    GOLDEN_RATIO_64,
    unique_per_list,
    hash_ngrams,
    hash_words,
    mix64,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    split_words,
)

_BLOCK_SIZE = 1_024


class ShingleBatch(NamedTuple):
    """Distinct shingles for a batch of texts. Per text, hashes are sorted and weights sum to 1."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def of(self, text_idx: int) -> slice:
        """Return the slice of ``hashes`` and ``weights`` that belongs to one text."""
        return slice(self.offsets[text_idx], self.offsets[text_idx + 1])


def weighted_shingles(texts: pa.Array, shingle_size: int) -> ShingleBatch:
    """Shingle each text, weighting by ``1 + log(count)`` so repeated phrases do not dominate.

    A text with fewer than ``shingle_size`` words, including none, yields a single shingle.
    """
    words, offsets = split_words(texts)
    padded_offsets = counts_to_offsets(np.maximum(np.diff(offsets), shingle_size))
    word_hashes = np.zeros(padded_offsets[-1], np.uint64)
    word_hashes[concat_ranges(padded_offsets[:-1], np.diff(offsets))] = hash_words(
        words
    )[0]
    num_shingles = np.diff(padded_offsets) - shingle_size + 1
    hashes = hash_ngrams(word_hashes, shingle_size)[
        concat_ranges(padded_offsets[:-1], num_shingles)
    ]
    hashes, offsets, counts = unique_per_list(hashes, counts_to_offsets(num_shingles))
    weights = 1 + np.log(counts)
    totals = np.repeat(np.add.reduceat(weights, offsets[:-1]), np.diff(offsets))
    return ShingleBatch(hashes, weights / totals, offsets)


def compute_signatures(shingles: ShingleBatch, num_registers: int) -> np.ndarray:
    """Return each text's signature: the hash of the earliest-arriving shingle per register.

    Each shingle is a Poisson process with its weight as the rate and its hash as the seed, and each
    arrival is assigned to a random register. A shingle stops early once its arrival time passes the
    maximum over its text's registers, since it can no longer update any. Each iteration advances
    all active shingles by one arrival.
    """
    num_texts = len(shingles.offsets) - 1
    min_times = np.full(num_texts * num_registers, np.inf)
    signatures = np.zeros(num_texts * num_registers, np.uint64)
    text_idx, hashes, weights = (
        parent_indices(shingles.offsets),
        shingles.hashes,
        shingles.weights,
    )
    arrival_times, stop_times = np.zeros(len(hashes)), np.full(num_texts, np.inf)
    for arrival in count(1):
        random_bits = mix64(hashes + arrival * GOLDEN_RATIO_64 % 2**64)
        arrival_times -= np.log(((random_bits >> 24) + 0.5) / 2**40) / weights
        slots = text_idx * num_registers + (
            (random_bits & 2**24 - 1) * num_registers >> 24
        ).view(np.int64)
        np.minimum.at(min_times, slots, arrival_times)
        earliest = np.flatnonzero(min_times[slots] == arrival_times)
        signatures[slots[earliest]] = hashes[earliest]

        updated_texts = np.flatnonzero(np.bincount(text_idx[earliest]))
        stop_times[updated_texts] = min_times.reshape(num_texts, num_registers)[
            updated_texts
        ].max(axis=1)
        active = np.flatnonzero(arrival_times < stop_times[text_idx])
        if not len(active):
            return signatures.reshape(num_texts, num_registers)
        text_idx, hashes, weights, arrival_times = (
            x[active] for x in (text_idx, hashes, weights, arrival_times)
        )


def compute_band_keys(shingles: ShingleBatch, bands: int, rows: int) -> np.ndarray:
    """Return an LSH key per text and band, hashing the band index and its ``rows`` registers."""
    keys = np.arange(bands, dtype=np.uint64)
    for registers in np.split(compute_signatures(shingles, bands * rows), rows, axis=1):
        keys = mix64(keys * GOLDEN_RATIO_64 + registers)
    return keys.view(np.int64)


def probability_jaccard(shingles: ShingleBatch, left: int, right: int) -> float:
    """Return the exact probability Jaccard similarity of two texts in the batch.

    This is the sum over shared shingles ``i`` of ``1 / sum_j max(x_j / x_i, y_j / y_i)``. Sorted by
    ``x / y``, the maximum is the ``y`` term up to ``i`` and the ``x`` term after it, so cumulative
    sums suffice.
    """
    a, b = shingles.of(left), shingles.of(right)
    _, idx_a, idx_b = np.intersect1d(
        shingles.hashes[a], shingles.hashes[b], assume_unique=True, return_indices=True
    )
    x = shingles.weights[a][idx_a]
    y = shingles.weights[b][idx_b]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    return float(
        np.sum(1 / ((1 - np.cumsum(x)) / x + (1 - y.sum() + np.cumsum(y)) / y))
    )


def similarity_upper_bounds(
    shingles: ShingleBatch, queries: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Return a ``queries`` by ``candidates`` matrix of upper bounds on :func:`probability_jaccard`.

    Two different texts with total weights ``x`` and ``y`` on their shared shingles have similarity
    at most ``xy / (x + y - xy)``, with equality if neither repeats a shingle. The bound does not
    apply to a text paired with itself. The weights are computed as blockwise matrix products over
    the shingles that occur in more than one text.
    """
    order = np.argsort(shingles.hashes)
    doc_freqs = np.diff(run_offsets(shingles.hashes[order]))
    order = order[np.repeat(doc_freqs > 1, doc_freqs)]
    offsets = counts_to_offsets(doc_freqs[doc_freqs > 1])
    text_idx = parent_indices(shingles.offsets)[order]
    weights = shingles.weights[order]
    x, y = np.zeros((2, len(queries), len(candidates)))
    for start in range(0, len(offsets) - 1, _BLOCK_SIZE):
        block_offsets = offsets[start : start + _BLOCK_SIZE + 1]
        entries = slice(block_offsets[0], block_offsets[-1])
        dense = np.zeros((len(shingles.offsets) - 1, len(block_offsets) - 1))
        dense[text_idx[entries], parent_indices(block_offsets)] = weights[entries]
        x += dense[queries] @ np.sign(dense[candidates]).T
        y += np.sign(dense[queries]) @ dense[candidates].T
    return np.divide(x * y, x + y - x * y, out=np.zeros_like(x), where=x > 0)
