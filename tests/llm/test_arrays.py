"""Test that word hashes depend on every byte of a word and not on adjacent words."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gatewatch.llm.arrays import hash_words


def compute_word_hashes(words: list[str]) -> np.ndarray:
    return hash_words(pa.array(words, pa.string()))


@settings(deadline=None)
@given(st.lists(st.text("ab\0é🙂", min_size=1, max_size=20)))
def test_word_hash_is_independent_of_position(words):
    expected = [compute_word_hashes([word])[:, 0].tolist() for word in words]
    assert compute_word_hashes(words).T.tolist() == expected
    assert hash_words(pa.array(["before", *words]).slice(1)).T.tolist() == expected


def test_word_hash_depends_on_every_byte_and_length():
    words = {"\0" * size for size in range(1, 40)}
    words |= {
        f"{'a' * prefix_len}b{'a' * suffix_len}"
        for prefix_len in range(20)
        for suffix_len in range(20)
    }
    assert len(np.unique(compute_word_hashes(list(words)))) == 2 * len(words)


def test_hash_bits_are_uniform_and_uncorrelated_for_similar_words():
    hashes = compute_word_hashes([f"word{n}" for n in range(20_000)])
    bits = np.unpackbits(np.ascontiguousarray(hashes.T).view(np.uint8), axis=1)
    assert np.abs(bits.mean(axis=0) - 0.5).max() < 0.02
    assert np.abs(np.corrcoef(bits.T) - np.eye(128)).max() < 0.04
