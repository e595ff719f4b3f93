"""Text composition and repetition features that do not require word lists."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gatewatch.llm.arrays import (
    unique_per_list,
    hash_ngrams,
    hash_words,
    list_sums,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    split_words,
    to_utf8_buffers,
)

# Character classes, defined by the leading byte of each character's UTF-8 encoding.
CHARACTER_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "line_breaks": b"\n",
    "full_stops": b".",
    "pauses": b",;:",
    "exclamations": b"!?",
    "quotes_and_brackets": b"\"'()[]-",
    "symbols": b"#$%&*+/<=>@\\^_`{|}~",
    "controls": bytes([*range(9), *range(14, 32), 127]),
    "beyond_ascii": bytes(range(0xC0, 0x100)),
}
NGRAM_WIDTHS = (2, 5)

TEXT_FEATURE_NAMES = (
    *CHARACTER_CLASSES,
    "log_words",
    "mean_word_length",
    "short_words",
    "long_words",
    "repeated_words",
    "commonest_word",
    "stuttered_words",
    *(f"repeated_{width}_grams" for width in NGRAM_WIDTHS),
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in ``TEXT_FEATURE_NAMES`` order.

    Texts are not truncated. Most features are ratios, and all are 0 for an empty text.
    """
    features = _character_class_ratios(texts) | _word_features(texts)
    return np.column_stack([features[name] for name in TEXT_FEATURE_NAMES])


def _character_class_ratios(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = to_utf8_buffers(texts)
    byte_counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    text_lengths = pc.utf8_length(texts).to_numpy()
    return {
        class_name: _safe_ratio(
            byte_counts[:, list(leading_bytes)].sum(axis=1), text_lengths
        )
        for class_name, leading_bytes in CHARACTER_CLASSES.items()
    }


def _word_features(texts: pa.Array) -> dict[str, np.ndarray]:
    words, offsets = split_words(texts)
    word_counts = np.diff(offsets)
    word_lengths = pc.utf8_length(words).to_numpy()
    hashes = hash_words(words)[0]
    _, distinct_offsets, frequencies = unique_per_list(hashes, offsets)
    max_repeats = np.zeros(len(word_counts), np.int64)
    np.maximum.at(max_repeats, parent_indices(distinct_offsets), frequencies - 1)
    repeats_previous = (hashes == np.roll(hashes, 1)) & (
        concat_ranges(0, word_counts) > 0
    )
    features = {
        "log_words": np.log1p(word_counts),
        "mean_word_length": _safe_ratio(list_sums(word_lengths, offsets), word_counts),
        "short_words": _safe_ratio(list_sums(word_lengths <= 3, offsets), word_counts),
        "long_words": _safe_ratio(list_sums(word_lengths >= 15, offsets), word_counts),
        "repeated_words": _safe_ratio(
            word_counts - np.diff(distinct_offsets), word_counts
        ),
        "commonest_word": _safe_ratio(max_repeats, word_counts),
        "stuttered_words": _safe_ratio(
            list_sums(repeats_previous, offsets), word_counts
        ),
    }
    for width in NGRAM_WIDTHS:
        ngram_counts = np.maximum(word_counts - width + 1, 0)
        ngram_hashes = hash_ngrams(hashes, width)[
            concat_ranges(offsets[:-1], ngram_counts)
        ]
        distinct_counts = np.diff(
            unique_per_list(ngram_hashes, counts_to_offsets(ngram_counts))[1]
        )
        features[f"repeated_{width}_grams"] = _safe_ratio(
            ngram_counts - distinct_counts, ngram_counts
        )
    return features


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
