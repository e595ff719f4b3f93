"""Broadcast a ``tokenizers`` file to the executors and tokenize text with caching."""

import json
from array import array
from collections import Counter
from collections.abc import Callable
from os import PathLike
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from gatewatch.llm.arrays import flatten_list_array, split_words, to_list_array

Tool = TypeVar("Tool")

# Pre-tokenization regex used by byte-level BPE.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

MAX_REMEMBERED_BYTES = 64 * 2**20


def broadcast_tokenizer(
    spark: SparkSession, path: str | PathLike, make: Callable[[str], Tool]
) -> Callable[[], Tool]:
    """Broadcast a tokenizer file and return a getter that caches ``make(contents)`` per worker."""
    broadcast = spark.sparkContext.broadcast(
        {"file": Path(path).read_text(encoding="utf-8")}
    )

    def get_tokenizer() -> Tool:
        if "tool" not in broadcast.value:
            broadcast.value["tool"] = make(broadcast.value["file"])
        return broadcast.value["tool"]

    return get_tokenizer


class TextEncoder:
    """Encode texts as token ids, without truncation, padding or added special tokens."""

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def ids(self, texts: pa.Array) -> pa.ListArray:
        """Return a list of token ids per text, encoding sequentially so the task uses one core."""
        ids = array("I")
        offsets = np.zeros(len(texts) + 1, np.int64)
        for i, text in enumerate(texts.to_numpy(False), start=1):
            ids.extend(self.tokenizer.encode(text, add_special_tokens=False).ids)
            offsets[i] = len(ids)
        return to_list_array(np.array(ids, np.uint32), offsets)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, along with each text's offset."""
        return flatten_list_array(self.ids(texts))


class CachedWordEncoder(TextEncoder):
    """Encoder that caches token ids per word. Requires a tokenizer that discards whitespace."""

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__(tokenizer_json)
        self._words = pa.array([], pa.string())
        self._ids = self.ids(self._words)
        probe = pa.array([" a b,\n\n c\t1 2 "])
        if not np.array_equal(self.encode(probe)[0], self.ids(probe).values):
            raise ValueError(
                "This tokenizer keeps white space, so it cannot go word by word"
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, word_offsets = split_words(texts.cast(pa.string()))
        dict_encoded = words.dictionary_encode()
        cache_indices = self._remember(dict_encoded.dictionary)
        ids, id_offsets = flatten_list_array(
            self._ids.take(cache_indices).take(dict_encoded.indices)
        )
        return ids, id_offsets[word_offsets]

    def _remember(self, distinct_words: pa.Array) -> np.ndarray:
        """Encode and cache any uncached words, and return the cache index of every word."""
        if self._words.nbytes + self._ids.nbytes > MAX_REMEMBERED_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be seen first.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        matches = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, self.ids(new_words)])
        return cache_indices


class PreTokenizer:
    """Run pre-tokenization and subword tokenization as separate steps.

    Plain byte-level tokenizers use a regex fast path that is several times faster than the
    library. The two may support different Unicode versions, so non-ASCII text only takes the fast
    path once each of its characters has been verified to split the same way in both.
    """

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        added_tokens = config["added_tokens"]
        unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
        if any(token[flag] for token in added_tokens for flag in unsupported_flags):
            raise ValueError(
                "Added tokens that depend on their surroundings are not supported"
            )
        longest_first = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._added = regex.compile(
            "|".join(map(regex.escape, longest_first)) or "(?!)"
        )
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._pattern = regex.compile(BYTE_LEVEL_PATTERN)
        self._trusted: set[str] = set()
        byte_level_config = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }
        self._byte_level = not config["normalizer"] and all(
            (config["pre_tokenizer"] or {}).get(key) == value
            for key, value in byte_level_config.items()
        )

    def frequencies(self, text: str) -> tuple[Counter, int]:
        """Return the pre-token frequencies and the number of literal special tokens in the text."""
        counts = Counter()
        segments = self._added.split(text)
        for segment in segments:
            counts.update(
                self._split_bytes(segment) if self._byte_level else self._split(segment)
            )
        return counts, len(segments) - 1

    def pieces(self, pre_token: str) -> int:
        """Return the number of subword tokens in a pre-token produced by :meth:`frequencies`."""
        model_inputs = self._split(pre_token) if self._byte_level else [pre_token]
        return sum(
            len(self._tokenizer.model.tokenize(model_input))
            for model_input in model_inputs
        )

    def _split(self, text: str) -> list[str]:
        """Normalize the text and split it into pre-tokens in the model's alphabet."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            text = normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [part for part, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _split_bytes(self, text: str) -> list[str]:
        """Split the text into pre-tokens, returned as substrings of the original text."""
        if not (text.isascii() or self._trusted.issuperset(text)):
            unverified_chars = set(text) - self._trusted
            self._trusted.update(filter(self._agrees_on, unverified_chars))
            if not unverified_chars <= self._trusted:
                return self._slices(text)
        return self._pattern.findall(text, concurrent=False)

    def _agrees_on(self, character: str) -> bool:
        probe = "".join(
            f"{neighbour}{character}{neighbour}{neighbour}" for neighbour in "a1!\t"
        )
        return self._pattern.findall(probe) == self._slices(probe)

    def _slices(self, text: str) -> list[str]:
        pre_tokens = self._tokenizer.pre_tokenizer.pre_tokenize_str(text)
        return [text[start:stop] for _, (start, stop) in pre_tokens]
