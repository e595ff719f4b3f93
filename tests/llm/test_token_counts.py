"""Test token counts against the ``tokenizers`` library."""

from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gatewatch.llm.token_counts import count_tokens
from gatewatch.llm.tokenizing import PreTokenizer
from tests.llm.corpora import edge_case_rows, sorted_tuples, table

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\u00a0",
    "'s",
    "'",
    "a",
    "7",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join)


@pytest.fixture(scope="module", params=["byte_bpe", "word_bpe"])
def tokenizers(request):
    path = request.getfixturevalue(request.param)
    return PreTokenizer(Path(path).read_text(encoding="utf-8")), Tokenizer.from_file(
        path
    )


@settings(max_examples=500, deadline=None)
@given(text=TEXTS)
@example(text="".join(f"a{chr(code)}'s {chr(code)}\n" for code in range(128)))
@example(text="\U000323b0's \U00010940'll")
def test_count_from_pre_token_frequencies_matches_reference_tokenizer(tokenizers, text):
    pre_tokenizer, tokenizer = tokenizers
    frequencies, special_count = pre_tokenizer.frequencies(text)
    token_count = special_count + sum(
        n * pre_tokenizer.pieces(pre_token) for pre_token, n in frequencies.items()
    )
    assert token_count == len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize("head_size", [0, 40])
def test_counts_tokens_for_each_edge_case_row(
    spark, byte_bpe, head_size, nothing_broadcast
):
    rows = edge_case_rows()
    tokenizer = Tokenizer.from_file(byte_bpe)
    counts = count_tokens(table(spark, rows, clashing=True), byte_bpe, head_size)
    assert counts.dtypes == [
        ("doc_id", "bigint"),
        ("n_bytes", "bigint"),
        ("n_tokens", "bigint"),
    ]
    assert sorted_tuples(counts.collect()) == sorted_tuples(
        (doc_id, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for doc_id, text in rows
    )


def test_empty_input_returns_no_rows(spark, byte_bpe):
    assert count_tokens(table(spark, []), byte_bpe).collect() == []
