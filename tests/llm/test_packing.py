"""Test that histogram-based packing matches best-fit decreasing and preserves all tokens."""

from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gatewatch.llm import tokenizing
from gatewatch.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_sequences,
    plan_slots,
)
from gatewatch.llm.tokenizing import TextEncoder, CachedWordEncoder
from tests.llm import brute_force
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    edge_case_rows,
    sorted_tuples,
    generate_text,
    table,
)


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=120))
def test_plan_matches_best_fit_decreasing(lengths):
    loads, ranks = Counter(), defaultdict(list)
    for slots in plan_slots(Counter(lengths), 30):
        ranks[slots.length] += range(slots.first_rank, slots.stop_rank)
        for slot_index in range(slots.stop_rank - slots.first_rank):
            sequence_id = slots.first_sequence + slot_index // slots.each
            assert (
                loads[sequence_id]
                == slots.first_offset + slot_index % slots.each * slots.length
            )
            loads[sequence_id] += slots.length
    assert sorted(loads.values()) == brute_force.best_fit_loads(lengths, 30)
    assert ranks == {
        length: list(range(1, n + 1)) for length, n in Counter(lengths).items()
    }


def test_plan_stays_small_for_a_trillion_chunks():
    counts = np.random.default_rng(0).integers(1, 5 * 10**8, 4_096).tolist()
    assert len(plan_slots(dict(enumerate(counts, 1)), 4_096)) < 20_000


def test_word_cache_does_not_change_token_ids(word_bpe, byte_bpe, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_BYTES", 3_000)
    tokenizer_json = Path(word_bpe).read_text(encoding="utf-8")
    cached_encoder = CachedWordEncoder(tokenizer_json)
    text_encoder = TextEncoder(tokenizer_json)
    for seed in range(8):
        texts = pa.array(
            [
                generate_text(seed, 150),
                "",
                "ΟΔΟΣ İ \u0301a\u2003b\x85 x<|endoftext|>Y 'S",
            ]
        )
        for actual, expected in zip(
            cached_encoder.encode(texts), text_encoder.encode(texts)
        ):
            assert actual.tolist() == expected.tolist()
    with pytest.raises(ValueError, match="white space"):
        CachedWordEncoder(Path(byte_bpe).read_text(encoding="utf-8"))


@pytest.mark.parametrize(
    "name, word_by_word", [("word_bpe", True), ("byte_bpe", False)]
)
def test_edge_case_documents_round_trip_through_packing(
    spark, request, name, word_by_word
):
    path = request.getfixturevalue(name)
    rows = edge_case_rows()
    packed = pack_sequences(
        tokenize_and_chunk(
            table(spark, rows, clashing=True), path, 128, 1, word_by_word
        ),
        128,
    )

    sequences = {
        sequence_id: np.frombuffer(ids, "<u4")
        for sequence_id, _, ids in assemble_sequences(packed).collect()
    }
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset :][: row.length].tolist(),
        )
        for row in packed.collect()
    ]
    tokenizer = Tokenizer.from_file(path)
    documents = [
        (doc_id, [*tokenizer.encode(text or "").ids, 1]) for doc_id, text in rows
    ]
    expected = [
        (doc_id, start // 128, start, ids[start : start + 128])
        for doc_id, ids in documents
        for start in range(0, len(ids), 128)
    ]
    assert sorted_tuples(actual) == sorted_tuples(expected)
    loads = brute_force.best_fit_loads([len(chunk[3]) for chunk in expected], 128)
    assert sorted(map(len, sequences.values())) == loads


def test_handles_skewed_lengths_invalid_lengths_and_extra_columns(
    spark, nothing_broadcast
):
    rows = [(n, 3) for n in range(300)] + [(-1, None), (-2, 0), (-3, 11)]
    chunks = table(spark, rows, "doc_id long, length long", clashing=True)
    packed = pack_sequences(chunks, 10).collect()
    assert packed[0].__fields__ == [*chunks.columns, "sequence_id", "offset"]
    assert all(
        row[name] == name
        for row in packed
        for name in CONFLICTING_COLUMNS
        if name != "length"
    )
    slot_counts = Counter((row.sequence_id, row.offset) for row in packed)
    assert slot_counts == {(None, None): 3} | {
        (n // 3, n % 3 * 3): 1 for n in range(300)
    }
    assert sorted_tuples(
        pack_sequences(chunks.repartition(3), 10).collect()
    ) == sorted_tuples(packed)


def test_empty_input_returns_no_rows(spark, word_bpe):
    assert (
        pack_sequences(
            tokenize_and_chunk(table(spark, []), word_bpe, 8, 1), 8
        ).collect()
        == []
    )
