"""Test that sketches estimate containment, are mergeable and depend only on the text."""

import base64

import numpy as np
import pytest
from pyspark.sql.functions import col

from gatewatch.llm import fingerprints
from gatewatch.llm.fingerprints import containment, fingerprint, merge, resemblance
from tests.llm.corpora import edge_case_rows, replace_random_words, generate_text, table


def shingles(text: str) -> set[bytes]:
    data = text.encode()
    return {data[i : i + 16] for i in range(max(len(data) - 15, 1))}


def compare_fingerprints(spark, pairs, fraction=fingerprints.DEFAULT_SKETCH_FRACTION):
    a, b = (fingerprint(col(name), fraction)["sketch"] for name in "ab")
    columns = [containment(a, b), resemblance(a, b), a, b, merge(a, b, fraction)]
    df = table(spark, pairs, "a string, b string").select(*columns)
    return df.toDF("containment", "resemblance", "a", "b", "merged").collect()


def test_unsampled_sketches_give_exact_containment_and_resemblance(spark):
    pairs = [
        (generate_text(n, 200), replace_random_words(generate_text(n, 200), n, 5 * n))
        for n in range(6)
    ] + [("ab", "abc")]
    for row, texts in zip(compare_fingerprints(spark, pairs, fraction=1), pairs):
        a, b = map(shingles, texts)
        assert (row.containment, row.resemblance) == (
            len(a & b) / len(a),
            len(a & b) / len(a | b),
        )


def test_containment_detects_paragraph_in_long_document(spark):
    paragraph = generate_text(1, 1_500)
    unrelated = generate_text(2, 1_500)
    book = f"{generate_text(3, 60_000)} {paragraph} {generate_text(4, 60_000)}"
    pairs = [(paragraph, book), (f"{paragraph} {unrelated}", book), (unrelated, book)]
    full_match, half_match, no_match = compare_fingerprints(spark, pairs)
    assert (
        full_match.containment == 1
        and full_match.resemblance < 0.02
        and no_match.containment < 0.02
    )
    assert half_match.containment == pytest.approx(0.5, abs=0.06)
    assert len(full_match.b) == pytest.approx(len(shingles(book)) / 32, rel=0.03)


def test_merged_sketches_equal_sketch_of_combined_text(spark):
    texts = [
        generate_text(n, num_words) for n, num_words in enumerate([5] * 20 + [500])
    ]
    halves = [
        (text[: len(text) // 2 + 8], text[len(text) // 2 - 8 :]) for text in texts
    ]
    full_text_rows = compare_fingerprints(spark, [(text, text) for text in texts])
    assert [row.merged for row in compare_fingerprints(spark, halves)] == [
        row.a for row in full_text_rows
    ]


def test_edge_case_fingerprints_are_deterministic_and_unique_per_text(spark):
    df = table(spark, edge_case_rows(), clashing=True)
    fingerprints_by_text = {}
    for partitioned_df in (df.coalesce(1), df.repartition(5)):
        for text, fp in partitioned_df.select(
            "text", fingerprint(col("text"))
        ).collect():
            assert fingerprints_by_text.setdefault(text or "", fp) == fp
            assert np.frombuffer(base64.b64decode(fp.code), ">i8").tolist() == fp.sketch
            assert fp.sketch == sorted(set(fp.sketch)) != []
    assert len({fp.code for fp in fingerprints_by_text.values()}) == len(
        fingerprints_by_text
    )
    assert table(spark, []).select(fingerprint(col("text"))).collect() == []


def test_corpus_containment_spans_multiple_documents(spark):
    first, second, unseen = (generate_text(n, 2_000) for n in range(3))
    documents_df = table(spark, [(1, f"{first} {second}"), (None, unseen)])
    corpus_df = table(spark, [(7, first), (8, second), (9, None)])
    actual = dict(fingerprints.containment_in_corpus(documents_df, corpus_df).collect())
    assert actual == pytest.approx({1: 1, None: 0}, abs=0.01)
    assert (
        dict(
            fingerprints.containment_in_corpus(documents_df, table(spark, [])).collect()
        )[1]
        == 0
    )
