"""Test MinHash similarity estimates, and compare clusters with an all-pairs reference."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gatewatch.llm.components import connected_components
from gatewatch.llm.near_dedup import (
    MinHashConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from gatewatch.llm.probminhash import (
    compute_signatures,
    probability_jaccard,
    similarity_upper_bounds,
    weighted_shingles,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    edge_case_rows,
    replace_random_words,
    sorted_tuples,
    generate_text,
    table,
)

TEXTS = st.lists(st.sampled_from("abc"), max_size=40).map(" ".join)


def make_near_duplicates() -> list[tuple]:
    """Build exact and edited copies, a chain of edits, and texts sharing only a long passage."""
    original = generate_text(1, 200)
    passage = generate_text(2, 120)
    texts = [original] * 12 + [
        replace_random_words(original, n, 1 + n % 7) for n in range(40)
    ]
    texts.append(generate_text(3, 200))
    for step in range(8):
        texts.append(replace_random_words(texts[-1], 100 + step, 3))
    texts += [f"{passage} {generate_text(200 + n, 10 + 3 * n)}" for n in range(25)]
    texts += [generate_text(300 + n, 80) for n in range(10)]
    return list(zip(random.Random(0).sample(range(500), len(texts)), texts))


@settings(deadline=None)
@given(TEXTS, TEXTS)
def test_probability_jaccard_matches_brute_force(left, right):
    weights = [brute_force.shingle_weights(text, 2) for text in (left, right)]
    expected = brute_force.probability_jaccard(*weights)
    shingles = weighted_shingles(pa.array([left, right]), 2)
    assert probability_jaccard(shingles, 0, 1) == pytest.approx(expected)
    assert similarity_upper_bounds(shingles, [0], [1]).item() >= expected - 1e-12


def test_signature_match_rate_estimates_probability_jaccard():
    base_text = generate_text(1, 300)
    texts = [
        "a " * 3_000 + "b c",
        "a b " + "c " * 3_000,
        base_text,
        replace_random_words(base_text, 1, 90),
    ]
    shingles = weighted_shingles(pa.array(texts), 1)
    signatures = compute_signatures(shingles, 4_096)
    for left, right in ((0, 1), (2, 3)):
        match_rate = np.mean(signatures[left] == signatures[right])
        assert match_rate == pytest.approx(
            probability_jaccard(shingles, left, right), abs=0.03
        )
    assert probability_jaccard(shingles, 0, 1) < 0.3
    single_text_signatures = compute_signatures(
        weighted_shingles(pa.array(texts[2:3]), 1), 4_096
    )
    assert np.array_equal(single_text_signatures[0], signatures[2])


def test_connected_components_handles_chain_star_and_self_loop(spark):
    nodes = random.Random(0).sample(range(1_000), 24)
    edges = [
        *zip(nodes, nodes[1:]),
        *((2_500, n) for n in range(2_000, 2_050)),
        (5_000, 5_000),
    ]
    actual = connected_components(table(spark, edges, "one long, other long")).collect()
    expected = brute_force.least_connected(edges).items()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected if node != root
    )


def test_clusters_match_brute_force(spark):
    rows = make_near_duplicates()
    actual = cluster_near_duplicates(table(spark, rows)).collect()
    expected = brute_force.classes(rows)
    assert {row.doc_id: row.class_id for row in actual} == expected
    assert all(
        row.class_size == list(expected.values()).count(row.class_id) for row in actual
    )


def test_finds_all_duplicates_when_buckets_exceed_tile_size(
    spark, nothing_broadcast, capsys
):
    rows = make_near_duplicates()
    deduplicated_df = drop_near_duplicates(
        table(spark, rows), MinHashConfig(tile_texts=6)
    )
    ids = sorted(row.doc_id for row in deduplicated_df.collect())
    assert ids == sorted(set(brute_force.classes(rows).values()))
    deduplicated_df.explain()
    assert "ReusedExchange [digest" in capsys.readouterr().out


def test_clusters_and_deduplicates_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        (8, "one"),
        (9, "two"),
        (10, replace_random_words(generate_text(9, 30_000), 0, 20)),
    ]
    documents = table(spark, rows, clashing=True)
    expected_clusters = [
        (1, 1, 4),
        (2, 1, 4),
        (3, 1, 4),
        (None, 1, 4),
        (4, 4, 2),
        (8, 4, 2),
        (9, 9, 1),
    ]
    expected_clusters += [
        *[(5, 5, 3)] * 3,
        *[(6, 6, 1)] * 2,
        (None, None, 1),
        (-(2**63), -(2**63), 1),
    ]
    expected_clusters += [(10, 10, 2), (2**63 - 2, 10, 2)]
    assert sorted_tuples(cluster_near_duplicates(documents).collect()) == sorted_tuples(
        expected_clusters
    )

    deduplicated_df = drop_near_duplicates(documents)
    expected_rows = {
        row
        for row in rows
        if row[0] not in (2, 3, 8, 2**63 - 2) and row != (None, None)
    }
    assert deduplicated_df.dtypes == documents.dtypes
    assert sorted_tuples(
        deduplicated_df.select("doc_id", "text").collect()
    ) == sorted_tuples(expected_rows)


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(table(spark, [])).collect() == []
