"""Test that bit-sliced vector search exactly matches brute-force search."""

import math

import numpy as np
import pytest

from gatewatch.llm.vector_search import build_index, quantize, search
from tests.llm import brute_force
from tests.llm.corpora import table

SCHEMA = "vec_id long, embedding array<double>"


def run_search(spark, rows, queries, k=5, block_rows=10_000, **options):
    index = build_index(
        quantize(table(spark, rows, SCHEMA, clashing=True)).coalesce(1), block_rows
    )
    result = search(index, quantize(table(spark, queries, SCHEMA)), k, **options)
    return sorted(map(tuple, result.collect()))


@pytest.mark.parametrize("spread", [0.004, 0.3, 40_000])
def test_search_across_multiple_blocks_matches_brute_force(spark, spread):
    rng = np.random.default_rng(1)
    rows = list(
        zip(rng.permutation(400).tolist(), rng.normal(0, spread, (400, 7)).tolist())
    )
    actual = run_search(spark, rows, rows[::20], block_rows=130, block_queries=8)
    assert actual == sorted(brute_force.top_scores(rows, rows[::20], 5))


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [None, [None, 1.0], [math.nan, 1.0], [math.inf, 1.0], [-math.inf]]
    valid_vectors = [[], [0.0, 0.0], [-1.0], [1.0, -2.0, 3.0], *[[0.5, 0.5]] * 8]
    rows = [
        *enumerate(invalid_vectors + valid_vectors),
        (None, [9.0, 9.0]),
        *[(99, [2.0, 0.0])] * 2,
    ]
    actual = run_search(spark, [*rows, (100, [1e30, 1.0])], rows)
    assert actual == sorted(brute_force.top_scores(rows, rows[:-1], 5))


def test_handles_fewer_than_k_candidates_and_empty_inputs(spark):
    rows = [(0, [1.0]), (1, [-0.5])]
    assert run_search(spark, rows, rows[:1]) == [(0, 1, 1, -256 * 128)]
    assert run_search(spark, rows[:1], rows[:1]) == []
    assert run_search(spark, [], rows) == run_search(spark, rows, []) == []
