"""Test that data mixing meets per-source targets using exponentially tilted sampling rates."""

import math
import random
import re
from collections import Counter

import pytest

from gatewatch.llm import recipe
from gatewatch.llm.mixing import (
    apply_mix,
    compute_document_sizes,
    plan_mix,
    compute_source_targets,
)
from tests.llm.brute_force import mix_targets, split_words
from tests.llm.corpora import edge_case_rows, sorted_tuples, table

SCHEMA = "doc_id long, text string, source string"


def make_skewed_corpus() -> list[tuple]:
    """Return rows with a hot source and others that sort differently by code point and UTF-16."""
    rng = random.Random(0)
    sources = ["hot"] * 8 + [
        "Z",
        "Z",
        "a",
        "a",
        "a",
        "\uffee",
        "🙂",
        "🙂",
        "",
        None,
        None,
    ]
    sizes = [1 + int(rng.lognormvariate(3, 1)) for _ in range(1_500)]
    return [(n, "w " * size, rng.choice(sources)) for n, size in enumerate(sizes)]


def count_words_by_source(rows) -> Counter:
    totals = Counter()
    for _, text, source in rows:
        totals[source] += len(split_words(text))
    return totals


@pytest.fixture(scope="module")
def plan(spark):
    return recipe.build_mix_plan(table(spark, make_skewed_corpus(), SCHEMA))


def test_targets_are_capped_and_excess_is_redistributed(plan):
    sizes = count_words_by_source(make_skewed_corpus())
    targets = {row.source: row.target for row in plan.collect()}
    assert targets == pytest.approx(mix_targets(sizes))
    assert (
        0
        < sum(targets[source] == 2 * size for source, size in sizes.items())
        < len(sizes)
    )


def test_rates_use_one_tilt_per_source_and_copies_meet_target(plan):
    rows = plan.collect()
    for source in {row.source for row in rows}:
        source_rows = [row for row in rows if row.source == source]
        tilts = [math.log(row.rate) / row.size for row in source_rows if row.rate < 2]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            source_rows[0].target, rel=2e-6
        )
        assert sum(row.copies * row.size for row in source_rows) == pytest.approx(
            source_rows[0].target, abs=3
        )
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2 for row in rows
    )


def test_mix_is_independent_of_partitioning_and_uses_no_python_udfs(
    spark, plan, capsys
):
    documents_df = table(spark, make_skewed_corpus()[::-1], SCHEMA).repartition(3)
    mixed_df = apply_mix(documents_df, recipe.build_mix_plan(documents_df))
    expected_copies = {row.doc_id: row.copies for row in plan.collect() if row.copies}
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_copies
    mixed_df.explain()
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_supports_custom_weights_higher_cap_and_duplicate_rows(
    spark, nothing_broadcast
):
    rows = [(None, "a b", "same")] * 40 + [(n, "c " * n, "other") for n in range(1, 9)]
    documents_df = table(spark, [*rows, (9, "d d d d", "unweighted")], SCHEMA)
    sizes_df = compute_document_sizes(documents_df)
    weights_df = table(
        spark, [("same", 1.0), ("other", 3.0)], "source string, weight double"
    )
    plan_df = plan_mix(
        sizes_df, compute_source_targets(sizes_df, weights_df, 1.0, 4), 4
    )
    assert count_words_by_source(apply_mix(documents_df, plan_df).collect()) == {
        "same": 30,
        "other": 90,
    }


def test_handles_edge_case_rows(spark):
    rows = [
        (*row, "blank" if n < 3 else None) for n, row in enumerate(edge_case_rows())
    ]
    documents_df = table(spark, rows, SCHEMA, clashing=True)
    plan_df = recipe.build_mix_plan(documents_df)
    plan_rows = plan_df.collect()
    expected_sizes = [(doc_id, len(split_words(text))) for doc_id, text, _ in rows]
    assert sorted_tuples((row.doc_id, row.size) for row in plan_rows) == sorted_tuples(
        expected_sizes
    )
    assert all(row.copies in ((1, 2) if row.size else (0,)) for row in plan_rows)
    mixed_df = apply_mix(documents_df, plan_df)
    assert mixed_df.dtypes == documents_df.dtypes and mixed_df.count() == sum(
        r.copies for r in plan_rows
    )


def test_empty_input_returns_empty_plan(spark):
    assert recipe.build_mix_plan(table(spark, [], SCHEMA)).collect() == []
