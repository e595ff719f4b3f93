"""Test that anchor matching finds every duplicate window, regardless of offset or chunking."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from gatewatch.llm import substring_dedup
from gatewatch.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.brute_force import deduplicate_substrings, split_words
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    edge_case_rows,
    sorted_tuples,
    generate_text,
    table,
)


def assert_equals_brute_force(result, rows, window=20):
    actual = result.collect()
    assert sorted_tuples(
        (r.doc_id, r.n_words, split_words(r.text)) for r in actual
    ) == sorted_tuples(
        (doc_id, len(split_words(text)), expected_words)
        for (doc_id, text), expected_words in zip(
            rows, deduplicate_substrings(rows, window)
        )
    )
    for row in actual:
        assert row.n_removed == sum(stop - start for start, stop in row.spans)
        assert row.n_removed == row.n_words - len(split_words(row.text))
    return actual


def test_spans_and_whitespace_match_hand_computed_values(spark):
    rows = [
        (2, "x\ta b c d\ny  b c d "),
        (1, " a  b c d"),
        (3, "a b\nq c d"),
        (4, "z z z z z"),
    ]
    result = remove_duplicate_substrings(table(spark, rows), window=3).select(
        "doc_id", "text", "spans"
    )
    assert sorted(result.collect()) == [
        (1, " a  b c d", []),
        (2, "x\ty", [(1, 5), (6, 9)]),
        (3, "a b\nq c d", []),
        (4, "z", [(1, 5)]),
    ]


def test_removes_passages_of_at_least_twenty_words_at_any_alignment(spark):
    original = split_words(generate_text(0, 1_000))
    rows = [(0, " ".join(original))]
    for n in range(1, 41):
        passage = " ".join(original[23 * n :][: 19 + n // 21])
        rows.append((n, f"{generate_text(n, n % 13)} start{n} {passage} stop{n}"))
    actual = assert_equals_brute_force(
        remove_duplicate_substrings(table(spark, rows), chunk_bytes=500), rows
    )
    assert sorted(row.n_removed for row in actual) == [0] * 21 + [20] * 20


@pytest.mark.parametrize("window, chunk_bytes", [(1, 2**22), (7, 400), (10, 2**22)])
def test_handles_blocks_repeated_in_many_contexts(
    spark, many_tasks, window, chunk_bytes
):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(60))) for _ in range(150)]
    rows = list(zip(rng.sample(range(1_000), 150), texts))
    assert_equals_brute_force(
        remove_duplicate_substrings(table(spark, rows), window, chunk_bytes),
        rows,
        window,
    )


def test_edge_case_rows_preserve_extra_columns(spark):
    rows = [
        *edge_case_rows(),
        (None, generate_text(5, 60)),
        *[(7, generate_text(8, 30) + " " + generate_text(6, 40))] * 2,
    ]
    result = remove_duplicate_substrings(table(spark, rows, clashing=True))
    actual = assert_equals_brute_force(result, rows)
    passthrough_columns = set(CONFLICTING_COLUMNS) - {"n_words", "spans"}
    assert all(row[name] == name for row in actual for name in passthrough_columns)
    assert [row.text for row in actual if row.doc_id == 1] == [None]
    assert remove_duplicate_substrings(table(spark, [])).collect() == []


def test_heavily_duplicated_row_does_not_skew_partitions(spark, many_tasks):
    hot_row = (
        5,
        f"{generate_text(1, 30)} {generate_text(2, 30)} {generate_text(3, 30)}",
    )
    rows = [*[hot_row] * 600, (1, generate_text(1, 30)), (9, generate_text(3, 30))]
    rows += [
        (None, f"{generate_text(10 + n, 5)} {generate_text(2 + n % 3, 30)}")
        for n in range(60)
    ]
    result = remove_duplicate_substrings(table(spark, rows), chunk_bytes=10_000)
    actual = assert_equals_brute_force(
        result.withColumn("task", spark_partition_id()), rows
    )
    assert max(Counter(row.task for row in actual).values()) < len(rows) / 2


def test_chunk_emits_each_window_once_for_rows_sharing_a_doc_id():
    texts = [f"only{n} {generate_text(1, 25)}" for n in range(50)]
    chunk = pa.table({"chunk": [0] * 50, "doc_id": [7] * 50, "text": texts})
    hits = substring_dedup._find_anchor_hits(
        substring_dedup._compute_block_keys(chunk, 20, 1)
    )
    window_hashes = (
        substring_dedup._expand_hits_to_windows(chunk, hits, 20, 1)["high"]
        .combine_chunks()
        .flatten()
    )
    assert len(window_hashes) == len(window_hashes.unique()) > 0


def test_preserves_extra_columns_of_any_type(spark):
    extra_columns = [
        "TIMESTAMP '2024-01-01 12:00:00' at",
        "map('k', array(1.5)) tags",
        "x'00' raw",
    ]
    documents = table(spark, [(1, "a b")]).selectExpr(
        "text", "doc_id", *extra_columns, "NULL nothing"
    )
    assert (
        remove_duplicate_substrings(documents).select(documents.columns).collect()
        == documents.collect()
    )


def test_scans_input_once_and_reuses_exchange(spark, tmp_path, capsys):
    table(spark, [(n, generate_text(0, 50)) for n in range(9)]).write.parquet(
        str(tmp_path / "documents")
    )
    result = remove_duplicate_substrings(
        spark.read.parquet(str(tmp_path / "documents"))
    )
    result.collect()
    result.explain()
    final_plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1 and final_plan.count("ReusedExchange") == 2
