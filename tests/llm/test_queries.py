"""Test the named queries and the corpus pipeline with production settings."""

import html
import math
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from gatewatch.llm import definitions, queries, recipe
from tests.comparing import SPARK_TYPES, assert_same_rows
from tests.llm.brute_force import deduplicate_substrings, mix_targets, split_words
from tests.llm.corpora import (
    edge_case_rows,
    replace_random_words,
    sorted_tuples,
    generate_text,
    table,
)
from tests.tables import read

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int"


@pytest.mark.parametrize(
    "query, name, sql",
    [
        (queries.nearest_vectors, "embeddings", definitions.NEAREST_VECTORS_SQL),
        (queries.url_verdicts, "pages", definitions.URL_VERDICTS_SQL),
        (queries.repeated_passages, "documents", definitions.REPEATED_PASSAGES_SQL),
    ],
    ids=["nearest_vectors", "url_verdicts", "repeated_passages"],
)
def test_query_matches_reference_sql(spark, small_dir, query, name, sql):
    result = query(spark, small_dir)
    with duckdb.connect() as connection:
        expected = connection.register(name, read(small_dir, name)).sql(sql)
        types = [SPARK_TYPES[str(duckdb_type)] for duckdb_type in expected.types]
        assert result.dtypes == list(zip(expected.columns, types))
        assert_same_rows(result.collect(), expected.fetchall())


def test_token_counts_match_reference_tokenizer(spark, small_dir, byte_bpe):
    documents = read(small_dir, "documents").to_pydict()
    tokenizer = Tokenizer.from_file(byte_bpe)
    counts = zip(
        documents["doc_id"],
        documents["text"],
        map(len, tokenizer.encode_batch(documents["text"])),
    )
    expected = [
        (doc_id, len(text.encode()), n, n > 1_024) for doc_id, text, n in counts
    ]
    assert_same_rows(queries.token_counts(spark, small_dir).collect(), expected)


def test_quality_predictions_are_accurate_on_held_out_labels(spark, small_dir):
    scores = queries.quality_scores(spark, small_dir)
    rows = scores.join(recipe.read(spark, small_dir, "labels"), "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert (
        np.mean([row.predicted == row.quality for row in rows if row.held_out]) >= 0.97
    )


def test_held_out_labels_do_not_leak_into_training(spark):
    documents = table(spark, [(n, generate_text(n, 20 + n)) for n in range(60)])

    def compute_scores(held_out_label: int) -> list:
        labels = [
            (n, n // 30 if zlib.crc32(b"%d" % n) % 5 else held_out_label)
            for n in range(60)
        ]
        return sorted(
            recipe.with_quality_score(
                documents, table(spark, labels, LABELS_SCHEMA)
            ).collect()
        )

    assert compute_scores(0) == compute_scores(1)


def test_page_texts_extracts_article_content(spark, small_dir):
    texts = dict(
        queries.page_texts(spark, small_dir).select("page_id", "text").collect()
    )
    for page in read(small_dir, "pages").to_pylist():
        article = re.search("<article>.*</article>", page["html"], re.DOTALL)[0]
        expected = html.unescape(re.sub("<.*?>", " ", article))
        assert texts[page["page_id"]].split() == expected.split()


def test_pipeline_stage_outputs_on_edge_case_corpus(spark, tmp_path, word_bpe):
    passage = generate_text(1, 60)
    clean = [(100 + n, generate_text(100 + n, 20 + 5 * n)) for n in range(60)]
    # Synthetic low-quality documents that resemble navigation menus.
    low_quality = [
        (200 + n, " | ".join(generate_text(200 + n, 80).split())) for n in range(20)
    ]
    duplicates = [(300, clean[50][1]), (301, replace_random_words(clean[51][1], 0, 2))]
    overlapping = [
        (400 + n, f"{generate_text(400 + n, 100)} {passage}") for n in range(3)
    ]
    rows = [*edge_case_rows(), *clean, *low_quality, *duplicates, *overlapping]
    rows = [
        (i, text, None, i and "ab"[i % 2], text and len(text) or None)
        for i, text in rows
    ]
    labels = [(doc_id, int(doc_id < 200)) for doc_id, _ in clean + low_quality]
    table(spark, labels, LABELS_SCHEMA).write.parquet(str(tmp_path / "labels.parquet"))

    docs = table(spark, rows, DOCUMENTS_SCHEMA, clashing=True)
    outputs = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        stage(spark, docs, tmp_path).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        outputs[name] = docs.collect()
        assert name == "packing" or docs.dtypes == input_dtypes

    def get_doc_ids(name: str) -> set:
        return {row.doc_id for row in outputs[name] if 100 <= (row.doc_id or 0) < 500}

    assert get_doc_ids("quality") == dict(clean + duplicates + overlapping).keys()
    assert (
        get_doc_ids("near_dedup")
        == get_doc_ids("substring_dedup")
        == dict(clean + overlapping).keys()
    )

    expected_words = deduplicate_substrings([row[:2] for row in outputs["near_dedup"]])
    assert sorted(
        split_words(row.text) for row in outputs["substring_dedup"]
    ) == sorted(expected_words)
    assert all(
        row.n_chars == len(row.text) for row in outputs["substring_dedup"] if row.text
    )

    source_word_counts, sampled_word_counts = (
        Counter(row.source for row in outputs[name] for _ in split_words(row.text))
        for name in ("substring_dedup", "mixing")
    )
    assert sampled_word_counts["b"] == pytest.approx(
        mix_targets(source_word_counts)["b"], abs=20
    )

    tokenizer = Tokenizer.from_file(word_bpe)
    documents = [
        (row.doc_id, [*tokenizer.encode(row.text).ids, 1]) for row in outputs["mixing"]
    ]
    assert sorted_tuples(
        (row.doc_id, row.start, row.ids_crc32) for row in outputs["packing"]
    ) == sorted_tuples(
        (doc_id, start, zlib.crc32(np.array(tokens[start : start + 4_096], "<u4")))
        for doc_id, tokens in documents
        for start in range(0, len(tokens), 4_096)
    )
    min_sequences = math.ceil(sum(chunk.length for chunk in outputs["packing"]) / 4_096)
    assert len({chunk.sequence_id for chunk in outputs["packing"]}) <= min_sequences + 1


def test_pipeline_handles_empty_tables(spark, tmp_path, word_bpe):
    table(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    table(spark, [], LABELS_SCHEMA).write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, tmp_path).collect() == []
