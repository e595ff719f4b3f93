"""Test the additive model and quality classifier, using corrupted texts as negative examples."""

import numpy as np
import pyarrow as pa
import pytest

from gatewatch.llm.additive_model import fit_additive_model
from gatewatch.llm.quality import score_quality, train_quality_model
from gatewatch.llm.text_features import TEXT_FEATURE_NAMES, extract_text_features
from tests.llm.corpora import CONFLICTING_COLUMNS, edge_case_rows, generate_text, table

LABELS_SCHEMA = "doc_id long, quality int"
TEXT_CORRUPTIONS = [
    lambda words: " | ".join(words),
    lambda words: "!! ".join(words).upper(),
    lambda words: " ".join(sorted(words[:4] * 20)),
]


def labelled(count: int) -> tuple[list, list]:
    texts = [generate_text(n, 30 + n % 200) for n in range(count)]
    rows = [
        (n, text if n % 4 else TEXT_CORRUPTIONS[n % 3](text.split()))
        for n, text in enumerate(texts)
    ]
    return rows, [(n, int(n % 4 > 0)) for n in range(count)]


def test_text_features_match_hand_computed_values():
    empty_features, features = extract_text_features(
        pa.array(["", "Go go go\ngo, é 7!"])
    )
    assert not empty_features.any()
    assert dict(zip(TEXT_FEATURE_NAMES, features)) == pytest.approx(
        dict.fromkeys(TEXT_FEATURE_NAMES, 0)
        | dict.fromkeys(["upper_case", "digits", "line_breaks", "pauses"], 1 / 17)
        | dict.fromkeys(["exclamations", "beyond_ascii"], 1 / 17)
        | dict.fromkeys(["repeated_words", "commonest_word", "stuttered_words"], 1 / 6)
        | {
            "lower_case": 7 / 17,
            "log_words": np.log(7),
            "mean_word_length": 2,
            "short_words": 1,
        }
    )


def test_model_fits_nonlinear_effect_and_needs_pairwise_terms_for_interaction():
    rng = np.random.default_rng(0)
    train, test = rng.uniform(-1, 1, (2, 4_000, 3))

    def true_probability(features):
        return 1 / (1 + np.exp(-3 * np.sin(3 * features[:, 0])))

    sine_model = fit_additive_model(
        train, (rng.random(4_000) < true_probability(train)).astype(float)
    )
    assert np.abs(sine_model.probability(test) - true_probability(test)).mean() < 0.06

    def accuracy(pairs: int) -> float:
        model = fit_additive_model(
            train, (train[:, 0] * train[:, 2] > 0) * 1.0, pairs=pairs
        )
        return np.mean((model.probability(test) > 0.5) == (test[:, 0] * test[:, 2] > 0))

    assert accuracy(pairs=0) < 0.6 and accuracy(pairs=1) > 0.95


def test_classifies_held_out_documents_accurately(spark):
    rows, labels = labelled(600)
    documents = table(spark, rows)
    model = train_quality_model(
        documents, table(spark, labels[:400], LABELS_SCHEMA), 200
    )
    scores = dict(score_quality(documents, model).select("doc_id", "score").collect())
    assert np.mean([(scores[n] >= 0.3) == label for n, label in labels[400:]]) >= 0.99


def test_handles_edge_case_rows_and_labels(spark):
    documents = table(spark, edge_case_rows(), clashing=True)
    labels = [
        (1, 0),
        (2, 0),
        (4, None),
        (None, 1),
        (5, 1),
        (5, 1),
        (6, 0),
        (6, 1),
        (404, 1),
    ]
    scored_df = score_quality(
        documents, train_quality_model(documents, table(spark, labels, LABELS_SCHEMA))
    )
    assert scored_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    rows = scored_df.collect()
    assert len(rows) == len(edge_case_rows()) and all(0 < row.score < 1 for row in rows)
    assert len({(row.text or "", row.score) for row in rows}) == len(
        {r.text or "" for r in rows}
    )


def test_handles_empty_labels_and_documents(spark):
    documents = table(spark, [(1, "text")])
    empty_df = table(spark, [])
    model = train_quality_model(empty_df, table(spark, [], LABELS_SCHEMA))
    assert score_quality(documents, model).first().score == 0.5
    assert score_quality(empty_df, model).collect() == []
