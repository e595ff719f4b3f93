"""Document quality classifier: an additive model over text-only features."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, pmod, xxhash64

from gatewatch.llm.additive_model import AdditiveModel, fit_additive_model
from gatewatch.llm.arrays import split_batches_by_bytes, flatten_list_array
from gatewatch.llm.columns import sanitize_text
from gatewatch.llm.text_features import TEXT_FEATURE_NAMES, extract_text_features


def train_quality_model(
    documents: DataFrame, labels: DataFrame, max_training_rows: int = 30_000
) -> AdditiveModel:
    """Train a model to predict the ``quality`` label (0 or 1) from ``text``, joined on ``doc_id``.

    The model is fitted on at most ``max_training_rows`` documents, sampled by a hash of their id;
    only their features are collected to the driver. Labels with a null id or value are ignored, and
    multiple labels for one id are averaged. With no labels, every text scores 0.5.
    """
    labels = labels.select("doc_id", "quality").dropna()
    id_hash = pmod(xxhash64(col("doc_id").cast("long")), lit(2**53))
    # Pre-filter both tables to about twice the sample size to keep other ids out of the shuffles.
    fraction = 2 * max_training_rows / max(min(labels.count(), documents.count()), 1)
    sampled_labels = (
        labels.filter(id_hash < fraction * 2**53)
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .join(
            documents.select("doc_id").filter(id_hash < fraction * 2**53).distinct(),
            "doc_id",
        )
        .orderBy(id_hash)
        .limit(max_training_rows)
    )
    examples = (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(id_hash.alias("draw"), "label", sanitize_text())
        .mapInArrow(
            _with_text_features, "draw long, label double, measures array<double>"
        )
        .distinct()
        .orderBy("draw", "measures")
        .limit(max_training_rows)
        .toArrow()
    )
    features = flatten_list_array(examples["measures"])[0].reshape(
        -1, len(TEXT_FEATURE_NAMES)
    )
    return fit_additive_model(features, examples["label"].to_numpy())


def score_quality(
    documents: DataFrame, model: AdditiveModel, output_col: str = "score"
) -> DataFrame:
    """Add ``output_col``, the probability that the full ``text`` is high quality, with no shuffle.

    Every row is scored, including duplicates, and identical texts get the same score. Null is
    scored as empty text. An existing ``output_col`` is overwritten and other columns are preserved.
    Empty input gives empty output.
    """

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        batches = split_batches_by_bytes([pa.record_batch({"text": texts})])
        scores = [
            model.probability(extract_text_features(batch["text"])) for batch in batches
        ]
        return pa.array(np.concatenate([np.empty(0), *scores]))

    # Marked nondeterministic so Spark does not re-evaluate the UDF for a filter on the score.
    return documents.withColumn(
        output_col, score_texts.asNondeterministic()(sanitize_text())
    )


def _with_text_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        features = pa.array(list(extract_text_features(batch["text"])))
        yield batch.drop_columns("text").append_column("measures", features)
