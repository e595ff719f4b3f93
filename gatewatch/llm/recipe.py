"""Production settings for the operators, shared by the named queries and the pipeline."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from gatewatch.folders import FolderPath
from gatewatch.llm.mixing import (
    assign_cyclic_weights,
    compute_document_sizes,
    plan_mix,
    compute_source_targets,
)
from gatewatch.llm.packing import tokenize_and_chunk, pack_sequences
from gatewatch.llm.quality import score_quality, train_quality_model
from gatewatch.sources.tables import table_path

MAX_ARROW_BATCH_BYTES = 4_000_000

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1_024

MIN_QUALITY_SCORE = 0.3
LABEL_FOLDS = 5

PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 4_096
EOS_TOKEN_ID = 1

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_COPIES = 2

# Each rule is (host, path, verdict).
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    Spark's default 64 MiB batches are held off-heap in both the JVM and the Python worker.
    """
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, MAX_ARROW_BATCH_BYTES)


def read(spark: SparkSession, data_dir: FolderPath, table_name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``pages`` or ``embeddings``.

    Also configures the session with :func:`limit_arrow_batch_size`.
    """
    limit_arrow_batch_size(spark)
    return spark.read.parquet(table_path(data_dir, table_name))


def resolve_tokenizer_path(
    filename: str, tokenizer_dir: FolderPath | None = None
) -> Path:
    """Return a tokenizer file's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% held-out test split. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % LABEL_FOLDS).eqNullSafe(0)


def with_quality_score(
    documents: DataFrame, labels: DataFrame, output_col: str = "score"
) -> DataFrame:
    """Add a quality score from a model trained on the labels that are not held out."""
    model = train_quality_model(documents, labels.filter(~is_held_out()))
    return score_quality(documents, model, output_col)


def build_mix_plan(documents: DataFrame) -> DataFrame:
    """Compute the number of copies of each document in the standard mix."""
    sizes = compute_document_sizes(documents)
    weights = assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    return plan_mix(
        sizes, compute_source_targets(sizes, weights, MIX_SHARE, MAX_COPIES), MAX_COPIES
    )


def build_packing_manifest(
    documents: DataFrame, tokenizer_dir: FolderPath | None = None
) -> DataFrame:
    """Return each chunk's sequence and offset, with a checksum in place of its token ids."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    chunks = tokenize_and_chunk(
        documents, tokenizer_path, SEQUENCE_LENGTH, EOS_TOKEN_ID, word_by_word=True
    )
    return pack_sequences(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )
