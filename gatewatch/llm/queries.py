"""Named queries that run the operators on a directory of corpus tables with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2

from gatewatch.folders import FolderPath
from gatewatch.llm import recipe
from gatewatch.llm.columns import normalize_whitespace
from gatewatch.llm.html_text import extract_text
from gatewatch.llm.near_dedup import cluster_near_duplicates
from gatewatch.llm.recipe import read
from gatewatch.llm.substring_dedup import remove_duplicate_substrings
from gatewatch.llm.token_counts import count_tokens
from gatewatch.llm.url_filter import apply_url_rules
from gatewatch.llm.vector_search import build_index, quantize, search
from gatewatch.operators.frames import create_local_table
from gatewatch.sources.tables import repartition_if_needed


def token_counts(
    spark: SparkSession, data_dir: FolderPath, tokenizer_dir: FolderPath | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    tokenizer_path = recipe.resolve_tokenizer_path(
        recipe.COUNTING_TOKENIZER, tokenizer_dir
    )
    counts = count_tokens(
        repartition_if_needed(read(spark, data_dir, "documents")), tokenizer_path
    )
    return counts.withColumn("over_limit", col("n_tokens") > recipe.TOKEN_LIMIT)


def nearest_vectors(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Return the five nearest neighbors by inner product for every fiftieth embedding."""
    vectors = quantize(read(spark, data_dir, "embeddings"))
    return search(build_index(vectors), vectors.filter("vec_id % 50 = 0"), k=5)


def quality_scores(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out."""
    documents = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels")
    scored = recipe.with_quality_score(repartition_if_needed(documents), labels)
    predicted = (col("score") >= recipe.MIN_QUALITY_SCORE).cast("int")
    return scored.select(
        "doc_id",
        recipe.is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: FolderPath, tokenizer_dir: FolderPath | None = None
) -> DataFrame:
    """Return the training sequence and offset of every document chunk."""
    return recipe.build_packing_manifest(
        repartition_if_needed(read(spark, data_dir, "documents")), tokenizer_dir
    )


def url_verdicts(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, and the matching rule."""
    rules = create_local_table(
        spark, recipe.URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(read(spark, data_dir, "pages"), rules)


def page_texts(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Extract the main text of every page."""
    return extract_text(repartition_if_needed(read(spark, data_dir, "pages")))


def repeated_passages(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Return each document's count of words that repeat earlier text, and a digest of the rest."""
    kept_digest = sha2(normalize_whitespace(col("text")), 256).alias("kept_sha256")
    deduplicated = remove_duplicate_substrings(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select("doc_id", "n_words", "n_removed", kept_digest)


def near_duplicates(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Return each document's cluster of exact and near duplicates."""
    return cluster_near_duplicates(
        repartition_if_needed(read(spark, data_dir, "documents"))
    )


def source_mix(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Return the number of words the standard mix samples from each document."""
    return recipe.build_mix_plan(
        repartition_if_needed(read(spark, data_dir, "documents"))
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "rate",
    )
