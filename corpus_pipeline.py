"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Every stage except the last preserves the columns of ``docs``, including any extra ones. See each
stage's operator for how it handles null ids, sources and texts, duplicate rows and empty tables.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from gatewatch.folders import FolderPath
from gatewatch.llm import recipe
from gatewatch.llm.columns import pack_row_struct
from gatewatch.llm.mixing import apply_mix
from gatewatch.llm.near_dedup import drop_near_duplicates
from gatewatch.llm.substring_dedup import remove_duplicate_substrings
from gatewatch.operators.scratch import staged
from gatewatch.sources.tables import repartition_if_needed


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: FolderPath
) -> DataFrame:
    """Filter documents with a quality classifier trained on the ``labels`` table in ``sf_dir``."""
    input_df = docs.select("doc_id", "text", pack_row_struct(docs))
    scored_df = recipe.with_quality_score(
        input_df, recipe.read(spark, sf_dir, "labels")
    )
    return scored_df.filter(col("score") >= recipe.MIN_QUALITY_SCORE).select("row.*")


def keep_one_of_each(
    spark: SparkSession, docs: DataFrame, sf_dir: FolderPath
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each cluster."""
    recipe.limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: FolderPath
) -> DataFrame:
    """Remove duplicate substrings after their first occurrence and drop documents this empties."""
    recipe.limit_arrow_batch_size(spark)
    # Blank the text inside the row struct so that it is shuffled only once, as its own column.
    row = pack_row_struct(docs).withField("text", lit("")).alias("row")
    deduped_df = remove_duplicate_substrings(docs.select("doc_id", "text", row))
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = when(col("n_removed") > 0, F.length("text")).otherwise(
            col("row.n_chars")
        )
        row = row.withField("n_chars", length)
    return (
        deduped_df.filter("n_removed < n_words OR n_words = 0")
        .select(row.alias("row"))
        .select("row.*")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: FolderPath) -> DataFrame:
    """Downsample or upsample each source to its target. Upsampled copies keep their ``doc_id``."""
    return apply_mix(docs, recipe.build_mix_plan(docs))


def pack_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: FolderPath
) -> DataFrame:
    """Assign every document chunk, including those of copies, a position in a training sequence."""
    recipe.limit_arrow_batch_size(spark)
    return recipe.build_packing_manifest(docs)


PIPELINE_STAGES = [
    ("quality", keep_good_documents),
    ("near_dedup", keep_one_of_each),
    ("substring_dedup", cut_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: FolderPath) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packing manifest.

    Intermediate results are staged as Parquet in the cluster's shared directory and read back.
    The staging tables are deleted on exit, which is safe because packing has its own checkpoint.
    """
    docs = repartition_if_needed(recipe.read(spark, sf_dir, "documents"))
    *upstream_stages, (_, final_stage) = PIPELINE_STAGES
    with ExitStack() as stack:
        for _, stage in upstream_stages:
            docs = stack.enter_context(staged(stage(spark, docs, sf_dir)))
        return final_stage(spark, docs, sf_dir)
