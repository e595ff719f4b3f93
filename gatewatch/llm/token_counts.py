"""Compute exact token counts without materializing token ids.

A tokenizer splits text into pre-tokens, and no token crosses a pre-token boundary. A document's
token count is therefore the sum of frequency times subword count over its distinct pre-tokens, and
each distinct pre-token in the corpus only needs to be tokenized once.

The join between frequencies and subword counts is heavily skewed, like word frequencies in general.
The *head* (the pre-tokens with the highest document frequency) is therefore broadcast as a bounded
lookup table, and only the long *tail* is shuffled. This split affects performance, not results.
"""

from collections.abc import Callable, Iterable, Iterator
from os import PathLike

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    map_keys,
    octet_length,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gatewatch.llm.arrays import split_batches_by_bytes
from gatewatch.llm.columns import sanitize_text
from gatewatch.llm.tokenizing import PreTokenizer, broadcast_tokenizer
from gatewatch.operators.frames import stack, sum_columns
from gatewatch.operators.joins import join_salted
from gatewatch.operators.scratch import checkpoint, staged

MAX_CACHE_ENTRY_BYTES = 64

_DOCUMENT_KEY = ["doc_id", "text_hash"]
_FREQUENCIES_SCHEMA = (
    "doc_id long, text_hash long, n_bytes long, n_tokens long, tail map<string, int>"
)


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str | PathLike,
    head_size: int = 300_000,
    sample_size: int = 20_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each input row of ``doc_id`` and ``text``.

    Counts match the ``tokenizers`` library with ``add_special_tokens=False``; a special token that
    appears literally in the text counts as one token. The broadcast lookup table holds at most
    ``head_size`` pre-tokens, selected from a sample of about ``sample_size`` documents.

    Null and empty texts have a count of 0, and long texts are not truncated. Rows with null or
    duplicate ids, including identical rows, are counted separately. Other columns are dropped.
    Empty input returns no rows.
    """
    get_tokenizer = broadcast_tokenizer(
        documents.sparkSession, tokenizer_path, PreTokenizer
    )
    texts = documents.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), sanitize_text()
    )
    sample_fraction = min(1.0, sample_size / max(texts.count(), 1))
    head = _build_pre_token_cache(
        texts.sample(sample_fraction, seed=0), get_tokenizer, head_size
    )

    with staged(
        _count_pre_token_frequencies(texts, get_tokenizer, head)
    ) as frequencies:
        tail = frequencies.select(
            *_DOCUMENT_KEY, explode("tail").alias("pre_token", "frequency")
        )
        subword_counts = _with_token_counts(
            tail.select("pre_token").distinct(), get_tokenizer
        )
        tail_counts = join_salted(
            tail, subword_counts, ["pre_token"], spread_by=_DOCUMENT_KEY
        ).select(*_DOCUMENT_KEY, (col("frequency") * col("pieces")).alias("n_tokens"))
        head_counts = frequencies.drop("tail").withColumn("rows", lit(1))
        sum_exprs = sum_columns(["n_bytes", "n_tokens", "rows"])
        totals = checkpoint(
            stack([head_counts, tail_counts]).groupBy(*_DOCUMENT_KEY).agg(*sum_exprs)
        )
    # The aggregation merged identical rows, so explode them back to one row per input row.
    return totals.withColumn("copy", explode(sequence(lit(1), "rows"))).selectExpr(
        "doc_id", "n_bytes div rows AS n_bytes", "n_tokens div rows AS n_tokens"
    )


def _build_pre_token_cache(
    sample: DataFrame, get_tokenizer: Callable[[], PreTokenizer], max_size: int
) -> dict[str, int]:
    """Return subword counts for the sample's short pre-tokens with the highest document frequency."""
    top_pre_tokens = (
        _count_pre_token_frequencies(sample, get_tokenizer, head={})
        .select(explode(map_keys("tail")).alias("pre_token"))
        .where(octet_length("pre_token") <= MAX_CACHE_ENTRY_BYTES)
        .groupBy("pre_token")
        .count()
        .where("count > 1")
        .orderBy(desc("count"), "pre_token")
        .limit(max_size)
    )
    columns = (
        _with_token_counts(top_pre_tokens.select("pre_token"), get_tokenizer)
        .toArrow()
        .to_pydict()
    )
    return dict(zip(columns["pre_token"], columns["pieces"]))


def _count_pre_token_frequencies(
    texts: DataFrame, get_tokenizer: Callable[[], PreTokenizer], head: dict[str, int]
) -> DataFrame:
    """Return each row's count of special and ``head`` tokens, plus its tail pre-token frequencies."""
    head_broadcast = texts.sparkSession.sparkContext.broadcast(head)
    arrow_schema = to_arrow_schema(StructType.fromDDL(_FREQUENCIES_SCHEMA))

    def count_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pre_tokenizer = get_tokenizer()
        get_cached_count = head_broadcast.value.get
        for batch in split_batches_by_bytes(batches):
            totals, tails = [], []
            for text in batch["text"].to_pylist():
                frequencies, total = pre_tokenizer.frequencies(text)
                tail = {}
                for pre_token, frequency in frequencies.items():
                    if (subword_count := get_cached_count(pre_token)) is None:
                        tail[pre_token] = frequency
                    else:
                        total += subword_count * frequency
                totals.append(total)
                tails.append(tail)
            passthrough_columns = batch.select([*_DOCUMENT_KEY, "n_bytes"]).columns
            yield pa.record_batch(
                [*passthrough_columns, totals, tails], schema=arrow_schema
            )

    texts_with_size = texts.withColumn("n_bytes", octet_length("text").cast("long"))
    return texts_with_size.mapInArrow(count_frequencies, _FREQUENCIES_SCHEMA)


def _with_token_counts(
    pre_tokens: DataFrame, get_tokenizer: Callable[[], PreTokenizer]
) -> DataFrame:
    def count_subwords(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            subword_counts = list(
                map(get_tokenizer().pieces, batch["pre_token"].to_pylist())
            )
            yield batch.append_column("pieces", pa.array(subword_counts, pa.int64()))

    return pre_tokens.mapInArrow(count_subwords, "pre_token string, pieces long")
