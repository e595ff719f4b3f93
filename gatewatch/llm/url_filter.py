"""Filter URLs against allowlists and blocklists of any size.

A rule is a canonical URL: a lowercase host plus a path. Each page's canonical URL, along with every
host suffix and path prefix that could match a rule, is checked against a blocked Bloom filter of
the rules (Putze, Sanders and Singler 2007). Pages with no hits are never shuffled. The rest go
through an exact hash join with the rules to eliminate false positives.
"""

import math
import string

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    flatten,
    left,
    lit,
    posexplode,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from gatewatch.llm.arrays import flatten_list_array, to_list_array
from gatewatch.operators.joins import join_group_summary
from gatewatch.operators.scratch import checkpoint

# Capping the size sends more false positives to the join but never causes false negatives.
MAX_BLOOM_FILTER_BYTES = 64 * 2**20

# A block is eight 32-bit words and fits in one cache line. The low 40 bits of a hash select one bit
# in each word (5 hash bits per word), and the remaining bits select the block.
_WORDS, _BLOCK_BITS, _BLOCK_SHIFT = 8, 256, 40

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_PAGE_KEY = ["page_id", "host", "path"]


def canonical_host_and_path(url: Column) -> list[Column]:
    """Extract ASCII-lowercased ``host`` and ``path``; both empty if the URL is null or lacks ``://``."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, n)
        for n in (1, 2)
    )
    return [_ascii_lower(host).alias("host"), path.alias("path")]


def rules_from_urls(urls: DataFrame, verdict: str = "block") -> DataFrame:
    """Convert the ``url`` column into rules, ignoring the scheme, query and fragment."""
    return urls.select(
        *canonical_host_and_path(col("url")), lit(verdict).alias("verdict")
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    otherwise: str = "allow",
    bits_per_rule: float = 16,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each page's ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest rule takes precedence, with
    ties broken by the longer host, and ``block`` overrides ``allow`` for the same rule. If no rule
    matches, ``rule`` is null and the verdict is ``otherwise``. This also applies to null, empty and
    malformed URLs, and when ``rules`` is empty.

    A null rule path is treated as empty, and rules missing a host or verdict are ignored. Rows with
    null or duplicate ids, including identical rows, are all preserved. Other columns are dropped.
    """
    canonical_rules = checkpoint(_canonicalize_rules(rules))
    num_rules, depths, path_lengths = canonical_rules.agg(
        count("*"), collect_set("depth"), collect_set("path_length")
    ).first()
    num_blocks = min(
        math.ceil(num_rules * bits_per_rule / _BLOCK_BITS),
        MAX_BLOOM_FILTER_BYTES * 8 // _BLOCK_BITS,
    )
    bloom = _build_bloom_filter(canonical_rules, max(num_blocks, 1))

    hashes = transform("candidates", lambda candidate: xxhash64(candidate))
    probed_pages = (
        pages.select("page_id", *canonical_host_and_path(col("url")))
        .withColumn("candidates", _candidate_rule_keys(depths, path_lengths))
        .withColumn(
            "passed",
            _probe_bloom_filter(
                pages.sparkSession.sparkContext.broadcast(bloom), hashes
            ),
        )
        .select(
            *_PAGE_KEY,
            F.filter("candidates", lambda _, i: col("passed")[i]).alias("hits"),
        )
    )
    joined_pages = _select_best_matching_rules(
        probed_pages.filter(size("hits") > 0), canonical_rules
    )
    pages_without_hits = probed_pages.filter(size("hits") == 0).drop("hits")
    return joined_pages.unionByName(
        pages_without_hits, allowMissingColumns=True
    ).fillna({"verdict": otherwise})


def _canonicalize_rules(rules: DataFrame) -> DataFrame:
    return (
        rules.select(_ascii_lower(col("host")).alias("host"), "path", "verdict")
        .fillna({"path": ""})
        .filter(
            "host != '' AND verdict IS NOT NULL AND (path = '' OR startswith(path, '/'))"
        )
        .groupBy(concat("host", "path").alias("rule"))
        .agg(
            F.max("verdict").alias("verdict"),
            F.max(size(split("host", r"\."))).alias("depth"),
            F.max(F.length("path")).alias("path_length"),
        )
    )


def _candidate_rule_keys(depths: list[int], path_lengths: list[int]) -> Column:
    """Build a join key for each combination of host depth and path length found in the rules."""

    def filter_at_most(values: list[int], upper_bound: Column) -> Column:
        return F.filter(
            lit(sorted(values)).cast("array<int>"), lambda value: value <= upper_bound
        )

    host, path = col("host"), col("path")
    host_suffixes = transform(
        filter_at_most(depths, size(split(host, r"\."))),
        lambda depth: call_function("substring_index", host, lit("."), -depth),
    )
    path_prefixes = transform(
        filter_at_most(path_lengths, F.length(path)), lambda length: left(path, length)
    )
    return flatten(
        transform(
            host_suffixes, lambda h: transform(path_prefixes, lambda p: concat(h, p))
        )
    )


def _build_bloom_filter(rules: DataFrame, num_blocks: int) -> np.ndarray:
    """Build the Bloom filter with an aggregation, so the driver only collects the final blocks."""
    word_exprs = [
        f"bit_or(shiftleft(1, int(hash >> {5 * word} & 31)))" for word in range(_WORDS)
    ]
    populated_blocks = (
        rules.select(xxhash64("rule").alias("hash"))
        .groupBy(expr(f"(hash >>> {_BLOCK_SHIFT}) % {num_blocks} AS block"))
        .agg(array(*map(expr, word_exprs)).alias("words"))
        .toArrow()
    )
    bloom = np.zeros((num_blocks, _WORDS), np.int32)
    bloom[populated_blocks["block"].to_numpy()] = flatten_list_array(
        populated_blocks["words"]
    )[0].reshape(-1, _WORDS)
    return bloom


def _probe_bloom_filter(bloom: Broadcast[np.ndarray], hashes: Column) -> Column:
    """Return, for each hash in the array, whether all eight of its bits are set in the filter."""

    @arrow_udf("array<boolean>")
    def might_contain(hash_lists: pa.Array) -> pa.Array:
        values, offsets = flatten_list_array(hash_lists)
        blocks = bloom.value[
            (values.view(np.uint64) >> _BLOCK_SHIFT) % len(bloom.value)
        ]
        bit_positions = values[:, None] >> 5 * np.arange(_WORDS) & 31
        return to_list_array((blocks >> bit_positions & 1).all(axis=1), offsets)

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a downstream filter.
    return might_contain.asNondeterministic()(hashes)


def _select_best_matching_rules(probed_pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Join the Bloom filter hits to the rules and keep each page's highest-precedence match."""
    hits = probed_pages.select(*_PAGE_KEY, posexplode("hits").alias("place", "rule"))
    ranked_match = when(
        col("verdict").isNotNull(), struct(F.length("rule"), "depth", "rule", "verdict")
    )
    return (
        join_group_summary(hits, rules, ["rule"])
        .groupBy(*_PAGE_KEY)
        .agg(
            F.max(ranked_match).alias("best"), count_if(col("place") == 0).alias("rows")
        )
        .withColumn("copy", explode(sequence(lit(1), "rows")))
        .select(*_PAGE_KEY, "best.rule", "best.verdict")
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
