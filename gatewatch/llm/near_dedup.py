"""Cluster near-duplicate documents using ProbMinHash, LSH banding and exact verification.

Identical texts are first collapsed into one *node*. Nodes whose signatures match on a whole band
share a *bucket*. Two nodes in a bucket get an edge if their exact similarity meets the threshold,
and clusters are the connected components. Bucket size is uncapped, but candidate pairs are never
materialized:

1. Every member is compared with its bucket's most central node. This resolves pairs and groups
   of near duplicates in time linear in their size.
2. If a bucket still spans several clusters, nodes outside its largest cluster are compared with
   all its members, in bounded-size tiles that emit only edges which merge two clusters. Buckets
   with the same largest cluster are pooled when that saves comparisons. Buckets inflated by shared
   boilerplate are first pruned of nodes that have too much unique text to match.

Only the texts of nodes that share a bucket are staged for verification, in the shared folder.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    unhex,
    zeroifnull,
)

from gatewatch.llm.arrays import split_batches_by_bytes, parent_indices
from gatewatch.llm.columns import pack_row_struct, sanitize_text
from gatewatch.llm.components import connected_components
from gatewatch.llm.probminhash import (
    compute_band_keys,
    probability_jaccard,
    similarity_upper_bounds,
    weighted_shingles,
)
from gatewatch.operators.joins import join_group_summary, broadcast_if_fits
from gatewatch.operators.scratch import checkpoint, staged

# Keeps floating-point error in weight sums from dropping a pair exactly at the threshold.
_FLOAT_TOLERANCE = 1e-9

# Groups are split into small tiles to balance tasks, up to this many per grid dimension.
_SMALL_TILE, _MOST_SMALL_TILES = 1 / 8, 16

StageFn = Callable[[DataFrame], DataFrame]


class MinHashConfig(NamedTuple):
    """Similarity threshold and search parameters for near-duplicate detection.

    A pair with similarity ``s`` shares no bucket with probability ``(1 - s**rows) ** bands``. With
    the defaults, that is 6 in 100,000 at 0.8 and 3 in 100 billion at 0.9. Each side of a tile holds
    up to about ``tile_texts`` texts or ``tile_bytes`` of text, whichever is reached first.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows: int = 6
    tile_texts: int = 1_024
    tile_bytes: int = 2**21


def cluster_near_duplicates(
    documents: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``class_size`` for every row of ``doc_id`` and ``text``.

    ``class_id`` is the minimum id in the cluster, and is null only if all its ids are null. Texts
    with no words, including nulls, form one cluster; other texts shorter than a shingle match only
    the same words. Long texts are not truncated. Repeated rows count as duplicates, and different
    texts with the same id are evaluated separately. Other columns are dropped. Empty input gives
    empty output.
    """
    df = documents.select("doc_id", _text_digest())
    return join_group_summary(
        df, _compute_clusters(documents, config), ["digest"]
    ).select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
    )


def drop_near_duplicates(
    documents: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster of :func:`cluster_near_duplicates`.

    A row with the minimum id is kept; the text digest breaks ties between different texts.
    """
    df = documents.select(_text_digest(), pack_row_struct(documents))
    df = join_group_summary(
        df, _compute_clusters(documents, config), ["digest"], spread_by=["row.doc_id"]
    )
    # Both branches reuse one shuffle. An equality on ids would become a join key and add a second.
    singletons = df.filter("class_size IS NULL")
    representatives = df.filter(
        "stays AND (row.doc_id <= class_id OR class_id IS NULL)"
    )
    return singletons.unionByName(representatives.dropDuplicates(["digest"])).select(
        "row.*"
    )


def _compute_clusters(documents: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return ``class_id``, ``class_size`` and ``stays`` per text ``digest`` that has duplicates."""
    with ExitStack() as stack:

        def stage(df: DataFrame) -> DataFrame:
            return stack.enter_context(staged(df))

        nodes = stage(_build_nodes(documents, config))
        members = stage(_shared_bucket_members(nodes))
        texts = stage(
            _lookup_node_texts(documents, nodes.join(members, "node", "semi"))
        )

        edges = _find_similarity_edges(stage(_group_by_leader(members)), texts, config)
        roots = connected_components(edges)
        unresolved = stage(_unresolved_bucket_members(members, roots))
        if not unresolved.isEmpty():
            groups = _prune_unmatchable_nodes(
                stage(_pool_buckets(unresolved)), texts, config, stage
            )
            roots = connected_components(
                roots.union(_find_similarity_edges(groups, texts, config))
            )
        return checkpoint(_assign_cluster_ids(nodes, roots))


def _build_nodes(documents: DataFrame, config: MinHashConfig) -> DataFrame:
    """Build one node per distinct text, with its LSH buckets and ``load`` (fraction of a tile)."""

    def assign_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            encoded = batch["text"].dictionary_encode()
            shingles = weighted_shingles(encoded.dictionary, config.shingle_words)
            keys = pa.array(
                list(compute_band_keys(shingles, config.bands, config.rows))
            )
            yield batch.drop_columns("text").append_column(
                "buckets", keys.take(encoded.indices)
            )

    # A text cannot be split across tiles, so cap its size-based load at one small tile.
    byte_load = zeroifnull(octet_length("text")) / config.tile_bytes
    load = greatest(least(byte_load, lit(_SMALL_TILE)), lit(1 / config.tile_texts))
    return (
        documents.select(
            col("doc_id").cast("long"),
            _text_digest(),
            load.alias("load"),
            sanitize_text(),
        )
        .mapInArrow(
            assign_buckets,
            "doc_id long, digest binary, load double, buckets array<bigint>",
        )
        .groupBy("digest", "load", "buckets")
        .agg(F.min("doc_id").alias("first_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )


def _shared_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node`` and ``load`` for buckets with more than one node."""
    members = nodes.select(explode("buckets").alias("bucket"), "node", "load")
    shared_buckets = members.groupBy("bucket").count().filter("count > 1")
    return (
        join_group_summary(members, shared_buckets, ["bucket"])
        .filter("count IS NOT NULL")
        .drop("count")
    )


def _lookup_node_texts(documents: DataFrame, nodes: DataFrame) -> DataFrame:
    """Look up one ``text`` per ``node``. The id is in the join key to avoid skew on duplicates."""
    node_keys = broadcast_if_fits(
        nodes.select(col("digest").alias("wanted"), "first_id", "node")
    )
    return (
        documents.select("doc_id", _text_digest(), sanitize_text())
        .join(node_keys, expr("digest = wanted AND doc_id <=> first_id"))
        .select("node", "text")
        .dropDuplicates(["node"])
    )


def _group_by_leader(members: DataFrame) -> DataFrame:
    """Group nodes by bucket leader, marking only the leader as a query node (``asks``).

    A bucket's leader is the member with the most shared buckets, which is most likely the original.
    """
    bucket_counts = members.groupBy("node").agg(count("*").alias("reach"))
    leaders = (
        members.join(bucket_counts, "node")
        .groupBy("bucket")
        .agg(F.max(struct("reach", "node"))["node"].alias("group"))
    )
    return (
        join_group_summary(members, leaders, ["bucket"])
        .selectExpr("group", "node", "load", "node AS root", "node = group AS asks")
        .distinct()
    )


def _unresolved_bucket_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the members of buckets that still span several clusters.

    Members outside the ``largest`` cluster become query nodes (``asks``). Two-node buckets are
    skipped because they have already been compared.
    """
    members = _with_root(members, roots)
    agg_exprs = (
        "count(*) AS classes",
        "sum(count) AS size",
        "max(struct(count, root)).root largest",
    )
    buckets = (
        members.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(*map(expr, agg_exprs))
    )
    return (
        join_group_summary(
            members,
            buckets.filter("classes > 1 AND size > 2").drop("classes"),
            ["bucket"],
        )
        .filter("largest IS NOT NULL")
        .withColumn("asks", expr("root != largest"))
    )


def _pool_buckets(unresolved: DataFrame) -> DataFrame:
    """Group by bucket, pooling buckets with the same largest cluster if that gives fewer pairs."""
    pooled_pairs = (
        "double(count(DISTINCT node)) * count(DISTINCT node) FILTER (WHERE asks)"
    )
    unpooled_pairs = "sum(double(size)) FILTER (WHERE asks)"
    pools = unresolved.groupBy("largest").agg(
        expr(f"{pooled_pairs} < {unpooled_pairs} AS pooled")
    )
    return (
        join_group_summary(unresolved, pools.filter("pooled"), ["largest"])
        .selectExpr(
            "if(pooled, largest, bucket) AS group", "node", "load", "root", "asks"
        )
        .distinct()
    )


def _prune_unmatchable_nodes(
    groups: DataFrame, texts: DataFrame, config: MinHashConfig, stage: StageFn
) -> DataFrame:
    """Drop nodes that provably match no member from groups whose query nodes exceed one tile.

    A node's similarity to another is bounded by the total weight of the shingles it shares with it.
    """
    oversized_groups = (
        groups.filter("asks").groupBy("group").agg(expr("sum(load) > 1 AS crowded"))
    )
    oversized_groups = stage(oversized_groups.filter("crowded"))
    if oversized_groups.isEmpty():
        return groups

    def explode_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            hashes, weights, offsets = weighted_shingles(
                batch["text"], config.shingle_words
            )
            node_ids = batch["node"].take(parent_indices(offsets))
            columns = {
                "shingle": hashes.view(np.int64),
                "node": node_ids,
                "weight": weights,
            }
            yield pa.record_batch(columns)

    groups = join_group_summary(groups, oversized_groups, ["group"])
    unmatchable = (
        texts.join(groups.filter("crowded"), "node", "semi")
        .mapInArrow(explode_shingles, "shingle long, node long, weight double")
        .groupBy("shingle")
        .agg(
            *map(
                expr,
                ["count(*) AS nodes", "min(node) AS loner", "min(weight) AS weight"],
            )
        )
        .filter("nodes = 1")
        .groupBy("loner")
        .agg(F.sum("weight").alias("own_weight"))
        .filter(col("own_weight") > 1 - config.threshold + 2 * _FLOAT_TOLERANCE)
    )
    flagged = groups.join(unmatchable, expr("node = loner"), "left")
    return stage(flagged.filter("loner IS NULL OR crowded IS NULL"))


def _find_similarity_edges(
    groups: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Compare each query node with its whole group and return edges between matching roots.

    Each group is partitioned into a grid of tiles. Every node is replicated down one grid column as
    a candidate (``answers``), and each query node (``asks``) is also replicated across one row.
    """
    grids = groups.groupBy("group").agg(
        _tile_count(expr("sum(if(asks, load, 0))")).alias("height"),
        _tile_count(F.sum("load")).alias("width"),
    )
    column_tiles = "transform(sequence(0, height - 1), y -> struct(y, own_x AS x))"
    row_tiles = "transform(sequence(0, width - 1), x -> struct(own_y AS y, x))"
    tile_assignments = (
        join_group_summary(groups, grids.filter("height > 0"), ["group"])
        .filter("height IS NOT NULL")
        .selectExpr(
            "*", "pmod(hash(node), height) AS own_y", "pmod(hash(node), width) AS own_x"
        )
        .join(texts, "node")
        .selectExpr(
            "*",
            f"inline(if(asks, array_union({column_tiles}, {row_tiles}), {column_tiles}))",
        )
        .selectExpr(
            "group",
            "y",
            "x",
            "root",
            "text",
            "asks AND y = own_y AS asks",
            "x = own_x AS answers",
        )
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _tile_spanning_forest(tile, config)

    # Range partitioning balances tiles by size; hash partitioning could co-locate large ones.
    tile_key = ["group", "y", "x"]
    return (
        tile_assignments.repartitionByRange(*tile_key)
        .groupBy(*tile_key)
        .applyInArrow(find_tile_edges, "node long, root long")
    )


def _tile_count(load: Column) -> Column:
    small_tiles = least(ceil(load / _SMALL_TILE), lit(_MOST_SMALL_TILES))
    return greatest(ceil(load), small_tiles).cast("int")


def _tile_spanning_forest(tile: pa.Table, config: MinHashConfig) -> pa.Table:
    """Return a spanning forest of the tile's verified matches, with fewer edges than nodes."""
    shingles = weighted_shingles(tile["text"].combine_chunks(), config.shingle_words)
    queries, candidates = (
        np.flatnonzero(tile[role].to_numpy()) for role in ("asks", "answers")
    )
    roots = tile["root"].to_numpy()
    threshold = config.threshold - _FLOAT_TOLERANCE
    clusters, edges = roots.copy(), []
    for query, bounds in zip(
        queries, similarity_upper_bounds(shingles, queries, candidates)
    ):
        for candidate in candidates[
            (bounds > threshold) & (clusters[candidates] != clusters[query])
        ]:
            if (
                clusters[candidate] != clusters[query]
                and probability_jaccard(shingles, query, candidate) > threshold
            ):
                edges.append((roots[query], roots[candidate]))
                clusters[clusters == clusters[candidate]] = clusters[query]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "root"])


def _assign_cluster_ids(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    nodes = _with_root(nodes.select("node", "digest", "first_id", "copies"), roots)
    representative = F.min(struct(isnull("first_id"), "first_id", "digest")).alias(
        "first"
    )
    clusters = nodes.groupBy("root").agg(
        representative, F.sum("copies").alias("class_size")
    )
    return (
        join_group_summary(nodes, clusters.filter("class_size > 1"), ["root"])
        .filter("class_size IS NOT NULL")
        .selectExpr(
            "digest",
            "first.first_id AS class_id",
            "class_size",
            "digest = first.digest AS stays",
        )
    )


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def _text_digest() -> Column:
    return unhex(sha2(coalesce("text", lit("")), 256)).substr(1, 16).alias("digest")
