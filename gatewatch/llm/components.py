"""Connected components using the alternating large-star/small-star method (Kiveris et al. 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, least

from gatewatch.operators.joins import join_group_summary
from gatewatch.operators.scratch import checkpoint


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest ID in its component.

    Roots have no row of their own. Even a chain converges in a logarithmic number of iterations.
    The neighbours of a high-degree node are aggregated and joined, never collected in one place.
    """
    src, dst = pairs_df.columns
    edges_df = pairs_df.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    while True:
        edges_df = checkpoint(edges_df.filter("node != root").distinct())
        if _is_star_forest(edges_df):
            return edges_df
        edges_df = _small_star_step(checkpoint(_large_star_step(edges_df)))


def _large_star_step(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_df = _min_neighbours(edges_df).withColumnRenamed("node", "root")
    return join_group_summary(edges_df, min_df, ["root"]).select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star_step(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return join_group_summary(edges_df, _min_neighbours(edges_df), ["node"]).selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    )


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("least"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (number, is_leaf)"
    )
    degrees_df = endpoints_df.groupBy("number").agg(
        expr("bool_or(is_leaf) AND count(*) > 1 AS tangled")
    )
    return degrees_df.filter("tangled").count() == 0
