"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickermere.operators.joins import null_safe_join
from tickermere.session import stored


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Return each non-root ``node`` in the edge list with its ``root``, the smallest node in its component.

    ``input_edges_df`` has two node columns. The number of iterations is logarithmic in the length of the longest
    chain. No step collects an adjacency list: each aggregates a minimum and joins it back.
    """
    edges_df = stored(_orient_edges(input_edges_df.toDF("node", "root")).distinct())
    while not _is_star_forest(edges_df):
        edges_df = stored(_small_star(_large_star(edges_df)).distinct())
    return edges_df


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.where("node != root").selectExpr(
        "greatest(node, root) AS node", "least(node, root) AS root"
    )


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    joined_df = null_safe_join(
        edges_df,
        _min_neighbours(edges_df).withColumnRenamed("node", "root"),
        ["root"],
        "left",
    )
    return joined_df.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of them."""
    joined_df = null_safe_join(edges_df, _min_neighbours(edges_df), ["node"])
    return joined_df.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (vertex, points)"
    )
    return (
        endpoints_df.groupBy("vertex")
        .agg(F.expr("any(points) AND count(*) > 1 AS tangled"))
        .where("tangled")
        .isEmpty()
    )
