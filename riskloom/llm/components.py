"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.frames import attach, checkpoint_to_storage


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, neighbour)")


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node in a two-column edge table.

    A component's root is its smallest node. Each iteration aggregates minima and joins them back
    with a salted join, so no single task processes all neighbours of a high-degree node. Long
    paths halve in length on every iteration.
    """
    node = F.col("node")
    root = F.col("root")
    neighbour = F.col("neighbour")
    endpoints = F.greatest(*input_edges.columns).alias("node"), F.least(
        *input_edges.columns
    ).alias("root")
    edges = input_edges.select(*endpoints)
    while True:
        edges = checkpoint_to_storage(edges.filter(node != root).distinct())
        node_stats = (
            _symmetrize_edges(edges)
            .groupBy("node")
            .agg(
                F.least(node, F.min(neighbour)).alias("root"),
                F.count("*").alias("degree"),
            )
        )
        if not node_stats.filter((root < node) & (F.col("degree") > 1)).count():
            return edges
        reversed_edges = edges.select(root.alias("node"), node.alias("neighbour"))
        large_star = checkpoint_to_storage(
            attach(reversed_edges, node_stats, "node", "neighbour").select(
                neighbour, root
            )
        )
        min_roots = large_star.groupBy(neighbour).agg(F.min(root).alias("lowest"))
        edges = attach(large_star, min_roots, "neighbour", "root").select(
            F.when(root == F.col("lowest"), neighbour).otherwise(root).alias("node"),
            F.col("lowest").alias("root"),
        )


def with_root(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add each node's component ``root``, defaulting to the node itself if it has no match."""
    return nodes.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
