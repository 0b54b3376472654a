"""Connected components of an edge list, computed by iterative star contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopspan.execution import materialize
from shopspan.llm.tables import build_lookup


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return the smallest parent of each node with multiple parents, or a parent and a child."""
    endpoints = edges.selectExpr(
        "stack(2, node, parent, parent, bigint(NULL)) AS (key, parent)"
    )
    return (
        endpoints.groupBy("key")
        .agg(F.min("parent").alias("lowest"), F.count("*").alias("links"))
        .filter("lowest IS NOT NULL AND links > 1")
        .drop("links")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest id in its connected component.

    ``edges`` has two id columns and is read more than once. Each edge points from the larger id to
    the smaller, its parent. Each iteration attaches a node's other parents to its smallest one and
    repoints children to their grandparent, until only stars remain (based on Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014). The edge count never grows, no task
    collects a node's adjacency list, and only unconverged nodes are joined.
    """
    endpoints = F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias(
        "parent"
    )
    edges = edges.select(*endpoints).filter("node <> parent").distinct()
    while (updates := build_lookup(_find_unconverged_nodes(edges))).row_count:
        merged = updates.join(
            edges.withColumn("key", F.col("node")), ["key"]
        ).selectExpr(
            "if(parent > lowest, parent, node) AS node",
            "coalesce(lowest, parent) AS key",
        )
        compressed = updates.join(merged, ["key"]).selectExpr(
            "node", "coalesce(lowest, key) AS parent"
        )
        edges = materialize(compressed.distinct())
    return edges.withColumnRenamed("parent", "root")
