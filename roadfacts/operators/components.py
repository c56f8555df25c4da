"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadfacts.warehouse.tables import stored


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Map every node of ``edges`` to the smallest node it can reach.

    Returns ``node, component``, one row per node that has an edge to another
    node; loops and null ends are ignored, repeated edges make no difference.

    Large-star and small-star rounds (Kiveris et al., 2014) shrink the graph to
    one star per component. A node's smallest neighbour is a pre-aggregated
    minimum that is joined back, so a node with very many edges is never
    gathered in one task. Each round is stored, which keeps plans short.
    """
    graph = (
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v")))
        .distinct()
    )
    graph, mark = _measured(graph)
    while True:
        graph, now = _measured(_small_star(_large_star(graph)))
        if now == mark:
            return graph.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                graph.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        mark = now


def _measured(graph: DataFrame) -> tuple[DataFrame, tuple]:
    """Store the edges; return them with their number and a checksum."""
    graph = stored(graph, "components")
    row = graph.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return graph, tuple(row)


def _large_star(graph: DataFrame) -> DataFrame:
    both = graph.union(graph.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(graph: DataFrame) -> DataFrame:
    least = graph.groupBy("u").agg(F.min("v").alias("m"))
    moved = graph.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()
