"""Connected components of small graphs."""

from __future__ import annotations

from roadfacts.operators.components import connected_components


def test_components_reach_the_smallest_node(spark):
    edges = [(9, 8), (8, 7), (7, 6), (6, 5), (1, 2), (2, 1), (3, 3), (None, 4), (20, 9)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {r["node"]: r["component"] for r in found.collect()} == {n: 5 for n in (5, 6, 7, 8, 9, 20)} | {1: 1, 2: 1}


def test_a_graph_without_edges_has_none(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
