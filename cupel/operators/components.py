"""Connected components of a graph represented as an edge DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from cupel.operators.joins import lookup_join
from cupel.sources.scratch import Scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node in the edges ``(a, b)``, ignoring self-loops.

    A node's ``component`` is the smallest node id reachable from it.

    Edges point from the larger id to the smaller. Each iteration makes a node's smallest neighbour
    its parent and relinks all edge endpoints to those parents, until the graph is a star forest
    (Liu and Tarjan, 2019). The edge count never grows. A star or clique takes one iteration and a
    chain takes O(log n). Only the latest iteration is kept in scratch space.
    """
    with Scratch() as scratch:
        edges = scratch.store(_canonicalize_edges(edges.select("a", "b")))
        while not _is_star_forest(edges):
            edges = scratch.advance(_relink_to_parents(edges))
        labels = scratch.keep(edges).toDF("node", "component")
    return labels.union(
        labels.select("component").distinct().select("component", "component")
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("a", "b").alias("a"), least("a", "b").alias("b")
    return edges.filter("a != b").select(*endpoints).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(posexplode(array("a", "b")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), count("*").alias("edges")
    )
    return degrees.filter("end = 0 AND edges > 1").count() == 0


def _relink_to_parents(edges: DataFrame) -> DataFrame:
    parents = edges.groupBy("a").agg(F.min("b"))
    for endpoint in "ab":
        edges = lookup_join(
            edges, parents.toDF(endpoint, f"{endpoint}_parent"), endpoint
        )
    # An edge from a node to its own parent keeps its source and is redirected to the grandparent.
    source = when(col("b") == col("a_parent"), col("a")).otherwise(col("a_parent"))
    return _canonicalize_edges(
        edges.select(source.alias("a"), coalesce("b_parent", "b").alias("b"))
    )
