"""Connected components of an edge table, found by shrinking every component
to a star around its smallest member."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlens.sources.io import stored


def _stars(edges: DataFrame) -> DataFrame:
    """Link every neighbour of a node to the smallest of them (itself
    included): first the larger neighbours, then the smaller ones."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return small.union(least.select("a", "m")).distinct()


def _joined(edges: DataFrame) -> bool:
    """Whether every component is one star: no node has two edges up, or edges both up and down."""
    ends = edges.select(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return not nodes.where("up > 1 or up + down > 1").agg(F.count("*")).first()[0]


def components(edges: DataFrame, folder: str, name: str) -> DataFrame:
    """(id, component) for every node of ``edges`` (a, b) but the smallest of
    each component, which is its name.

    Edges from a node to itself are ignored.  The number of rounds grows with
    the logarithm of the number of nodes; each round is stored in ``folder``.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    i = 0
    while True:
        edges = stored(_stars(edges), folder, f"{name}-{i}")
        if _joined(edges):
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        i += 1
