"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlens.llm.storage import saved


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    """Each edge (a, b) with ``low``, the lowest node that a has an edge to, a included."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    return edges.join(lowest, "a").withColumn("low", F.least("a", "low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the lowest node it is connected with, for every node of
    the edges ``a``, ``b``.

    Edges are moved to ever lower neighbours (large-star and small-star in turn) until
    each node hangs on its component's lowest one.  A round adds no edges, and takes two
    joins whose hot keys Spark can split.
    """
    edges = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = saved(edges, "edges"), None
    while True:
        seen = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if seen == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = seen
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _lowest_neighbours(both).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        small = _lowest_neighbours(large.distinct())
        moved = small.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            small.select("a", F.col("low").alias("b")))
        edges = saved(moved.filter("a != b").distinct(), "edges")
