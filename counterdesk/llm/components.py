"""Connected components of an edge table, by alternating large-star and small-star steps.

Every step is a grouping and a join over the edges, so neither a component nor
the edge table is ever held by one task or by the driver.  The edges of each
round are written to the shared folder, which keeps plans short and survives
the loss of an executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterdesk.session import materialize


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node of its neighbourhood."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.where("b > a").join(least, "a").select(F.col("low").alias("a"), "b").where("a <> b").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("b"), F.least("a", "b").alias("a"))
    least = down.groupBy("b").agg(F.min("a").alias("low"))
    joined = down.join(least, "b")
    return (
        joined.select(F.col("low").alias("a"), "b")
        .union(joined.select(F.col("low").alias("a"), F.col("a").alias("b")))
        .where("a <> b")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the edges (a, b) with the smallest node it can reach.

    Returns (node, label) for every node that has an edge to another node,
    the smallest node of each component included; loops and repeated edges
    change nothing, and an empty edge table gives an empty result.
    """
    edges = materialize(edges.select("a", "b").where("a <> b").distinct(), "components")
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        edges = materialize(_small_star(_large_star(edges)), "components")
    roots = edges.select(F.col("a").alias("node"), F.col("a").alias("label")).distinct()
    return edges.select(F.col("b").alias("node"), F.col("a").alias("label")).union(roots)
