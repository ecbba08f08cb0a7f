"""Connected components of an edge table, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizspark.llm.common import settle


def _stars(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of every node to the smallest node among them.

    ``links`` holds each neighbour pair as (node, other).  The minima are
    settled before the join, so that Spark can split the rows of a hub."""
    least = settle(links.groupBy("node").agg(F.min("other").alias("least"))
                   .select(F.col("node").alias("hub"), F.least("hub", "least").alias("least")))
    joined = links.join(least, links.node == least.hub)
    if larger_only:
        joined = joined.filter("other > node")
    return joined.select(F.col("other").alias("a"), F.col("least").alias("b"))


def _are_stars(pairs: DataFrame) -> bool:
    """Whether every node has one smaller neighbour at most, and none if it is
    such a neighbour itself: then that neighbour is the smallest of all."""
    roles = pairs.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        pairs.select("b", F.lit(0), F.lit(1)))
    return roles.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")) \
        .filter("up + down > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has a link.

    ``edges`` has two columns of ids; the result has ``node`` and ``component``,
    the smallest id of the node's component.  Large-star and small-star steps
    alternate until only stars are left; the number of rounds grows with the
    logarithm of the longest path.  Null ends and loops are ignored; an empty
    table gives an empty result."""
    a, b = edges.columns[:2]
    pairs = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    pairs = settle(pairs.filter(F.col("a") > F.col("b")).filter(
        F.col("b").isNotNull()).distinct())
    while not _are_stars(pairs):
        both = pairs.select(F.col("a").alias("node"), F.col("b").alias("other")).union(
            pairs.select(F.col("b").alias("node"), F.col("a").alias("other")))
        large = settle(_stars(both, larger_only=True).filter("a > b").distinct())
        down = large.select(F.col("a").alias("node"), F.col("b").alias("other"))
        small = _stars(down, larger_only=False).union(
            down.groupBy("node").agg(F.min("other").alias("b")).select(F.col("node"), F.col("b")))
        pairs = settle(small.filter("a > b").distinct())
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
