"""Pairs of items that occur together: a sparse basket-by-item matrix times its
own transpose, without its diagonal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Items of a basket that are paired in one row; larger baskets are dealt out.
PIECE_ITEMS = 500


def pair_counts(lines: DataFrame, basket: str, item: str) -> DataFrame:
    """``item_a`` < ``item_b`` and ``baskets``, the number of baskets with both.

    Repeated lines change nothing; null items pair with nothing.  A large
    basket is cut into pieces, and every pair of pieces becomes a row of its
    own, which Spark deals out before any pair is made, so that no task holds
    all pairs of one basket.  Pairs are counted before they are shuffled."""
    sets = lines.select(F.col(basket).alias("basket"), F.col(item).alias("item")).dropna() \
        .groupBy("basket").agg(F.sort_array(F.collect_set("item")).alias("items")).filter("size(items) > 1")
    later = lambda x, items: F.filter(items, lambda y: y > x)
    small = sets.filter(F.size("items") <= PIECE_ITEMS).select(F.col("items").alias("left"), F.col("items").alias("right"))
    pieces = sets.filter(F.size("items") > PIECE_ITEMS).select("items", F.expr(
        f"transform(sequence(1, size(items), {PIECE_ITEMS}), i -> slice(items, i, {PIECE_ITEMS}))").alias("pieces"))
    large = pieces.select("pieces", F.posexplode("pieces").alias("at", "left")).select(
        "left", F.explode(F.expr("slice(pieces, at + 1, size(pieces))")).alias("right"))
    dealt = small.union(large.repartition(F.xxhash64("left", "right")))
    pairs = dealt.select("right", F.explode("left").alias("item_a")).select(
        "item_a", F.explode(later(F.col("item_a"), F.col("right"))).alias("item_b"))
    return pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("baskets"))
