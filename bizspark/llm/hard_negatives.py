"""Hard negatives for contrastive training, by slots of scores.

An anchor's positives are its best rows of the same label.  A negative is hard
for a positive if it scores a little less, so every positive has a window of
scores of its own, and the windows of an anchor overlap.  Their upper limits
cut the scores into disjoint slots.  Each block of rows keeps the best rows of
every slot, the blocks' results are merged slot by slot, and one pass over the
slots from the lowest score up answers all windows: what lies below a window's
upper limit is its own slot followed by the answer of the next lower one.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizspark.llm.common import settle
from bizspark.llm.vectors import as_matrix, best, for_products, widest

#: Rows and anchors that meet in one task.
BLOCK_ROWS = 8192
_ANCHORS_AT_ONCE = 64
_FOUND = "anchor_id long, slot int, id long, score long"


def _in_blocks(vectors: DataFrame, anchors: DataFrame, choose: Callable) -> DataFrame:
    """What ``choose`` picks for every anchor from every block of rows.

    It gets an anchor's row, and the scores, ids and labels of a block, and
    yields pairs of a slot and the positions chosen for it."""
    n_shards = -(-vectors.count() // BLOCK_ROWS) or 1
    n_blocks = -(-anchors.count() // BLOCK_ROWS) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda n: F.pmod(F.xxhash64("id", "terms"), F.lit(n)).cast("int")
    shards = vectors.withColumn("shard", part(n_shards)).withColumn("block", every(n_blocks))
    blocks = anchors.withColumn("block", part(n_blocks)).withColumn("shard", every(n_shards))

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(rows) and len(asked):
            width = widest(rows["terms"], asked["terms"])
            table, queries = for_products(as_matrix(rows["terms"], width), as_matrix(asked["terms"], width))
            ids, labels = rows["id"].to_numpy(), np.array(rows["label"].to_pylist())
            about = asked.drop_columns(["terms"]).to_pylist()
            for start in range(0, len(about), _ANCHORS_AT_ONCE):
                scores = queries[start:start + _ANCHORS_AT_ONCE] @ table.T
                for anchor, line in zip(about[start:], scores):
                    for slot, at in choose(anchor, line, ids, labels):
                        found += [(anchor["id"], slot, i, s) for i, s in zip(ids[at].tolist(), line[at].tolist())]
        columns = list(zip(*found)) or [()] * 4
        return pa.table({"anchor_id": pa.array(columns[0], pa.int64()), "slot": pa.array(columns[1], pa.int32()),
                         "id": pa.array(columns[2], pa.int64()),
                         "score": pa.array([int(s) for s in columns[3]], pa.int64())})

    return shards.groupBy("block", "shard").cogroup(blocks.groupBy("block", "shard")).applyInArrow(search, _FOUND)


def _top(found: DataFrame, k: int) -> DataFrame:
    """The k best rows of every slot, over all blocks, with their rank."""
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                        low_percent: int = 30, high_percent: int = 90) -> DataFrame:
    """Hard negatives of every anchor and each of its positives.

    Both tables have ``id``, ``label`` and ``terms``, an array of integers; a
    score is an inner product.  Positives are the anchor's best other rows of
    its label; the negatives of a positive are the best rows of other labels
    that score between the two percentages of the positive's score.  Equal
    scores are taken in the order of ids.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows with a null id, label or
    vector take no part, repeated rows are found repeatedly, and a repeated
    anchor counts once, with its smallest label and vector.  Positives without
    a negative in their window, and empty tables, give no rows."""
    vectors = vectors.select("id", "label", "terms").dropna()
    anchors = anchors.select("id", "label", "terms").dropna().groupBy("id").agg(
        F.min(F.struct("label", "terms")).alias("row")).select("id", "row.*")

    def same_label(anchor, scores, ids, labels):
        same = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["id"]))
        yield 0, same[best(scores[same], ids[same], positives)]

    def in_slots(anchor, scores, ids, labels):
        # Slot n holds the scores that n of the upper limits do not exclude.
        limits = np.sort([high_percent * p["score"] // 100 for p in anchor["positives"]])
        least = min(-(-low_percent * p["score"] // 100) for p in anchor["positives"])
        others = np.flatnonzero((scores <= limits[-1]) & (scores >= least) & (labels != anchor["label"]))
        slots = len(limits) - np.searchsorted(limits, scores[others])
        for slot in range(1, len(limits) + 1):
            inside = others[slots == slot]
            yield slot, inside[best(scores[inside], ids[inside], negatives)]

    chosen = _top(_in_blocks(vectors, anchors, same_label), positives).groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("positives"))
    anchors = settle(anchors.join(chosen, anchors.id == chosen.anchor_id).drop("anchor_id"))
    slots = _top(_in_blocks(vectors, anchors, in_slots), negatives).groupBy("anchor_id").pivot(
        "slot", list(range(1, positives + 1))).agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))))
    # Slots lie one above the other, so that joining two keeps the order.
    answers = [F.array()]
    for slot in range(positives, 0, -1):
        answers.append(F.slice(F.concat(F.coalesce(F.col(str(slot)), F.array()), answers[-1]), 1, negatives))
    windows = slots.select("anchor_id", F.array(*answers[:0:-1]).alias("windows")).join(
        anchors.select(F.col("id").alias("anchor_id"), "positives"), "anchor_id")
    pairs = windows.select("anchor_id", "windows", F.posexplode("positives").alias("slot", "positive"))
    inside = F.filter(F.get("windows", F.col("slot")), lambda n: 100 * n["score"] >= low_percent * F.col("positive.score"))
    return pairs.select("anchor_id", "positive", F.posexplode(inside).alias("before", "negative")).select(
        "anchor_id", F.col("positive.id").alias("positive_id"), (F.col("before") + 1).alias("rank"),
        F.col("negative.id").alias("negative_id"), F.col("positive.score").alias("positive_score"),
        F.col("negative.score").alias("negative_score"))
