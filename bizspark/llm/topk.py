"""Exact top-k search by inner product, with MaxScore pruning.

Every dimension is a term; its posting list holds the value of each row of a
shard.  For a query, a term can add at most its largest product in the
shard.  The terms whose bounds together stay below the k-th best score so far
are non-essential: rows are scored on the essential terms first, and the
others are probed only for rows that can still compete.  The best rows of all
shards are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizspark.llm.vectors import as_matrix, widest

SHARD_ROWS = 8192
QUERY_ROWS = 8192
_FIRST_ROWS = 512
_PROBED_TERMS = 4


def max_score(postings: np.ndarray, ids: np.ndarray, low: np.ndarray, high: np.ndarray,
              query: np.ndarray, own_id: int, k: int) -> list[tuple[int, int]]:
    """The k best (row id, score) of a shard for one query, without its own
    row; equal scores in the order of ids.

    ``postings`` has a line for each term, with ``low`` and ``high`` its
    extremes."""
    products = np.stack([query * low, query * high])
    terms = np.argsort(-np.abs(products[0] - products[1]), kind="stable")
    most = products.max(axis=0)[terms]
    rest = np.append(np.cumsum(most[::-1])[::-1], 0)
    # Any k rows without the query's id bound the k-th best score from below.
    first = (query @ postings[:, :_FIRST_ROWS])[ids[:_FIRST_ROWS] != own_id]
    least = np.partition(first, -k)[-k] if len(first) >= k else np.iinfo(np.int64).min
    essential = int((rest >= least).sum()) if len(first) >= k else len(terms)
    essential = min(essential, len(terms))
    scores = query[terms[:essential]] @ postings[terms[:essential]]
    alive = (scores + rest[essential] >= least).nonzero()[0]
    scores = scores[alive]
    for start in range(essential, len(terms), _PROBED_TERMS):
        probed = terms[start:start + _PROBED_TERMS]
        scores = scores + query[probed] @ postings[np.ix_(probed, alive)]
        competes = scores + rest[min(start + _PROBED_TERMS, len(terms))] >= least
        alive, scores = alive[competes], scores[competes]
    others = ids[alive] != own_id
    alive, scores = alive[others], scores[others]
    best = np.lexsort((ids[alive], -scores))[:k]
    return [(int(ids[alive[i]]), int(scores[i])) for i in best]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k rows of ``vectors`` with the highest inner product for each query.

    Both tables have ``id`` and ``terms``, an array of integers.  Returns
    ``query_id``, ``rank`` from 1, ``id`` and ``score``; ties go to the smaller
    id, a query never finds its own id, and fewer rows give fewer ranks.
    Repeated queries are searched once, with the smallest of their vectors;
    repeated rows are found repeatedly.  Rows with a null id or vector take no
    part."""
    vectors = vectors.select("id", "terms").dropna()
    queries = queries.select("id", "terms").dropna().groupBy("id").agg(F.min("terms").alias("terms"))
    # Blocks of bounded size: every block of queries meets every shard.
    n_shards = -(-vectors.count() // SHARD_ROWS) or 1
    n_blocks = -(-queries.count() // QUERY_ROWS) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    shards = vectors.withColumn("shard", F.pmod(F.xxhash64("id", "terms"), F.lit(n_shards)).cast("int")) \
        .withColumn("block", every(n_blocks))
    blocks = queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int")) \
        .withColumn("shard", every(n_shards))

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(rows) and len(asked):
            width = widest(rows["terms"], asked["terms"])
            postings = np.ascontiguousarray(as_matrix(rows["terms"], width).T)
            ids = rows["id"].to_numpy()
            low, high = postings.min(axis=1), postings.max(axis=1)
            for query_id, query in zip(asked["id"].to_pylist(), as_matrix(asked["terms"], width)):
                found += [(query_id, i, s) for i, s in max_score(postings, ids, low, high, query, query_id, k)]
        return pa.table({c: pa.array([x[i] for x in found], pa.int64()) for i, c in
                         enumerate(("query_id", "id", "score"))})

    merged = shards.groupBy("block", "shard").cogroup(blocks.groupBy("block", "shard")).applyInArrow(
        search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return merged.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k) \
        .select("query_id", "rank", "id", "score")
