"""Similar documents by the Jaccard similarity of their word shingles.

Shingles are hashed and every set is put in the order of its hashes.  If two
sets are similar enough, a prefix of each must share at least one shingle; a
longer prefix must share as many more as it is longer.  Every document starts
with a prefix that tolerates its possible misses once over.  Documents without
enough shared shingles in it have no partner and are done.  The others are
joined by the rarest of their shared shingles to blocks of candidates.  Where
a block would cost too much to compare, its documents lengthen their prefixes,
have to share more, and fall into smaller blocks.

Only then are whole sets compared, inside the blocks.  A document that is
linked already is not compared again, so a group of copies gives one link a
document and not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizspark.llm.common import broadcast_if_small, rows, settle
from bizspark.llm.components import connected_components
from bizspark.llm.word_hashes import hash_runs, hash_words

#: Shingles of the documents that one task compares with each other.
BLOCK_SHINGLES = 1 << 21
#: How often over a prefix tolerates a document's possible misses, by round;
#: the last covers whole sets.
LENGTHS = (1, 4, 100)


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """The distinct shingles of a text, in rising order of their hashes.  A
    text with fewer words is a single shingle."""
    hashes = hash_words((text or "").encode("utf-8", "replace").lower())[0]
    if not len(hashes):
        return np.zeros(0, np.int64)
    found = np.sort(hash_runs(hashes, min(words, len(hashes))).view(np.int64))
    return found[np.append(True, found[1:] != found[:-1])]


def misses(n: int | np.ndarray, min_percent: int) -> int | np.ndarray:
    """How many of n shingles a similar document can lack."""
    return n * (100 - min_percent) // 100


def _shingled(docs: DataFrame, shingle_words: int, min_percent: int, length: int) -> DataFrame:
    """The columns of ``docs`` but its text, with the number of shingles
    ``n``, a ``digest`` of all, and those of the prefix.  Sets so small that
    only equal ones are similar have no prefix."""
    kept = [c for c in docs.columns if c != "text"]
    types = ", ".join(f"{c} {t}" for c, t in docs.dtypes if c != "text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                sizes, digests, prefixes = [], [], []
                for text, in rows([part], "text"):
                    found = shingle_hashes(text, shingle_words)
                    n, lacking = len(found), misses(len(found), min_percent)
                    sizes.append(n)
                    digests.append(xxhash.xxh3_128_digest(found.tobytes()) if n else None)
                    prefixes.append(found[:lacking * (length + 1) + 1] if lacking else found[:0])
                ends = np.cumsum([0, *map(len, prefixes)], dtype=np.int32)
                yield pa.record_batch({**{c: part.column(c) for c in kept}, "n": pa.array(sizes, pa.int32()),
                                       "digest": pa.array(digests, pa.binary()),
                                       "shingles": pa.ListArray.from_arrays(ends, np.concatenate(prefixes))})

    return docs.mapInArrow(run, f"{types}, n int, digest binary, shingles array<long>")


def _blocks(sets: DataFrame, min_percent: int, length: int) -> DataFrame:
    """``doc_id`` and ``block`` of the sets that may have a partner."""
    # A prefix shares what its length leaves beyond the possible misses, and at
    # least what the smallest possible partner's prefix can.
    lacking = lambda n: F.floor(n * (100 - min_percent) / 100)
    partner = F.col("n") - lacking(F.col("n"))
    needed = F.least(lacking(partner) * length + 1, partner - lacking(partner))
    posts = sets.select("doc_id", needed.cast("int").alias("needed"), F.explode("shingles").alias("shingle"))
    common = settle(posts.groupBy("shingle").agg(F.count("*").alias("n")).filter("n > 1"))
    shared = posts.join(common, "shingle").groupBy("doc_id", "needed").agg(
        F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("shared")).filter("size(shared) >= needed")
    # Of any so many shared shingles, one is among the rarest of the rest and one.
    rarest = settle(shared.select("doc_id", F.explode(F.expr("slice(shared, 1, size(shared) - needed + 1)")).alias("s"))
                    .select("doc_id", "s.shingle"))
    first = settle(rarest.groupBy("shingle").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                   .filter("first < last").select("shingle", "first"))
    edges = rarest.join(first, "shingle").filter("doc_id != first").select("doc_id", "first").distinct()
    members = connected_components(edges).select(F.col("node").alias("doc_id"), F.col("component").alias("block"))
    return members.union(members.select("block", "block").distinct())


def links_within(ids: np.ndarray, sets: list[np.ndarray], min_percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect the similar sets of one block.

    A pair is verified only if its prefixes share what the shorter one needs."""
    sizes = np.array([len(s) for s in sets])
    lacking = misses(sizes, min_percent)
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.cumsum(sizes) - sizes
    of = [codes[a:a + n] for a, n in zip(starts, sizes)]
    prefixes = [c[:2 * k + 1] for c, k in zip(of, lacking)]
    joined = np.concatenate(prefixes)
    borders = np.cumsum([0, *map(len, prefixes[:-1])])
    present = np.zeros(codes.max() + 1, bool)
    left = np.arange(len(ids))
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            one = queue.pop()
            present[prefixes[one]] = True
            enough = np.add.reduceat(present[joined], borders, dtype=np.int64)[left] > np.minimum(lacking[one], lacking[left])
            present[of[one]] = True
            near = left[enough & (100 * np.minimum(sizes[left], sizes[one]) >= min_percent * np.maximum(sizes[left], sizes[one]))]
            both = np.array([np.count_nonzero(present[of[i]]) for i in near], dtype=np.int64)
            present[of[one]] = False
            found = near[100 * both >= min_percent * (sizes[one] + sizes[near] - both)]
            if len(found):
                left = left[~np.isin(left, found)]
                queue.extend(found)
                yield from ((int(ids[one]), int(ids[i])) for i in found)


def _links(sets: DataFrame, min_percent: int) -> DataFrame:
    """Links (a, b) between the sets that share a ``cell``; small cells are
    packed together."""
    packs = sets.agg(F.sum("n")).first()[0] or 0

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cell", "ascending"), ("doc_id", "ascending")]).combine_chunks()
        cells, ids = table["cell"].to_numpy(), table["doc_id"].to_numpy()
        sets = [s.values.to_numpy() for s in table["shingles"]]
        borders = [0, *(np.flatnonzero(cells[1:] != cells[:-1]) + 1), len(ids)]
        found = [link for a, b in zip(borders, borders[1:]) for link in links_within(ids[a:b], sets[a:b], min_percent)]
        return pa.table({c: pa.array([x[i] for x in found], pa.int64()) for i, c in enumerate("ab")})

    pack = F.pmod(F.xxhash64("cell"), F.lit(packs * 4 // BLOCK_SHINGLES + 1))
    return sets.select("doc_id", "cell", "shingles").groupBy(pack).applyInArrow(run, "a long, b long")


def similar_links(docs: DataFrame, sets: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """Links that connect all similar documents of ``sets``, which has one row
    for each distinct set; ``docs`` has their texts."""

    def texts(chosen: DataFrame) -> DataFrame:
        return docs.join(broadcast_if_small(chosen), ["doc_id", "mark"]).dropDuplicates(["doc_id", "mark"])

    left, done = sets, []
    for length in LENGTHS:
        blocks = left.select("doc_id", "mark", "n").join(_blocks(left, min_percent, length), "doc_id")
        costs = settle(blocks.groupBy("block").agg(F.sum("n").alias("cost")))
        blocks = settle(blocks.join(costs, "block"))
        large = F.col("cost") > BLOCK_SHINGLES
        done.append(blocks.filter(~large))
        if blocks.filter(large).isEmpty():
            break
        if length == LENGTHS[-1]:
            done.append(blocks.filter(large))
        else:
            chosen = settle(blocks.filter(large).select("doc_id", "mark"))
            left = settle(_shingled(texts(chosen), shingle_words, min_percent, LENGTHS[LENGTHS.index(length) + 1]))
    # Similar documents that are too many for one task: every part meets every other.
    parts = F.ceil(F.col("cost") / BLOCK_SHINGLES).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), parts).cast("int")
    cells = settle(reduce(DataFrame.union, done).withColumn("parts", parts).withColumn("own", own).select(
        "doc_id", "mark", F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.xxhash64(
            "block", F.least("own", other), F.greatest("own", other))).alias("cells")))
    whole = _shingled(texts(cells), shingle_words, min_percent, LENGTHS[-1])
    return _links(settle(whole.withColumn("cell", F.explode("cells")).drop("cells")), min_percent)


def similar_groups(docs: DataFrame, shingle_words: int = 5, min_percent: int = 80, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Number of distinct shingles and group of every document.

    Two documents are linked if they share at least ``min_percent`` of all
    their shingles.  Returns ``doc_id``, ``n_shingles`` and ``component_id``,
    the smallest id that links reach, its own included.  Documents without
    words, or with a null text, have no shingles and no links.  Repeated rows
    stay repeated.  A row without an id keeps a null id and gets the group of
    the documents with its shingles, or null if there are none.  Ids should be
    unique: a row that repeats an id with another text can also get the group of
    that id's other text.  Other columns are not carried; an empty table gives no
    rows."""
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("mark"),
                       F.col(text_col).alias("text"))
    marked = settle(_shingled(docs, shingle_words, min_percent, LENGTHS[0]))
    # One node for each distinct set, named by its smallest document.
    sets = settle(marked.filter("doc_id is not null and n > 0").groupBy("digest").agg(
        F.min(F.struct("doc_id", "mark")).alias("first"), F.any_value("n").alias("n"),
        F.any_value("shingles").alias("shingles")).select("first.*", "n", "digest", "shingles"))
    members = connected_components(similar_links(docs, sets, shingle_words, min_percent))
    groups = settle(sets.join(members, sets.doc_id == members.node, "left").select(
        "digest", F.coalesce("component", "doc_id").alias("component_id")))
    return marked.select("doc_id", "n", "digest").join(groups, "digest", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
