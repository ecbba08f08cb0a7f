"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint's Hamming distances to fixed reference fingerprints (pivots)
are its coordinates.  By the triangle inequality two fingerprints within d
bits differ by at most d in every coordinate, so a pair whose largest
coordinate difference exceeds d is discarded without a look at its bits; the
pairs that survive are verified bit by bit.

Which fingerprints meet at all is decided by shared bits: of d + 2 blocks of
bits, two fingerprints within d bits agree on at least two.  A bucket that
holds more than ``BUCKET_ROWS`` distinct fingerprints is split by further
blocks of its free bits, of which close pairs again share one, until few bits
are free; so a bucket is bounded whatever the data, and no pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizspark.llm.common import rows, settle
from bizspark.llm.components import connected_components

HASH_SEED = 42
BUCKET_ROWS = 4096
#: Reference fingerprints: a fixed pseudo-random set, the same in every task.
PIVOTS = np.array([xxhash.xxh64_intdigest(bytes([i]), 7) for i in range(24)], dtype=np.uint64)
_SHINGLES_AT_ONCE = 1 << 15


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of one text: a bit is 1 if it is set in over half the hashes of
    the word shingles, repeats included.  A text without words gives 0."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    hashed, join = xxhash.xxh64_intdigest, b" ".join
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, n, _SHINGLES_AT_ONCE):
        part = words[start:start + _SHINGLES_AT_ONCE + shingle_words - 1]
        grams = zip(*(part[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
        hashes = np.array([hashed(join(g), HASH_SEED) for g in grams], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits((2 * ones > n).astype(np.uint8), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed long) of every row."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text, shingle_words) for text, in rows([batch], "text")]
            yield pa.record_batch({"doc_id": batch.column("doc_id"),
                                   "bits": pa.array(np.array(prints, dtype=np.uint64).view(np.int64))})

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")) \
        .mapInArrow(run, "doc_id long, bits long")


def _mask(bits: Iterable[int]) -> int:
    """Signed 64-bit mask of the given bit positions."""
    value = sum(1 << b for b in bits)
    return value - (1 << 64) if value >> 63 else value


def _first_masks(max_bits: int) -> list[int]:
    blocks = np.array_split(np.arange(64), max_bits + 2)
    return [_mask(map(int, np.concatenate(pair))) for pair in combinations(blocks, 2)]


def _finer_masks(mask: int, max_bits: int) -> list[int]:
    free = [b for b in range(64) if not mask >> b & 1]
    return [mask | _mask(map(int, block)) for block in np.array_split(free, max_bits + 1)]


def _buckets(prints: DataFrame, max_bits: int) -> DataFrame:
    """Every distinct fingerprint in the buckets where close ones meet it."""
    spark, masks, done = prints.sparkSession, _first_masks(max_bits), []
    level = prints.select("doc_id", "bits", F.explode(F.array(*map(F.lit, masks))).alias("mask"))
    while True:
        level = level.withColumn("shared", F.col("bits").bitwiseAND(F.col("mask")))
        sizes = settle(level.groupBy("mask", "shared").agg(F.count("*").alias("n")).filter("n > 1"))
        level = level.join(sizes, ["mask", "shared"])
        # With so few free bits a bucket of distinct values is small by itself.
        bounded = (F.col("n") <= BUCKET_ROWS) | (F.bit_count("mask") >= 64 - 12)
        done.append(level.filter(bounded).drop("n"))
        large = [r.mask for r in sizes.filter(~bounded).select("mask").distinct().collect()]
        if not large:
            return reduce(DataFrame.union, done)
        finer = spark.createDataFrame([(m, _finer_masks(m, max_bits)) for m in large],
                                      "mask long, finer array<long>")
        level = level.filter(~bounded).join(F.broadcast(finer), "mask").select(
            "doc_id", "bits", F.explode("finer").alias("mask"))


def _links(docs: np.ndarray, bits: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect the close fingerprints of one bucket.

    Members are taken up one at a time and compared with those that no link
    has reached yet, so a dense bucket gives one link a member, not all pairs."""
    table = np.bitwise_count(bits[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    left = np.arange(len(bits))
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            one = queue.pop()
            near = (np.abs(table[left] - table[one]).max(axis=1) <= max_bits).nonzero()[0]
            near = near[np.bitwise_count(bits[left[near]] ^ bits[one]) <= max_bits]
            if len(near):
                found = left[near]
                left = np.delete(left, near)
                queue.extend(found)
                yield from ((int(docs[one]), int(docs[other])) for other in found)


def close_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints within ``max_bits``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(docs, bits):
            pairs = list(_links(np.array(docs), np.array(bits).view(np.uint64), max_bits))
            return pa.record_batch([pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], ["a", "b"])

        key, docs, bits = None, [], []
        for mask, shared, doc, value in rows(batches, "mask", "shared", "doc_id", "bits"):
            if (mask, shared) != key:
                if len(docs) > 1:
                    yield linked(docs, bits)
                key, docs, bits = (mask, shared), [], []
            docs.append(doc)
            bits.append(value)
        if len(docs) > 1:
            yield linked(docs, bits)

    return (_buckets(prints, max_bits).repartition("mask", "shared")
            .sortWithinPartitions("mask", "shared", "bits")
            .select("mask", "shared", "doc_id", "bits").mapInArrow(run, "a long, b long"))


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest id that links of at most ``max_bits`` differing bits reach.
    Null and word-free texts have fingerprint zero and link like any other.
    Repeated rows stay repeated.  A row without an id keeps a null id and
    gets the group of the documents with its fingerprint, or null if there
    are none.  Other columns are not carried; an empty table gives no rows."""
    marked = settle(fingerprints(docs, id_col, text_col, shingle_words))
    # One node for each distinct fingerprint, named by its smallest document.
    prints = settle(marked.filter("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("doc_id")))
    members = connected_components(close_links(prints, max_bits))
    groups = settle(prints.join(members, prints.doc_id == members.node, "left").select(
        "bits", F.coalesce("component", "doc_id").alias("component_id")))
    return marked.join(groups, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
               max_bits: int = 3) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest id,
    with all its columns.  Rows without an id stay, and so do repeated rows of
    the document that is kept."""
    groups = simhash_groups(docs, id_col, text_col, shingle_words, max_bits)
    others = settle(groups.filter("component_id != doc_id").select("doc_id"))
    return docs.join(others, docs[id_col] == others["doc_id"], "left_anti")
