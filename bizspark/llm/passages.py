"""Repeated passages, removed from all documents but the first.

A passage is repeated if an earlier document, or an earlier place of the same
one, holds the same ``min_words`` words in a row, whatever sentences or lines
they stand in.  Texts are normalised and cut into units, whose digests are
grouped over all documents; the earliest occurrence is kept.

* Lines alone would miss what starts or ends inside them.  So words set the
  borders: every window of ``min_words`` words is named by the smallest hash of
  the short word groups in it, and windows in a row with one name form a unit.
  Copies of a passage have equal units inside, wherever they stand.
* Names are counted first, bare; only units whose name occurs again are
  looked at.  Those of one name and one text need no closer look.  Where texts
  differ, as at the borders of a passage, windows are compared word by word.

What is removed is told by its offsets in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizspark.llm.common import rows, settle
from bizspark.llm.word_hashes import hash_runs, hash_words

_WORD = re.compile(r"\S+")
_PLACE = "doc_id long, mark long, at int, size int, name long, digest long"


class Windows:
    """The windows of ``size`` words of a text, in lower case and with single
    spaces; ``names`` has the name of each, and is empty for shorter texts."""

    def __init__(self, text: str, size: int) -> None:
        self.size, self.text = size, " ".join([*text.lower().split(), ""]).encode("utf-8", "replace")
        words, self.starts, self.ends = hash_words(self.text)
        self.names = np.zeros(0, np.int64)
        if len(words) < size:
            return
        group = max(1, size // 3)
        least = hash_runs(words, group)
        width, wanted = 1, size - group + 1
        while width < wanted:
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        self.names = least.view(np.int64)

    def stretches(self) -> tuple[np.ndarray, np.ndarray]:
        """First window of each stretch, and its number of windows."""
        if not len(self.names):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        first = np.append(0, np.flatnonzero(self.names[1:] != self.names[:-1]) + 1)
        return first, np.diff(np.append(first, len(self.names)))

    def digests(self, first: np.ndarray, count: np.ndarray | int) -> np.ndarray:
        """Digests of the words of ``count`` windows from each ``first``."""
        begins, stops = self.starts[first].tolist(), self.ends[first + count + self.size - 2].tolist()
        return np.array([xxhash.xxh3_64_intdigest(self.text[a:b]) for a, b in zip(begins, stops)], np.uint64).view(np.int64)


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield batch.slice(start, 256)


def _places(docs: DataFrame, min_words: int, units: bool) -> DataFrame:
    """A row for each place in a text: its document (``doc_id`` and ``mark``, the
    hash of its text), first window, number of windows, name and digest.

    Places are all units, or the single windows of those units that begin at
    one of the document's ``unclear`` windows."""
    columns = ["doc_id", "mark", "text", *([] if units else ["unclear"])]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            found = []
            for text, *unclear in rows([part], *columns[2:]):
                windows = Windows(text or "", min_words)
                at, count = windows.stretches()
                if unclear:
                    at = np.flatnonzero(np.repeat(np.isin(at, unclear[0]), count))
                    count = np.ones(len(at), np.int64)
                found.append((at, count, windows.names[at], windows.digests(at, count)))
            of_doc = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
            at, count, names, digests = (np.concatenate(x) for x in zip(*found))
            yield pa.record_batch({
                "doc_id": part.column("doc_id").take(of_doc), "mark": part.column("mark").take(of_doc),
                "at": pa.array(at.astype(np.int32)), "size": pa.array(count.astype(np.int32)),
                "name": pa.array(names), "digest": pa.array(digests)})

    return docs.select(*columns).mapInArrow(run, _PLACE)


def cut_windows(text: str, repeated: Iterable[tuple[int, int, int | None]], min_words: int
                ) -> tuple[str, list[tuple[int, int, int | None]]]:
    """Remove the words of repeated windows.

    ``repeated`` has the first window, the number of windows and the document
    that keeps them.  Returns the text left and (start, end, keeping document)
    of each cut; white space before a cut goes with it, line breaks stay."""
    runs: list[list] = []
    for at, size, kept_in in sorted(repeated, key=lambda r: r[:2]):
        end = at + size + min_words - 1
        if runs and at <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([at, end, kept_in])
    words = [found.span() for found in _WORD.finditer(text)]
    cuts, left, done = [], [], 0
    for first, end, kept_in in runs:
        start, stop = words[first][0], words[end - 1][1]
        while start and text[start - 1] != "\n" and text[start - 1].isspace():
            start -= 1
        cuts.append((start, stop, kept_in))
        left.append(text[done:start])
        done = stop
    return "".join([*left, text[done:]]), cuts


def drop_repeated_passages(docs: DataFrame, min_words: int = 30, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """Every document with repeated passages removed from its text.

    Returns the columns of ``docs`` and ``removed`` (start, end and ``kept_in``
    of each cut, in code points of the original text), which replaces a column
    of that name.  Null texts stay null.  Rows equal in id and text are one
    document and keep the same text.  Documents without an id come first in
    rank.  An empty table gives no rows."""
    names = [c for c in docs.columns if c != "removed"]
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       F.xxhash64(text_col).alias("mark"), F.struct(*(c for c in names if c != text_col)).alias("row"))
    place = F.struct("doc_id", "mark", "at")
    # A window that overlaps its own first occurrence is part of what is kept.
    later = ~(F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("mark") == F.col("first.mark"))
              & (F.col("at") < F.col("first.at") + min_words))
    window = F.struct("at", "size", F.col("first.doc_id").alias("kept_in"))

    def of_documents(found: DataFrame, *columns) -> DataFrame:
        return settle(found.groupBy(F.col("doc_id").alias("in_doc"), F.col("mark").alias("in_mark")).agg(*columns))

    def with_texts(found: DataFrame, how: str) -> DataFrame:
        return docs.join(found, F.col("doc_id").eqNullSafe(F.col("in_doc")) & (F.col("mark") == F.col("in_mark")), how)

    # Settled on their own, so that Spark can split the rows of a hot passage.
    # A long unit says the same over and over, and can repeat itself.
    units = settle(_places(docs, min_words, units=True))
    often = settle(units.groupBy("name").agg(F.sum(F.expr(f"if(size > {min_words}, 2, 1)")).alias("n"))
                   .filter("n > 1").select("name"))
    again = settle(units.join(often, "name"))
    shared = settle(again.groupBy("name").agg(
        F.min(place).alias("first"), F.max("size").alias("longest"), (F.min("digest") == F.max("digest")).alias("equal"))
        .select("name", "first", F.expr(f"equal and longest <= {min_words}").alias("equal")))
    met = settle(again.join(shared, "name").filter(~F.col("equal") | later)
                 .select("doc_id", "mark", "at", "size", "first", "equal"))
    unclear = of_documents(met.filter("not equal"), F.collect_set("at").alias("unclear"))
    singles = settle(_places(with_texts(unclear, "inner"), min_words, units=False))
    kept = settle(singles.groupBy("name", "digest").agg(F.min(place).alias("first"), F.count("*").alias("n"))
                  .filter("n > 1").select("name", "digest", "first"))
    repeats = of_documents(
        met.filter("equal").select("doc_id", "mark", window.alias("window")).union(
            singles.join(kept, ["name", "digest"]).filter(later).select("doc_id", "mark", window.alias("window"))),
        F.collect_set("window").alias("repeated"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kept_in", pa.int64())]))
        for part in _slices(batches):
            texts, removed = [], []
            for text, repeated in rows([part], "text", "repeated"):
                cuts = []
                if repeated:
                    text, cuts = cut_windows(text, [(r["at"], r["size"], r["kept_in"]) for r in repeated], min_words)
                texts.append(text)
                removed.append([{"start": a, "end": b, "kept_in": d} for a, b, d in cuts])
            yield pa.record_batch({"row": part.column("row"), "left": pa.array(texts, pa.string()),
                                   "removed": pa.array(removed, cut_type)})

    cut = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
                        T.StructField("kept_in", T.LongType())])
    schema = T.StructType([docs.schema["row"], T.StructField("left", T.StringType()),
                           T.StructField("removed", T.ArrayType(cut))])
    cleaned = with_texts(repeats, "left").select("row", "text", "repeated").mapInArrow(run, schema)
    return cleaned.select(*(F.col("left").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in names), "removed")
