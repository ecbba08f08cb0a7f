"""Token ids of a corpus as flat binary files, in document order.

A shard is three flat files: ``.ids`` (unsigned integers of 16 bits, or 32 if
the vocabulary needs them), ``.offsets`` (64-bit: where each document begins
in the shard, and the shard's end) and ``.docs`` (64-bit document ids).  The
``shards`` table lists them; a shard's place in the whole corpus is the sum
of the shards before it.  Readers map the files into memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizspark.llm.common import load_tokenizer, open_fs, rows, write_then_publish
from bizspark.llm.words import shared_codes

#: Stands for a missing document id in the ``.docs`` files.
NO_ID = -(1 << 63)


def library_words(vocabulary: str) -> Callable[[list[str]], Iterator[list[int]]]:
    """Encodes lists of words in one call each: in a vocabulary that marks
    word ends, the marked tokens tell the words' ids apart."""
    tokenizer = load_tokenizer(vocabulary)
    ends = {i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")}

    def encode(words: list[str]) -> Iterator[list[int]]:
        joined, = tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)
        word: list[int] = []
        for i in joined.ids:
            word.append(i)
            if i in ends:
                yield word
                word = []

    return encode


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, append ``end_id``, and write shards in
    ascending order of document ids.

    Null texts count as empty and hold the end id alone.  Documents without
    an id come first; rows with the same id stand next to each other, ordered
    by text.  An empty table writes an empty list of shards."""
    with open(tokenizer_file, encoding="utf-8") as f:
        content = f.read()
    vocabulary = docs.sparkSession.sparkContext.broadcast(content)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = shared_codes(vocabulary.value, library_words)
        width = 2 if max(codes.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        task = TaskContext.get()
        fs, base = open_fs(f"{folder}/shard-{task.partitionId():06d}")
        ids, lengths = [], []

        def write_ids(out):
            for doc_id, text in rows(batches, "doc_id", "text"):
                encoded = np.frombuffer(codes.encode(text), "<u4")
                ids.append(NO_ID if doc_id is None else doc_id)
                lengths.append(len(encoded) + 1)
                out.write(np.append(encoded, end_id).astype(f"<u{width}").tobytes())

        attempt = task.taskAttemptId()
        write_then_publish(fs, f"{base}.ids", attempt, write_ids)
        offsets = np.cumsum([0, *lengths], dtype="<i8")
        write_then_publish(fs, f"{base}.offsets", attempt, lambda out: out.write(offsets.tobytes()))
        write_then_publish(fs, f"{base}.docs", attempt, lambda out: out.write(np.array(ids, "<i8").tobytes()))
        if ids:
            yield pa.record_batch({"shard": [task.partitionId()], "width": [width], "n_docs": [len(ids)],
                                   "n_tokens": [int(offsets[-1])]})

    (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
     .mapInArrow(run, "shard long, width long, n_docs long, n_tokens long")
     .write.parquet(f"{folder}/shards"))


def _mapped(path: str, dtype: str) -> np.ndarray:
    """A flat file as an array: mapped into memory where the file system
    allows it, else read."""
    fs, inner = open_fs(path)
    if not fs.get_file_info(inner).size:
        return np.empty(0, dtype)
    if isinstance(fs, pafs.LocalFileSystem):
        return np.memmap(inner, dtype=dtype, mode="r")
    with fs.open_input_file(inner) as f:
        return np.frombuffer(f.read(), dtype)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a folder of shards: ``doc_id``, ``start`` (token ids of all
    documents before it) and ``ids`` (little-endian unsigned 32-bit)."""
    shards = spark.read.parquet(f"{folder}/shards")
    n_shards = max(1, shards.count())
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = shards.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, width, base in rows(batches, "shard", "width", "base"):
            path = f"{folder}/shard-{shard:06d}"
            ids, starts = _mapped(f"{path}.ids", f"<u{width}"), _mapped(f"{path}.offsets", "<i8")
            docs = _mapped(f"{path}.docs", "<i8")
            for first in range(0, len(docs), 512):
                bounds = starts[first:first + 513]
                part = docs[first:first + 512]
                yield pa.record_batch({
                    "doc_id": pa.array(part, mask=part == NO_ID), "start": pa.array(base + bounds[:-1]),
                    "ids": pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(bounds, bounds[1:])],
                                    pa.binary())})

    return placed.repartition(n_shards).mapInArrow(run, "doc_id long, start long, ids binary")
