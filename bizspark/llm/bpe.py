"""BPE encoding and decoding with a segment tree over adjacent pair ranks.

The leaves of the tree hold the merge rank of each adjacent pair of a word's
symbols, its root the leftmost pair of lowest rank.  Applying that merge
changes at most three leaves, each updated in logarithmic time, until no pair
can be merged.  A word of any length costs n log n steps.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from bizspark.llm.common import load_tokenizer, rows
from bizspark.llm.words import WordCodes

_NO_MERGE = 1 << 62


class MergeTable:
    """Symbols and ranked merges of a byte-level BPE vocabulary file."""

    def __init__(self, tokenizer_json: str) -> None:
        model = json.loads(tokenizer_json)["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"] or ""
        # The library shows bytes as printable characters; ask it which.
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        shown = {}
        for c in map(chr, (*range(0x80), *range(0xA0, 0x800, 0x40), *range(0x80, 0xC0),
                           *range(0x800, 0x10000, 0x800), *range(0x10000, 0x110000, 0x10000))):
            if not 0xD800 <= ord(c) < 0xE000:
                shown.update(zip(c.encode(), byte_level.pre_tokenize_str(c)[0][0]))
        self.inner = {b: vocab[s] for b, s in shown.items()}
        self.last = {b: vocab[s + end] for b, s in shown.items()}
        self.merges = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocab[a], vocab[b]] = (rank, vocab[a + b])

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one pre-token."""
        raw = word.encode()
        ids = [self.inner[b] for b in raw]
        ids[-1] = self.last[raw[-1]]
        n = len(ids)
        if n == 1:
            return ids
        merges = self.merges
        size = 1 << (n - 1).bit_length()
        # A leaf holds rank * n + position, so equal ranks merge leftmost first.
        tree = [_NO_MERGE] * (2 * size)
        for i in range(n - 1):
            found = merges.get((ids[i], ids[i + 1]))
            if found:
                tree[size + i] = found[0] * n + i
        for node in range(size - 1, 0, -1):
            a, b = tree[2 * node], tree[2 * node + 1]
            tree[node] = a if a < b else b
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while tree[1] != _NO_MERGE:
            i = tree[1] % n
            gone = after[i]
            ids[i] = merges[ids[i], ids[gone]][1]
            ids[gone] = -1
            following = after[i] = after[gone]
            changed = [(gone, None), (i, None)]
            if following < n:
                before[following] = i
                changed[1] = (i, merges.get((ids[i], ids[following])))
            if before[i] >= 0:
                changed.append((before[i], merges.get((ids[before[i]], ids[i]))))
            for leaf, found in changed:
                value = found[0] * n + leaf if found else _NO_MERGE
                node = size + leaf
                if tree[node] == value:
                    continue
                tree[node] = value
                while node > 1:
                    other = tree[node ^ 1]
                    if other < value:
                        value = other
                    node >>= 1
                    if tree[node] == value:
                        break
                    tree[node] = value
        return [i for i in ids if i >= 0]


def merged_words(vocabulary: str) -> Callable[[Iterable[str]], Iterator[list[int]]]:
    """Encodes words by the merges of a vocabulary file's content."""
    table = MergeTable(vocabulary)
    return lambda words: map(table.encode_word, words)


def encode(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``token_ids`` of every whole text.

    Special strings inside a text become their special ids; no begin or end
    token is added, nothing is truncated.  A null or empty text has no ids.
    Repeated rows stay repeated, other columns are not carried."""
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Encoding and decoding run in Python workers side by side: words are
        # forgotten after each task, so that not all of them hold many.
        codes = WordCodes(load_tokenizer(vocabulary.value), merged_words(vocabulary.value))
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                encoded = [codes.encode(text) for text, in rows([part], "text")]
                ends = np.cumsum([0, *(len(e) // 4 for e in encoded)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(encoded), dtype="<i4"))
                yield pa.record_batch({"doc_id": part.column("doc_id"), "token_ids": ids})

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")) \
        .mapInArrow(run, "doc_id long, token_ids array<int>")


def decode(encoded: DataFrame, tokenizer_file: str, ids_col: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the text of each row's token ids, to the columns.

    The vocabulary has no decoder of its own: tokens are joined by a space,
    special tokens included, word-end marks kept.  Null ids give a null text,
    no ids an empty one.  A column of the name ``decoded`` is replaced."""
    with open(tokenizer_file, encoding="utf-8") as f:
        content = json.load(f)
    names = dict(zip(content["model"]["vocab"].values(), content["model"]["vocab"]))
    names.update((t["id"], t["content"]) for t in content["added_tokens"])
    tokens = encoded.sparkSession.sparkContext.broadcast([names.get(i, "") for i in range(max(names) + 1)])

    @F.pandas_udf("string")
    def text_of(ids):
        name = tokens.value.__getitem__
        return ids.map(lambda x: None if x is None else " ".join(map(name, x.tolist())))

    return encoded.withColumn("decoded", text_of(ids_col))
