"""Token counts of texts by the whole-token shortcut.

Most words of a corpus are tokens by themselves.  Before the job starts, each
string of the vocabulary is encoded once; those that come out as one token
form a set.  A pre-token in that set counts one without any merging, and only
the rest are merged, once for each word a task meets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bizspark.llm.common import load_tokenizer, rows
from bizspark.llm.words import PLAIN, REMEMBERED

#: How the vocabulary cuts texts into pre-tokens.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_OTHER = regex.compile(f"[^{PLAIN}]")
#: A space that does not simply stand between two words.
_LOOSE_SPACE = regex.compile(r" \s|\s |^ | $")


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Vocabulary strings that encode, alone, as exactly one token."""
    texts = [tokenizer.decode([i]) for i in range(tokenizer.get_vocab_size(with_added_tokens=False))]
    texts = [t for t in texts if t and "�" not in t]
    encoded = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return frozenset(t for t, e in zip(texts, encoded) if len(e.ids) == 1)


class TokenCounter:
    """Counts tokens text by text, with a bounded memory of words."""

    def __init__(self, tokenizer: Tokenizer, whole: frozenset[str]) -> None:
        self.tokenizer, self.whole = tokenizer, whole
        self.after_space: dict[str, int] = {}
        specials = [regex.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(specials) if specials else "(?!)")

    def _count_pieces(self, cut: list[list[str]]) -> list[int]:
        """Tokens of each list of pre-tokens."""
        rest = list({p for pieces in cut for p in pieces if p not in self.whole})
        merged = dict(zip(rest, (len(e.ids) for e in self.tokenizer.encode_batch_fast(
            rest, add_special_tokens=False))))
        return [sum(merged.get(p, 1) for p in pieces) for pieces in cut]

    def _count_part(self, part: str) -> int:
        if not part.isascii() and _OTHER.search(part):
            cut = self.tokenizer.pre_tokenizer.pre_tokenize_str(part)
            return self._count_pieces([[part[a:b] for _, (a, b) in cut]])[0]
        if _LOOSE_SPACE.search(part):
            return self._count_pieces([PRE_TOKEN.findall(part)])[0]
        # Pre-tokens never reach across a single space, so words count apart.
        first, *words = part.split(" ")
        unknown = set(words).difference(self.after_space)
        if unknown:
            if len(self.after_space) > REMEMBERED:
                self.after_space.clear()
                unknown = set(words)
            unknown = list(unknown)
            self.after_space.update(zip(unknown, self._count_pieces(
                [PRE_TOKEN.findall(" " + w) for w in unknown])))
        return (self._count_pieces([PRE_TOKEN.findall(first)])[0]
                + sum(map(self.after_space.__getitem__, words)))

    def count(self, text: str | None) -> int:
        """Tokens of ``text``; special strings inside it count one each."""
        if not text:
            return 0
        parts = self.special.split(text)
        return len(parts) - 1 + sum(self._count_part(p) for p in parts if p)


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 512) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of every row.

    Whole texts are counted, without begin or end tokens.  A null text counts
    as empty; repeated rows stay repeated; other columns are not carried."""
    with open(tokenizer_file, encoding="utf-8") as f:
        content = f.read()
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((content, whole_tokens(Tokenizer.from_str(content))))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content, whole = shared.value
        counter = TokenCounter(load_tokenizer(content), whole)
        for batch in batches:
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_bytes": batch.column("n_bytes"),
                "n_tokens": pa.array([counter.count(text) for text, in rows([batch], "text")], pa.int64())})

    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
    ).mapInArrow(run, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
