"""Document quality by line-first cleaning, in built-in column functions only.

Each line is judged by itself: by its punctuation, by its look of a menu, by
stock phrases.  Lines that fail are removed; a document that loses too much
of its text with them is rejected.  Two counts over the whole text (too few
words, too many repeated word windows) reject a document beforehand.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space separates words.
SPACE = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Marks that prose uses sparingly; more than one for every third word fails a line.
LOUD_MARKS = "#*$%&|<>{}[]~^=_\\!?"
#: What separates the entries of a menu.
MENU_MARKS = "|>»›•·"
#: Phrases of notices that pages and files repeat.
STOCK_PHRASES = ("all rights reserved", "terms of use", "terms of service", "privacy policy",
                 "cookie policy", "accept cookies", "enable javascript", "lorem ipsum",
                 "released under the", "licensed under the", "sign up for our newsletter")
STOCK_LINE_WORDS = 30
WINDOW = 5


def _count(text: Column, marks: str) -> Column:
    """How many characters of ``text`` are among ``marks``."""
    others = "[^" + "".join("\\" + m if m.isascii() else m for m in marks) + "]+"
    return F.length(F.regexp_replace(text, others, ""))


def _has_stock_phrase(lower_text: Column) -> Column:
    return reduce(Column.__or__, (F.contains(lower_text, F.lit(p)) for p in STOCK_PHRASES))


def line_passes(line: Column) -> Column:
    """Verdict on one line; blank lines pass."""
    words = _count(line, " ") + 1
    loud = _count(line, LOUD_MARKS) * 3 > words + 3
    menu = (_count(line, MENU_MARKS) >= 3) & (_count(line, MENU_MARKS) * 4 >= words)
    stock = F.lower(line).rlike("|".join(STOCK_PHRASES)) & (words <= STOCK_LINE_WORDS)
    return ~(loud | menu | stock)


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: the words inside windows that occur twice or
    more.  Only texts with a repeated window are sorted to find them."""
    docs = docs.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    docs = docs.withColumn("_windows", F.slice(
        F.transform("_hashes", lambda h, i: F.xxhash64(h, *(F.get("_hashes", i + k) for k in range(1, WINDOW)))),
        1, F.greatest(F.size("_hashes") - WINDOW + 1, F.lit(0))))
    docs = docs.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    twice = F.filter("_sorted", lambda w, k: F.coalesce(
        (F.get("_sorted", k - 1)["h"] == w["h"]) | (F.get("_sorted", k + 1)["h"] == w["h"]),
        F.get("_sorted", k - 1)["h"] == w["h"], F.get("_sorted", k + 1)["h"] == w["h"], F.lit(False)))
    docs = docs.withColumn("_starts", F.sort_array(F.transform(twice, lambda w: w["i"])))
    covered = F.aggregate(
        F.transform("_starts", lambda s, k: F.least(
            F.lit(WINDOW), F.coalesce(F.get("_starts", k + 1) - s, F.lit(WINDOW)))),
        F.lit(0), lambda total, n: total + n)
    return docs.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 10,
          max_repeat_percent: int = 20, max_lost_percent: int = 50) -> DataFrame:
    """Counts, verdict and cleaned text of every document.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``lost_percent``,
    ``kept`` and ``clean_text`` (the lines that pass).  A null text counts as
    empty: it has no words and is rejected.  Repeated rows are judged each by
    itself; other columns are not carried; an empty table gives no rows."""
    docs = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("_text"))
    docs = docs.withColumn("_words", F.array_remove(F.split("_text", SPACE), "")) \
        .withColumn("_lines", F.split("_text", "\n", -1))
    docs = _repeated_words(docs).withColumn(
        "_worded", F.filter("_lines", lambda x: x.rlike("[^\\x20\\x09-\\x0D]")))
    # Most texts have no mark or phrase that a line could fail by.
    docs = docs.withColumn("_lower", F.lower("_text")).withColumn(
        "_suspect", F.col("_lower").rlike(f"[\\Q{LOUD_MARKS}{MENU_MARKS}\\E]") | _has_stock_phrase(F.col("_lower")))
    docs = docs.withColumn("clean_text", F.when(
        F.col("_suspect"), F.array_join(F.filter("_lines", line_passes), "\n")).otherwise(F.col("_text")))
    solid = lambda text: F.length(F.regexp_replace(text, SPACE, ""))
    docs = docs.withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
    lost = F.when(F.col("_suspect"), 100 * (F.col("word_chars") - solid(F.col("clean_text")))
                  / F.greatest("word_chars", F.lit(1))).otherwise(0.0)
    n_words = F.size("_words").cast("long")
    failed = (n_words < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * n_words)
    # A filter on the verdict must not copy all these rules into itself, which
    # Spark avoids for columns that it may not evaluate twice.
    once = F.monotonically_increasing_id() >= 0
    return docs.select(
        "doc_id", n_words.alias("n_words"), "word_chars",
        _count(F.col("_text"), SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("_worded") - F.size(F.array_distinct("_worded"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words", failed.alias("base_failed"), lost.alias("lost_percent"),
        (~failed & (lost <= max_lost_percent) & once).alias("kept"), "clean_text")


def keep_clean(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that :func:`judge` keeps, with the columns they came with
    and their text reduced to the lines that pass."""
    rest = [c for c in docs.columns if c != text_col]
    judged = judge(docs.withColumn("_row", F.struct(*rest)), "_row", text_col)
    return judged.filter("kept").select("doc_id.*", F.col("clean_text").alias(text_col)).select(*docs.columns)
