"""Mixing sources to target weights by iterative proportional fitting.

The token counts of every combination of source, language and topic are
scaled to the target shares of each column in turn (raking) until all hold.
The fitted counts over the present ones tell how often a document is expected
in the mix.  It stands there as often as the whole part says, and once more
with the rest as probability: the expected mix meets every target, and its
size does not depend on how rare the rarest combination is.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizspark.llm.common import broadcast_if_small, settle

#: Topics by their first matching pattern; a text that matches none is general.
TOPIC_PATTERNS = {
    "software": "(?i)license|apache|source code|api[_ ]key|token =",
    "contacts": "[\\w.]@\\w+\\.\\w|\\+\\d\\d[ \\d]{6}|\\(\\d{3}\\) ?\\d{3}",
    "figures": "\\d[^\\d\\n]{1,40}\\d[^\\d\\n]{1,40}\\d",
}


def topic_of(text: Column, patterns: Mapping[str, str] | None = None) -> Column:
    cases = [F.when(text.rlike(p), F.lit(name)) for name, p in (patterns or TOPIC_PATTERNS).items()]
    return F.coalesce(*cases, F.lit("general"))


def token_count(text: Column) -> Column:
    """Words, digits and runs of signs, the pieces that tokenizers start from."""
    return F.coalesce(F.regexp_count(text, F.lit("\\p{L}++|\\p{N}|[^\\s\\p{L}\\p{N}]++")), F.lit(0)).cast("long")


def tempered_shares(cells: DataFrame, column: str, exponent: float) -> DataFrame:
    """Target shares that flatten the present ones: proportional to their
    power ``exponent`` (1 keeps them, 0 makes all values equal)."""
    return cells.groupBy(F.col(column).alias("value")).agg(
        F.pow(F.sum("mass"), F.lit(exponent)).alias("share"))


def rake(cells: DataFrame, targets: Mapping[str, DataFrame], tolerance: float = 1e-3,
         max_rounds: int = 50) -> DataFrame:
    """Add ``fitted`` to ``cells`` (one row for each combination, with its
    ``mass``): masses whose shares by each column agree with its target.

    A target is a table of ``value`` and ``share`` (any scale).  Values that a
    target does not name, or gives no share, are fitted to zero.  Ends when
    no share is off by more than ``tolerance``, or after ``max_rounds`` when
    the targets contradict each other."""
    total = cells.agg(F.sum("mass")).first()[0] or 0
    goals = {}
    for column, table in targets.items():
        table = settle(table.filter("share > 0").groupBy("value").agg(F.sum("share").alias("share")))
        present = table.join(cells.select(F.col(column).alias("value")).distinct(), "value", "left_semi")
        share = present.agg(F.sum("share")).first()[0] or 1
        goals[column] = settle(present.select("value", (F.col("share") * total / share).alias("goal")))
    fitted = cells.withColumn("fitted", F.col("mass").cast("double"))
    for _ in range(max_rounds):
        off = []
        for column, goal in goals.items():
            now = fitted.groupBy(F.col(column).alias("value")).agg(F.sum("fitted").alias("now"))
            factor = now.join(goal, "value", "left").select(
                F.col("value").alias(column), F.when(F.col("now") > 0, F.coalesce("goal", F.lit(0)) / F.col("now"))
                .otherwise(0).alias("factor"))
            fitted = fitted.join(factor, column).withColumn("fitted", F.col("fitted") * F.col("factor")) \
                .withColumnRenamed("factor", f"_off_{column}")
            off.append(f"_off_{column}")
        fitted = settle(fitted)
        worst = fitted.filter("fitted > 0").agg(F.max(F.greatest(
            F.lit(0.0), *(F.abs(F.col(c) - 1) for c in off)))).first()[0] or 0
        fitted = fitted.drop(*off)
        if worst <= tolerance:
            break
    return fitted


def mix_to_targets(docs: DataFrame, columns: Mapping[str, Column], exponents: Mapping[str, float],
                   weight: Column, seed: int = 1, id_col: str = "doc_id", text_col: str = "text",
                   size: float = 1.0) -> DataFrame:
    """Draw documents so that shares by each of ``columns`` meet their targets.

    ``columns`` names the expressions to balance (nulls count as the value
    "unknown"), ``exponents`` how far each is flattened, ``weight`` the size of
    a document, ``size`` the weight of the mix as a multiple of the present one.
    Returns the drawn rows with all their columns and ``_probability``, the
    expected number of copies, which replaces a column of that name: rows of
    rare combinations, where it exceeds 1, are repeated.  Combinations without
    any weight, such as empty texts alone, have no share to balance and stay as
    they are.  The draw depends on id, text and seed alone, so a repeated
    task or row is decided alike.  An empty table gives no rows."""
    keys = [f"key {i}" for i in range(len(columns))]
    marked = docs.select(
        F.struct("*").alias("row"), F.xxhash64(F.lit(seed), id_col, text_col).alias("digest"), weight.alias("weight"),
        *(F.coalesce(expr.cast("string"), F.lit("unknown")).alias(key) for key, expr in zip(keys, columns.values())))
    cells = settle(marked.groupBy(*keys).agg(F.sum("weight").alias("mass")))
    fitted = rake(cells, {key: tempered_shares(cells, key, exponents[name]) for key, name in zip(keys, columns)})
    ratios = settle(fitted.select(*keys, F.when(F.col("mass") > 0, F.col("fitted") / F.col("mass")).otherwise(1)
                                  .alias("ratio")))
    draw = F.pmod("digest", F.lit(1 << 40)) / float(1 << 40)
    expected = F.col("ratio") * size
    copies = (F.floor(expected) + (draw < expected % 1).cast("int")).cast("int")
    return marked.join(broadcast_if_small(ratios), keys).select("row", expected.alias("expected"), copies.alias("copies")) \
        .filter("copies > 0").select("row", "expected", F.explode(F.sequence(F.lit(1), "copies"))) \
        .select(*(F.col("row")[c].alias(c) for c in docs.columns if c != "_probability"), F.col("expected").alias("_probability"))
