"""Recency / frequency / monetary scoring and segmentation.

Percent ranks are global over all scored customers, computed by
:mod:`bizspark.operators.globalrank` without a single-partition window.
Scores map a percent rank to 1-4 and the segment is the first pattern that
matches the three-digit code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizspark.functions.tsql import like_brackets
from bizspark.operators.globalrank import percent_ranks

# Segment rules, in the order they are tried: (pattern on the code r f m, name).
# Patterns use T-SQL LIKE bracket classes; codes matching none are 'unknown'.
SEGMENT_RULES = [
    ("111", "Best Customers"),
    ("[3-4][3-4][1-4]", "Lost Bad Customers"),
    ("[3-4]2[1-4]", "Lost Customers"),
    ("21[1-4]", "Almost Lost"),
    ("11[2-4]", "Loyal Customers"),
    ("[1-2][1-3]1", "Big Spenders"),
    ("14[1-4]", "New Customers"),
    ("[3-4]1[1-4]", "Hibernating"),
    ("[1-2][2-3][2-4]", "Potential Loyalists"),
]
UNKNOWN_SEGMENT = "unknown"

# Score thresholds on a percent rank: > 0.75 -> 4, > 0.5 -> 3, > 0.25 -> 2, else 1.
SCORE_THRESHOLDS = [(0.75, 4), (0.5, 3), (0.25, 2)]


def score(rank: Column) -> Column:
    expr = None
    for bound, value in SCORE_THRESHOLDS:
        expr = F.when(rank > bound, value) if expr is None else expr.when(rank > bound, value)
    return expr.otherwise(1).cast("int")


def segment(code: Column) -> Column:
    expr = None
    for pattern, name in SEGMENT_RULES:
        cond = like_brackets(code, pattern)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(UNKNOWN_SEGMENT)


def rfm_scores(per_entity: DataFrame, recency: str = "recency", frequency: str = "frequency",
               monetary: str = "monetary") -> DataFrame:
    """Add r/f/m percent ranks, 1-4 scores and segment to one row per entity.

    Recency ranks ascending (most recent first), frequency and monetary
    descending; nulls sort last in descending order.

    One range shuffle ranks all three measures.
    """
    df = percent_ranks(per_entity, {"r_rank": (recency, F.asc), "f_rank": (frequency, F.desc_nulls_last),
                                    "m_rank": (monetary, F.desc_nulls_last)})
    df = df.withColumn("r_score", score(F.col("r_rank"))) \
        .withColumn("f_score", score(F.col("f_rank"))) \
        .withColumn("m_score", score(F.col("m_rank")))
    code = F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                    F.col("m_score").cast("string"))
    return df.withColumn("segment", segment(code))


def segment_shares(scored: DataFrame) -> DataFrame:
    """Customers and share per segment (shares sum to 1)."""
    total = scored.select(F.count(F.lit(1))).scalar()
    return scored.groupBy("segment").agg(F.count(F.lit(1)).alias("num_users")) \
        .withColumn("pct", F.col("num_users").cast("double") / total)
