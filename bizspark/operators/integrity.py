"""Referential-integrity checks between a child and a parent table.

Foreign keys are not enforced by parquet tables, so they are measured: per
relationship, child rows with a key, orphan rows and keys, and duplicated
parent keys (a parent key must be unique for the relationship to hold).
Both sides are first reduced to (key, count), so each check shuffles one row
per distinct key per map task, never the raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fk_check(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str,
             relationship: str) -> DataFrame:
    """One row: relationship, child_rows, orphan_rows, orphan_keys, parent_duplicate_keys.

    Null child keys are not counted and are never orphans.
    """
    c = child.filter(F.col(child_key).isNotNull()) \
        .groupBy(F.col(child_key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    p = parent.filter(F.col(parent_key).isNotNull()) \
        .groupBy(F.col(parent_key).alias("_k")).agg(F.count(F.lit(1)).alias("_pn"))
    joined = c.join(p, "_k", "full")
    return joined.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("_pn").isNull(), F.col("_n"))), F.lit(0)).cast("long")
        .alias("orphan_rows"),
        F.count(F.when(F.col("_pn").isNull() & F.col("_n").isNotNull(), True))
        .cast("long").alias("orphan_keys"),
        F.count(F.when(F.col("_pn") > 1, True)).cast("long").alias("parent_duplicate_keys"),
    ).select(F.lit(relationship).alias("relationship"), "*")
