"""Versioned rows: keep the latest loaded version of every key.

A feed that re-delivers rows (a pending version, then a final one, plus
verbatim replays) is reduced with one hash aggregation per key using
``max_by``.  Unlike a ``row_number`` window this needs no sort, and the
partial (map-side) aggregation collapses replays before the shuffle, so a
key that arrives many times costs one row of shuffle per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: str | Sequence[str], version_col: str,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the largest ``version_col``.

    Rows that tie on (key, version) must be identical (replays); any of them
    is then the answer.  ``columns`` limits the carried payload (column
    pruning reaches the scan); by default all columns are kept, in order.
    Shuffles: one, by key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = list(columns) if columns is not None else df.columns
    payload = [c for c in cols if c not in keys]
    if version_col not in payload and version_col not in keys:
        payload.append(version_col)
    picked = (df.groupBy(*keys)
              .agg(F.max_by(F.struct(*[F.col(c) for c in payload]), F.col(version_col)).alias("_v")))
    out = picked.select(*keys, *[F.col("_v")[c].alias(c) for c in payload])
    return out.select(*[c for c in cols if c in out.columns] +
                      [c for c in out.columns if c not in cols])


def dedupe_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Drop repeated exports: rows equal in ``key`` are copies, keep one.

    ``dropDuplicates`` on the key plans as a hash aggregate with ``first``
    per column, so duplicates are merged map-side before the shuffle.
    """
    return df.dropDuplicates(list(key))
