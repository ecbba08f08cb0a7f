"""Keyed upsert of batches into a persistent table (MERGE without a table
format): the newest version of a key wins, and a batch applied twice
changes nothing.

Every merge adds its own rows as one part of the table and touches no earlier
part; a reader keeps the latest row of each key.
Because "largest version column wins" is associative and commutative, batches
may be merged one by one, several at a time, out of order, or by several
writers at once, with the same final table.  A part counts from the moment it
is complete, so a failed merge leaves nothing behind that a reader would see.
:func:`compact` joins the parts into one when there are many.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizspark import sinks
from bizspark.operators.versions import latest_version

LOG_SCHEMA = "batch_id string, part string, applied_at timestamp"
COMPACTION_SCHEMA = "replaced string"


def _parts(spark: SparkSession, table: str) -> list[str]:
    """Folders of the complete parts that no compaction has replaced."""
    compactions = sinks.read_appended(spark, os.path.join(table, "_compactions"), COMPACTION_SCHEMA)
    replaced = {r.replaced for r in compactions.collect()}
    return [p for p in sinks.complete_versions(spark, os.path.join(table, "parts")) if os.path.basename(p) not in replaced]


def read_batch_log(spark: SparkSession, table: str) -> DataFrame:
    """Which batch was merged when, one row for each time."""
    return sinks.read_appended(spark, os.path.join(table, "_batches"), LOG_SCHEMA)


def read_current(spark: SparkSession, table: str, key: str, version_col: str) -> DataFrame | None:
    """The latest row of every key, or None for a table without a merge."""
    parts = _parts(spark, table)
    if not parts:
        return None
    rows = [spark.read.parquet(p) for p in parts]
    whole = rows[0]
    for more in rows[1:]:
        whole = whole.unionByName(more)
    return latest_version(whole, key, version_col)


def merge_batches(spark: SparkSession, table: str, batches: DataFrame, batch_col: str,
                  key: str, version_col: str) -> list[str]:
    """Upsert all rows of ``batches`` (tagged by ``batch_col``) and log their
    batch ids, which are returned.

    A batch may come again, whole, in part or with late rows: its known
    versions change nothing and its new ones are merged.  An empty batch
    adds no part."""
    ids = sorted((r[0] for r in batches.select(F.col(batch_col).cast("string")).distinct().collect()), key=str)
    if not ids:
        return []
    part = sinks.new_version(os.path.join(table, "parts"))
    latest_version(batches.drop(batch_col), key, version_col).write.parquet(part)
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    sinks.write_table(spark.createDataFrame([(i, os.path.basename(part), now) for i in ids], LOG_SCHEMA).coalesce(1),
                      os.path.join(table, "_batches"))
    return ids


def compact(spark: SparkSession, table: str, key: str, version_col: str) -> None:
    """Write the current rows as one part that replaces those read for it.

    Parts merged meanwhile stay.  Until the replacement is recorded a reader
    sees old and new parts together, which gives the same rows."""
    old = _parts(spark, table)
    if len(old) < 2:
        return
    rows = read_current(spark, table, key, version_col)
    rows.write.parquet(sinks.new_version(os.path.join(table, "parts")))
    sinks.write_table(spark.createDataFrame([(os.path.basename(p),) for p in old], COMPACTION_SCHEMA).coalesce(1),
                      os.path.join(table, "_compactions"))
