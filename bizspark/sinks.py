"""Writing results: versioned tables, CSV copies, append-only audit logs.

A table is a folder of versions.  Every run writes a version of its own, so
results that an earlier run returned stay readable and runs at the same time do
not meet; :func:`read_newest` finds the current one, :func:`read_appended` reads
a log, which is all of them.
"""

from __future__ import annotations

import datetime as _dt
import os
from collections.abc import Mapping, Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizspark.session import new_run_id


def _matches(spark: SparkSession, pattern: str) -> list[JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return [s.getPath() for s in fs.globStatus(path) or []]


def path_exists(spark: SparkSession, path: str) -> bool:
    return bool(_matches(spark, path))


def new_version(path: str) -> str:
    """A folder for the next version of a table; names sort by time."""
    now = _dt.datetime.now(_dt.timezone.utc)
    return os.path.join(path, f"{now:%Y%m%dT%H%M%S%f}-{new_run_id()}")


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a new version of the table at ``path`` and read it back, so that
    later steps start from the stored rows."""
    version = new_version(path)
    df.write.partitionBy(*partition_by).parquet(version)
    return df.sparkSession.read.parquet(version)


def complete_versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of the versions that were written to their end, oldest first."""
    return sorted(p.getParent().toString() for p in _matches(spark, os.path.join(path, "*", "_SUCCESS")))


def read_newest(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of a table."""
    return spark.read.parquet(complete_versions(spark, path)[-1])


def read_appended(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """All complete versions together, for tables to which every run adds rows.

    Each writer has a folder of its own, so that any number may write at the
    same time; a table that nobody has written yet is empty."""
    found = complete_versions(spark, path)
    return spark.read.schema(schema).parquet(*found) if found else spark.createDataFrame([], schema)


def write_csv(df: DataFrame, path: str) -> str:
    """CSV copy with a header line, as a new version; returns its folder."""
    version = new_version(path)
    df.write.option("header", True).csv(version)
    return version


AUDIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("job", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.LongType()),
])


def log_stage(spark: SparkSession, path: str, run_id: str, job: str, stage: str,
              metrics: Mapping[str, int | None] | None = None) -> None:
    """Add one row per metric (or one bare row) for a finished stage;
    :func:`read_appended` reads the log."""
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    items = list((metrics or {}).items()) or [("done", None)]
    rows = [(run_id, job, stage, now, k, None if v is None else int(v)) for k, v in items]
    write_table(spark.createDataFrame(rows, AUDIT_SCHEMA).coalesce(1), path)


def observed(df: DataFrame, name: str, **aggs) -> tuple[DataFrame, object]:
    """Attach named metrics computed while ``df`` is written (no extra pass)."""
    from pyspark.sql import Observation
    obs = Observation(name)
    return df.observe(obs, *[a.alias(k) for k, a in aggs.items()]), obs
