"""Session helpers: building a session, and where jobs keep their outputs.

Jobs that write tables take an output folder as an argument.  The query
functions of :mod:`bizspark.plans` (signature ``(spark, source_dir)``) find it
from the session: ``spark.bizspark.output.dir`` when set, otherwise a
``bizspark`` folder beneath ``spark.sql.warehouse.dir`` - the location the
cluster already uses for managed tables.  Lineage is cut with
``DataFrame.checkpoint()`` into ``spark.checkpoint.dir`` as configured for
the cluster; a default is set only when the session has none (local runs).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.bizspark.output.dir"


def build_session(master: str = "local[*]", app_name: str = "bizspark",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session configured the way the jobs expect (UTC, AQE on, no UI)."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC: every day, month and year in the
    analyses is a UTC calendar value."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def output_dir(spark: SparkSession) -> str:
    """Folder under which jobs write their tables."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    return os.path.join(_strip_scheme(warehouse), "bizspark")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; one beneath the output folder is set
    only when the cluster names none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or os.path.join(output_dir(spark), "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage, as a table in the shared
    checkpoint folder, so that a lost executor costs no recomputation.  Unlike
    a checkpoint, a table tells Spark its true size for the joins to come."""
    folder = f"{ensure_checkpoint_dir(df.sparkSession)}/settled-{new_run_id()}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
