"""Structured Streaming jobs over the wallet transaction feed.

Files of the feed arrive over time, in any order of ``loaded_at``.  The jobs
append what arrives and let the newest version win when the table is read:

* ``stream_current_state`` appends every micro-batch, reduced to one version
  per transaction, to the table of versions.
* ``stream_daily_success`` also appends new totals of the days that a
  micro-batch touched.
* ``stream_first_purchase`` also appends the first purchase of the customers
  that a micro-batch touched.

A job may stop at any point.  Spark then repeats the last micro-batch, which
appends versions that the table already holds, and totals that are derived
from the versions alone; neither changes what readers see.  Nothing is ever
rewritten, so no stop can lose rows.  No watermark is used: versions may
arrive months late and still count.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bizspark.operators.versions import latest_version
from bizspark.plans.payment_base import FEED_COLUMNS
from bizspark.sinks import path_exists
from bizspark.sources.tables import PAYMENT_TRANSACTIONS

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def stream_source(spark: SparkSession, path: str) -> str:
    """File streams read folders or globs; a single landed file is turned
    into a glob that matches only itself."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if fs.exists(target) and fs.getFileStatus(target).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def run_stream(changes: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint: str,
               available_now: bool) -> StreamingQuery:
    """Start a stream; with ``available_now``, run it to the end of the input."""
    writer = changes.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    if not available_now:
        return writer.trigger(processingTime="1 minute").start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def stream_current_state(spark: SparkSession, feed_path: str, table_path: str, checkpoint: str,
                         max_files: int | None = None, available_now: bool = True,
                         then: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Maintain the table of versions; ``then(batch, epoch)`` runs after each
    micro-batch has been appended."""
    reader = spark.readStream.schema(PAYMENT_TRANSACTIONS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)

    def append(batch: DataFrame, epoch: int) -> None:
        latest_version(batch, "transaction_id", "loaded_at").write.mode("append").parquet(table_path)
        if then is not None:
            then(batch, epoch)

    return run_stream(reader.parquet(stream_source(spark, feed_path)), append, checkpoint, available_now)


def read_current_state(spark: SparkSession, table_path: str) -> DataFrame:
    """The latest version of every transaction."""
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], PAYMENT_TRANSACTIONS)
    versions = spark.read.schema(PAYMENT_TRANSACTIONS).parquet(table_path)
    return latest_version(versions, "transaction_id", "loaded_at").select(*FEED_COLUMNS)


def _purchases(spark: SparkSession, table_path: str) -> DataFrame:
    """Successful transactions with a time, as they stand now."""
    return read_current_state(spark, table_path).filter(
        (F.col("status_id") == 1) & F.col("transaction_time").isNotNull()) \
        .withColumn("day", F.to_date("transaction_time"))


def _append_changed(batch: DataFrame, epoch: int, table_path: str, key: str, totals: DataFrame,
                    path: str) -> None:
    """Append the totals of every ``key`` that a version of the batch's
    transactions names, old versions included; without purchases left, the
    totals are null."""
    versions = batch.sparkSession.read.schema(PAYMENT_TRANSACTIONS).parquet(table_path)
    touched = versions.join(batch.select("transaction_id").distinct(), "transaction_id", "left_semi") \
        .withColumn("day", F.to_date("transaction_time")).select(key).filter(F.col(key).isNotNull()).distinct()
    touched.join(totals, key, "left").withColumn("epoch", F.lit(epoch).cast("long")) \
        .write.mode("append").parquet(path)


def day_totals(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("day").agg(
        F.count("*").alias("num_trans"), F.count_distinct("customer_id").alias("num_customers"),
        F.sum("charged_amount").alias("total_amount"))


def stream_daily_success(spark: SparkSession, feed_path: str, out_dir: str, checkpoint: str,
                         max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Day totals of successful transactions, maintained from the feed."""
    table = os.path.join(out_dir, "current_state")

    def update_days(batch: DataFrame, epoch: int) -> None:
        _append_changed(batch, epoch, table, "day", day_totals(_purchases(batch.sparkSession, table)),
                        os.path.join(out_dir, "daily_success"))

    return stream_current_state(spark, feed_path, table, checkpoint, max_files, available_now, update_days)


def stream_first_purchase(spark: SparkSession, feed_path: str, out_dir: str, checkpoint: str,
                          max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Customers' first successful purchase, maintained from the feed."""
    table = os.path.join(out_dir, "current_state")

    def update_customers(batch: DataFrame, epoch: int) -> None:
        first = _purchases(batch.sparkSession, table).groupBy("customer_id").agg(F.min("day").alias("day"))
        _append_changed(batch, epoch, table, "customer_id", first,
                        os.path.join(out_dir, "customer_first_purchase"))

    return stream_current_state(spark, feed_path, table, checkpoint, max_files, available_now, update_customers)


def read_daily_success(spark: SparkSession, out_dir: str) -> DataFrame:
    path = os.path.join(out_dir, "daily_success")
    if not path_exists(spark, path):
        return spark.createDataFrame([], "day date, num_trans bigint, num_customers bigint, total_amount bigint")
    return latest_version(spark.read.parquet(path), "day", "epoch").drop("epoch").filter("num_trans > 0")


def read_new_customers(spark: SparkSession, out_dir: str) -> DataFrame:
    path = os.path.join(out_dir, "customer_first_purchase")
    if not path_exists(spark, path):
        return spark.createDataFrame([], "day date, new_customers bigint")
    return latest_version(spark.read.parquet(path), "customer_id", "epoch").filter("day is not null") \
        .groupBy("day").agg(F.count("*").alias("new_customers"))
