"""Shared inputs of the wallet-payment analyses.

The raw feed may deliver a transaction several times (a pending version,
later a final one, and verbatim replays).  Every analysis starts from the
*state* of a transaction: its row with the largest ``loaded_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizspark.functions.tsql import rstrip_ws
from bizspark.operators.versions import latest_version
from bizspark.session import prepare
from bizspark.sources.tables import read_table

FEED_COLUMNS = ["transaction_id", "customer_id", "transaction_time", "scenario_id",
                "payment_channel_id", "platform_id", "promotion_id", "status_id",
                "charged_amount", "loaded_at"]


def feed(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, source_dir, "payment_transactions")


def scenarios(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scenario dimension with sub_category cleaned of trailing white space.

    A fixed, small table: joins against it are broadcast by the optimizer's
    size check (``autoBroadcastJoinThreshold``) and by AQE at run time.
    """
    s = read_table(spark, source_dir, "payment_scenarios")
    return s.withColumn("sub_category", rstrip_ws(F.col("sub_category")))


def states(spark: SparkSession, source_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Latest-loaded row per transaction_id (optionally only some columns)."""
    cols = columns or FEED_COLUMNS
    need = list(dict.fromkeys(["transaction_id", *cols, "loaded_at"]))
    return latest_version(feed(spark, source_dir).select(*need), "transaction_id", "loaded_at",
                          columns=need)


def successful(spark: SparkSession, source_dir: str, columns: list[str],
               require_time: bool = True) -> DataFrame:
    """States with status 1 (and, by default, a transaction time).

    The filter is applied after the version pick: a later failed version
    must hide an earlier successful one.
    """
    need = list(dict.fromkeys([*columns, "status_id", "transaction_time"]))
    s = states(spark, source_dir, need)
    cond = F.col("status_id") == 1
    if require_time:
        cond = cond & F.col("transaction_time").isNotNull()
    return s.filter(cond).select(*columns)


def with_scenario(df: DataFrame, spark: SparkSession, source_dir: str,
                  columns: list[str]) -> DataFrame:
    """Left-join scenario attributes by scenario_id (unknown id gives nulls)."""
    dim = scenarios(spark, source_dir).select("scenario_id", *columns)
    return df.join(dim, "scenario_id", "left")
