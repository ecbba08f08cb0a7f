"""Streaming jobs as queries: each call runs its stream over everything that
has landed (``availableNow``) in its own run folder and returns the final
table.  Restarting a stream against the same checkpoint resumes it; the
functions of :mod:`bizspark.streaming.feed` and
:mod:`bizspark.streaming.pages` take explicit folders for that use."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from bizspark.session import ensure_checkpoint_dir, new_run_id, output_dir, prepare
from bizspark.sources.tables import table_path
from bizspark.streaming import feed, pages


def _run_dir(spark: SparkSession, job: str) -> str:
    prepare(spark)
    ensure_checkpoint_dir(spark)
    return os.path.join(output_dir(spark), "streams", job, new_run_id())


def payment_stream_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current state per transaction maintained from the feed as a stream."""
    run = _run_dir(spark, "payment_stream_upsert")
    table = os.path.join(run, "current_state")
    feed.stream_current_state(spark, table_path(source_dir, "payment_transactions"), table,
                              os.path.join(run, "checkpoint"))
    return feed.read_current_state(spark, table)


def payment_daily_success_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily successful transaction totals with late and corrected rows applied."""
    run = _run_dir(spark, "payment_daily_success_stream")
    feed.stream_daily_success(spark, table_path(source_dir, "payment_transactions"), run,
                              os.path.join(run, "checkpoint"))
    return feed.read_daily_success(spark, run)


def customer_first_purchase_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newly acquired paying customers per day, from the feed as a stream."""
    run = _run_dir(spark, "customer_first_purchase_stream")
    feed.stream_first_purchase(spark, table_path(source_dir, "payment_transactions"), run,
                               os.path.join(run, "checkpoint"))
    return feed.read_new_customers(spark, run)


def web_extract_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing cards of the current page of every url, from pages as a stream."""
    run = _run_dir(spark, "web_extract_stream")
    table = os.path.join(run, "listing_cards")
    pages.stream_listing_cards(spark, table_path(source_dir, "crawled_pages"), table,
                               os.path.join(run, "checkpoint"))
    return pages.read_listing_cards(spark, table)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB): the final tables equal these batch computations.
# --------------------------------------------------------------------------

_STATES = """
st AS (SELECT * FROM payment_transactions
       QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) = 1),
ok AS (SELECT * FROM st WHERE status_id = 1 AND transaction_time IS NOT NULL)"""

STREAM_CURRENT_STATE_SQL = "WITH " + _STATES + """
SELECT transaction_id, customer_id, transaction_time, scenario_id, payment_channel_id,
       platform_id, promotion_id, status_id, charged_amount, loaded_at FROM st"""

DAILY_SUCCESS_SQL = "WITH " + _STATES + """
SELECT CAST(transaction_time AS DATE) AS day, count(*) AS num_trans,
       count(DISTINCT customer_id) AS num_customers,
       CAST(sum(charged_amount) AS BIGINT) AS total_amount
FROM ok GROUP BY 1"""

FIRST_PURCHASE_SQL = "WITH " + _STATES + """
, f AS (SELECT customer_id, CAST(min(transaction_time) AS DATE) AS day FROM ok GROUP BY 1)
SELECT day, count(*) AS new_customers FROM f GROUP BY 1"""
