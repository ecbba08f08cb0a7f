"""Wallet transaction feed: current state, facts, audit, integrity, volumes.

Each public function with signature ``(spark, source_dir)`` reads the landed
tables in ``source_dir`` and returns a DataFrame; jobs that persist tables
write below :func:`bizspark.session.output_dir`.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizspark import sinks
from bizspark.functions.tsql import ratio
from bizspark.operators.globalrank import ordinal_global, percent_rank_global
from bizspark.operators.merge import merge_batches, read_current
from bizspark.plans.payment_base import (FEED_COLUMNS, feed, scenarios, states, successful,
                                         with_scenario)
from bizspark.session import new_run_id, output_dir


# --------------------------------------------------------------------------
# Current state (latest version per transaction), persisted by year
# --------------------------------------------------------------------------

def current_state_job(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Keep the latest loaded version of every transaction and persist it.

    One aggregation keyed by transaction_id picks the latest row and, in the
    same pass, counts the raw rows and the versions of each id (replays are
    the rows beyond one a version), so the run's metrics cost no extra shuffle.
    Output is partitioned by the year of transaction_time (null times land
    in the default partition).
    """
    raw = feed(spark, source_dir)
    payload = [c for c in FEED_COLUMNS if c != "transaction_id"]
    per_id = (raw.groupBy("transaction_id")
              .agg(F.max_by(F.struct(*payload), F.col("loaded_at")).alias("_v"),
                   F.count(F.lit(1)).alias("_rows"),
                   F.size(F.collect_set("loaded_at")).alias("_versions")))
    cur = per_id.select("transaction_id", *[F.col("_v")[c].alias(c) for c in payload], "_rows", "_versions")
    cur, obs = sinks.observed(cur, "current_state",
                              input_rows=F.sum("_rows"), output_rows=F.count(F.lit(1)),
                              replayed_rows=F.sum(F.col("_rows") - F.col("_versions")))
    path = os.path.join(out_dir, "payment_current_state")
    out = cur.drop("_rows", "_versions").withColumn("txn_year", F.year("transaction_time"))
    written = sinks.write_table(out, path, partition_by=["txn_year"])
    sinks.log_stage(spark, os.path.join(out_dir, "audit_log"), new_run_id(),
                    "payment_current_state", "load", obs.get)
    return written.select(*FEED_COLUMNS)


def payment_current_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current row per transaction: its latest loaded version."""
    return current_state_job(spark, source_dir, output_dir(spark))


# --------------------------------------------------------------------------
# Year-split facts as the cohort / trend analyses read them
# --------------------------------------------------------------------------

FACT_COLUMNS = ["transaction_id", "customer_id", "transaction_time", "scenario_id", "status_id",
                "charged_amount", "category", "sub_category", "fact_year"]


def facts_by_year_job(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Transaction states with a time, one fact partition per year, plus the
    scenario dimension written beside them."""
    s = states(spark, source_dir, ["transaction_id", "customer_id", "transaction_time",
                                   "scenario_id", "status_id", "charged_amount"])
    s = s.filter(F.col("transaction_time").isNotNull())
    facts = with_scenario(s, spark, source_dir, ["category", "sub_category"]) \
        .withColumn("fact_year", F.year("transaction_time")).select(*FACT_COLUMNS)
    sinks.write_table(scenarios(spark, source_dir), os.path.join(out_dir, "dim_scenario"))
    written = sinks.write_table(facts, os.path.join(out_dir, "fact_transaction"),
                                partition_by=["fact_year"])
    return written.select(*FACT_COLUMNS)


def payment_facts_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-split transaction facts with scenario category and sub-category."""
    return facts_by_year_job(spark, source_dir, output_dir(spark))


# --------------------------------------------------------------------------
# Feed audit and referential check
# --------------------------------------------------------------------------

VALID_STATUS = [-3, -2, -1, 0, 1]
RANGE_START = _dt.datetime(2019, 1, 1)
RANGE_END = _dt.datetime(2021, 1, 1)


#: Rows of the feed in one task that looks for copies, which bounds its memory.
AUDIT_ROWS = 250_000


def _audit_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = feed(spark, source_dir)
    known = scenarios(spark, source_dir).select("scenario_id", F.lit(True).alias("_known"))
    conditions = {f"null_{c}": F.col(c).isNull() for c in FEED_COLUMNS} | {
        "unknown_scenario": F.col("scenario_id").isNotNull() & F.col("_known").isNull(),
        "bad_status": ~F.col("status_id").isin(VALID_STATUS),
        "negative_amount": F.col("charged_amount") < 0,
        "late_rows": F.col("loaded_at") > F.col("transaction_time") + F.expr("INTERVAL 1 DAY"),
        "time_out_of_range": (F.col("transaction_time") < F.lit(RANGE_START)) |
                             (F.col("transaction_time") >= F.lit(RANGE_END))}
    # Checks of single rows need no groups, so no task holds rows for them.
    checks = raw.join(known, "scenario_id", "left").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(c).alias(name) for name, c in conditions.items()])
    # One shuffle by transaction serves all three groupings, in as many parts as
    # the feed needs.
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-raw.count() // AUDIT_ROWS))
    distinct = raw.select(*FEED_COLUMNS).repartition(parts, "transaction_id").distinct() \
        .groupBy("transaction_id", "loaded_at").agg(F.count(F.lit(1)).alias("full_rows")) \
        .groupBy("transaction_id").agg(F.count("loaded_at").alias("versions"), F.sum("full_rows").alias("full_rows")) \
        .agg(F.count(F.lit(1)).alias("distinct_transactions"), F.coalesce(F.sum("versions"), F.lit(0)).alias("versions"),
             F.coalesce(F.sum("full_rows"), F.lit(0)).alias("full_rows"))
    totals = checks.crossJoin(distinct) \
        .withColumn("replayed_rows", F.col("rows") - F.col("full_rows")) \
        .withColumn("superseded_versions", F.col("versions") - F.col("distinct_transactions"))
    names = ["rows", "distinct_transactions", "replayed_rows", "superseded_versions", *conditions]
    return totals.select(*names).unpivot([], names, "check", "value")


def feed_audit_job(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Quality counts of one feed load, appended to an audit table with the
    run time; rows with an unknown scenario or a bad status are quarantined."""
    run_id = new_run_id()
    run_ts = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    checks = _audit_counts(spark, source_dir) \
        .select(F.lit(run_id).alias("run_id"), F.lit(run_ts).alias("run_ts"), "check", "value")
    written = sinks.write_table(checks, os.path.join(out_dir, "payment_feed_audit"))
    raw = feed(spark, source_dir)
    known = scenarios(spark, source_dir).select("scenario_id", F.lit(True).alias("_known"))
    bad = raw.join(known, "scenario_id", "left").filter(
        (F.col("scenario_id").isNotNull() & F.col("_known").isNull()) |
        ~F.col("status_id").isin(VALID_STATUS)).select(*FEED_COLUMNS)
    sinks.write_table(bad.withColumn("run_id", F.lit(run_id)), os.path.join(out_dir, "payment_feed_quarantine"))
    return written.select("check", F.col("value").cast("long").alias("value"))


def payment_feed_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality counts per check for one load of the raw feed."""
    return feed_audit_job(spark, source_dir, output_dir(spark))


def payment_scenario_fk_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scenario ids of the feed that the scenario dimension does not know."""
    raw = feed(spark, source_dir).select("scenario_id", "transaction_id") \
        .filter(F.col("scenario_id").isNotNull())
    dim = scenarios(spark, source_dir).select("scenario_id")
    orphans = raw.join(dim, "scenario_id", "left_anti")
    return orphans.groupBy("scenario_id").agg(
        F.count(F.lit(1)).alias("orphan_rows"),
        F.count_distinct("transaction_id").alias("orphan_transactions"))


# --------------------------------------------------------------------------
# Positional order, approximate measures, mixes
# --------------------------------------------------------------------------

def success_transaction_ordinal(spark: SparkSession, source_dir: str) -> DataFrame:
    """1-based global position of every successful transaction by (time, id)."""
    ok = successful(spark, source_dir, ["transaction_id", "transaction_time"])
    return ordinal_global(ok, ["transaction_time", "transaction_id"], "ordinal") \
        .select("transaction_id", "transaction_time", "ordinal")


def approx_monthly_active_customers(spark: SparkSession, source_dir: str,
                                    rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct paying customers per month."""
    ok = successful(spark, source_dir, ["customer_id", "transaction_time"])
    return ok.groupBy(F.year("transaction_time").alias("year"),
                      F.month("transaction_time").alias("month")) \
        .agg(F.approx_count_distinct("customer_id", rsd).cast("long").alias("approx_customers"))


QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]


def approx_amount_quantiles(spark: SparkSession, source_dir: str,
                            accuracy: int = 10000) -> DataFrame:
    """Approximate amount quantiles per transaction type (mergeable sketches,
    so a hot type is combined map-side; rank error about 1/accuracy)."""
    ok = successful(spark, source_dir, ["scenario_id", "charged_amount"], require_time=False) \
        .filter(F.col("charged_amount").isNotNull())
    typed = with_scenario(ok, spark, source_dir, ["transaction_type"]) \
        .withColumn("transaction_type", F.coalesce("transaction_type", F.lit("unknown")))
    agg = typed.groupBy("transaction_type").agg(
        F.percentile_approx("charged_amount", QUANTILES, accuracy).alias("_qs"))
    return agg.select(
        "transaction_type",
        F.posexplode(F.col("_qs")).alias("_i", "amount")) \
        .select("transaction_type",
                F.element_at(F.array(*[F.lit(q) for q in QUANTILES]), F.col("_i") + 1)
                .alias("q"),
                F.col("amount").cast("long").alias("amount"))


def payment_channel_platform_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly share of successful transactions by payment channel and platform."""
    ok = successful(spark, source_dir, ["transaction_time", "payment_channel_id", "platform_id",
                                        "charged_amount"])
    g = ok.groupBy(F.year("transaction_time").alias("year"),
                   F.month("transaction_time").alias("month"),
                   "payment_channel_id", "platform_id") \
        .agg(F.count(F.lit(1)).alias("num_trans"),
             F.sum("charged_amount").cast("long").alias("total_amount"))
    # The aggregated result has one row per (month, channel, platform): the
    # window below runs over that small table, partitioned by month.
    month_total = F.sum("num_trans").over(Window.partitionBy("year", "month"))
    return g.withColumn("share", ratio(F.col("num_trans"), month_total))


def monthly_volume_by_transaction_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly transactions, customers and amount per transaction type and category."""
    ok = successful(spark, source_dir, ["customer_id", "transaction_time", "scenario_id",
                                        "charged_amount"])
    typed = with_scenario(ok, spark, source_dir, ["transaction_type", "category"])
    return typed.groupBy(F.year("transaction_time").alias("year"),
                         F.month("transaction_time").alias("month"),
                         "transaction_type", "category") \
        .agg(F.count(F.lit(1)).alias("num_trans"),
             F.count_distinct("customer_id").alias("num_customers"),
             F.sum("charged_amount").cast("long").alias("total_amount"))


def customer_spend_percentile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percent rank of every paying customer by total successful spend
    (largest first, null totals last), without a single-partition window."""
    ok = successful(spark, source_dir, ["customer_id", "charged_amount"], require_time=False)
    per_customer = ok.groupBy("customer_id") \
        .agg(F.sum("charged_amount").cast("long").alias("total_amount"))
    return percent_rank_global(per_customer, "total_amount", "spend_rank",
                               ascending=False, nulls_last=True) \
        .select("customer_id", "total_amount", "spend_rank")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views by name) used by
# the tests to check the DataFrame plans above on independent code.
# --------------------------------------------------------------------------

STATES_CTE = """
st AS (
  SELECT * FROM payment_transactions
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) = 1
), ok AS (
  SELECT * FROM st WHERE status_id = 1 AND transaction_time IS NOT NULL
), sc AS (
  SELECT scenario_id, transaction_type, category,
         regexp_replace(sub_category, '\\s+$', '') AS sub_category
  FROM payment_scenarios
)"""

CURRENT_STATE_SQL = "WITH " + STATES_CTE + """
SELECT transaction_id, customer_id, transaction_time, scenario_id, payment_channel_id,
       platform_id, promotion_id, status_id, charged_amount, loaded_at FROM st"""

FACTS_BY_YEAR_SQL = "WITH " + STATES_CTE + """
SELECT st.transaction_id, st.customer_id, st.transaction_time, st.scenario_id, st.status_id,
       st.charged_amount, sc.category, sc.sub_category,
       CAST(year(st.transaction_time) AS INTEGER) AS fact_year
FROM st LEFT JOIN sc USING (scenario_id)
WHERE st.transaction_time IS NOT NULL"""

FEED_AUDIT_SQL = """
WITH t AS (SELECT * FROM payment_transactions),
k AS (SELECT DISTINCT scenario_id FROM payment_scenarios),
c AS (
  SELECT
    count(*) AS "rows",
    count(DISTINCT transaction_id) AS distinct_transactions,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM t)) AS replayed_rows,
    (SELECT count(*) FROM (SELECT DISTINCT transaction_id, loaded_at FROM t))
      - count(DISTINCT transaction_id) AS superseded_versions,
    count(*) FILTER (WHERE transaction_id IS NULL) AS null_transaction_id,
    count(*) FILTER (WHERE customer_id IS NULL) AS null_customer_id,
    count(*) FILTER (WHERE transaction_time IS NULL) AS null_transaction_time,
    count(*) FILTER (WHERE scenario_id IS NULL) AS null_scenario_id,
    count(*) FILTER (WHERE payment_channel_id IS NULL) AS null_payment_channel_id,
    count(*) FILTER (WHERE platform_id IS NULL) AS null_platform_id,
    count(*) FILTER (WHERE promotion_id IS NULL) AS null_promotion_id,
    count(*) FILTER (WHERE status_id IS NULL) AS null_status_id,
    count(*) FILTER (WHERE charged_amount IS NULL) AS null_charged_amount,
    count(*) FILTER (WHERE loaded_at IS NULL) AS null_loaded_at,
    count(*) FILTER (WHERE scenario_id IS NOT NULL
                     AND scenario_id NOT IN (SELECT scenario_id FROM k)) AS unknown_scenario,
    count(*) FILTER (WHERE status_id NOT IN (-3, -2, -1, 0, 1)) AS bad_status,
    count(*) FILTER (WHERE charged_amount < 0) AS negative_amount,
    count(*) FILTER (WHERE loaded_at > transaction_time + INTERVAL 1 DAY) AS late_rows,
    count(*) FILTER (WHERE transaction_time < TIMESTAMPTZ '2019-01-01 00:00:00+00'
                     OR transaction_time >= TIMESTAMPTZ '2021-01-01 00:00:00+00')
      AS time_out_of_range
  FROM t)
SELECT "check", CAST(value AS BIGINT) AS value FROM c
UNPIVOT (value FOR "check" IN (COLUMNS(*)))"""

SCENARIO_FK_CHECK_SQL = """
SELECT scenario_id, count(*) AS orphan_rows, count(DISTINCT transaction_id) AS orphan_transactions
FROM payment_transactions
WHERE scenario_id IS NOT NULL
  AND scenario_id NOT IN (SELECT scenario_id FROM payment_scenarios)
GROUP BY scenario_id"""

SUCCESS_ORDINAL_SQL = "WITH " + STATES_CTE + """
SELECT transaction_id, transaction_time,
       row_number() OVER (ORDER BY transaction_time, transaction_id) AS ordinal
FROM ok"""

CHANNEL_PLATFORM_MIX_SQL = "WITH " + STATES_CTE + """
, g AS (
  SELECT CAST(year(transaction_time) AS INTEGER) AS year,
         CAST(month(transaction_time) AS INTEGER) AS month,
         payment_channel_id, platform_id, count(*) AS num_trans,
         CAST(sum(charged_amount) AS BIGINT) AS total_amount
  FROM ok GROUP BY ALL)
SELECT *, num_trans / sum(num_trans) OVER (PARTITION BY year, month) AS share FROM g"""

MONTHLY_VOLUME_SQL = "WITH " + STATES_CTE + """
SELECT CAST(year(transaction_time) AS INTEGER) AS year,
       CAST(month(transaction_time) AS INTEGER) AS month,
       sc.transaction_type, sc.category, count(*) AS num_trans,
       count(DISTINCT customer_id) AS num_customers,
       CAST(sum(charged_amount) AS BIGINT) AS total_amount
FROM ok LEFT JOIN sc USING (scenario_id) GROUP BY ALL"""

SPEND_PERCENTILE_SQL = "WITH " + STATES_CTE + """
, c AS (SELECT customer_id, CAST(sum(charged_amount) AS BIGINT) AS total_amount
        FROM st WHERE status_id = 1 GROUP BY customer_id)
SELECT customer_id, total_amount,
       percent_rank() OVER (ORDER BY total_amount DESC NULLS LAST) AS spend_rank
FROM c"""


# --------------------------------------------------------------------------
# Batch-by-batch merge of the feed into a keyed table
# --------------------------------------------------------------------------

def feed_merge_job(spark: SparkSession, source_dir: str, table: str,
                   commit_every: str = "year") -> DataFrame:
    """Apply the feed as daily landings (batch id = calendar day of
    loaded_at) to a keyed table, in loaded_at order, one part of the table per
    ``commit_every`` period of batches ("day" gives one part per batch).
    Re-running merges the same versions again and changes no row."""
    raw = feed(spark, source_dir).withColumn(
        "_batch", F.date_format(F.to_date("loaded_at"), "yyyy-MM-dd"))
    fmt = {"day": "yyyy-MM-dd", "month": "yyyy-MM", "year": "yyyy"}[commit_every]
    periods = sorted(r[0] for r in raw.select(F.date_format(F.to_date("loaded_at"), fmt))
                     .distinct().collect())
    for p in periods:
        part = raw.filter(F.date_format(F.to_date("loaded_at"), fmt) == p)
        merge_batches(spark, table, part, "_batch", "transaction_id", "loaded_at")
    return read_current(spark, table, "transaction_id", "loaded_at").select(*FEED_COLUMNS)


def payment_feed_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keyed transaction table after upserting the feed batch by batch."""
    return feed_merge_job(spark, source_dir,
                          os.path.join(output_dir(spark), "feed_merge", new_run_id()))


# --------------------------------------------------------------------------
# Growth accounting
# --------------------------------------------------------------------------

def wallet_growth_accounting(spark: SparkSession, source_dir: str) -> DataFrame:
    """New, retained, returned and lost paying customers of every month."""
    active = successful(spark, source_dir, ["customer_id", "transaction_time"]).select(
        "customer_id", F.trunc("transaction_time", "month").alias("month")).distinct()
    before = F.lag("month").over(Window.partitionBy("customer_id").orderBy("month"))
    counts = active.withColumn("before", before).groupBy("month").agg(
        F.count("*").alias("active"), F.count_if(F.col("before").isNull()).alias("new_customers"),
        F.count_if(F.col("before") == F.add_months("month", -1)).alias("retained"))
    months = counts.agg(F.min("month").alias("a"), F.max("month").alias("b")).filter("a is not null").select(
        F.explode(F.sequence("a", "b", F.expr("interval 1 month"))).alias("month"))
    every = months.join(counts, "month", "left").na.fill(0)
    # One row a month: small enough for a window without partitions.
    last = F.lag("active", 1, 0).over(Window.orderBy("month"))
    return every.select("month", "active", "new_customers", "retained",
                        (F.col("active") - F.col("new_customers") - F.col("retained")).alias("returned"),
                        (last - F.col("retained")).alias("lost"))


GROWTH_ACCOUNTING_SQL = "WITH " + STATES_CTE + """
, a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', transaction_time) AS DATE) AS month
        FROM st WHERE status_id = 1 AND transaction_time IS NOT NULL),
m AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM a),
c AS (SELECT m.month,
             (SELECT count(*) FROM a WHERE a.month = m.month) AS active,
             (SELECT count(*) FROM (SELECT min(month) AS f FROM a GROUP BY customer_id) WHERE f = m.month)
               AS new_customers,
             (SELECT count(*) FROM a JOIN a AS b USING (customer_id)
              WHERE a.month = m.month AND b.month = m.month - INTERVAL 1 MONTH) AS retained,
             (SELECT count(*) FROM a WHERE a.month = m.month - INTERVAL 1 MONTH) AS before
      FROM m)
SELECT month, active, new_customers, retained, active - new_customers - retained AS returned,
       before - retained AS lost
FROM c"""
