"""Telco-card customers: cohort retention (2019) and RFM segmentation (2019-2020)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizspark.functions.tsql import in_years
from bizspark.operators.cohort import monthly_activity, month_of, retention
from bizspark.operators.rfm import rfm_scores, segment_shares
from bizspark.plans.payment_base import scenarios, successful

TELCO_SUB_CATEGORY = "Telco Card"
RFM_AS_OF = _dt.date(2020, 12, 31)


def telco_rows(spark: SparkSession, source_dir: str, first_year: int, last_year: int,
               columns: list[str]) -> DataFrame:
    """Successful transaction states of the telco-card scenarios in the years.

    The scenario filter is a semi join against the (small) filtered
    dimension, so no dimension column is carried along.
    """
    ok = successful(spark, source_dir, list(dict.fromkeys([*columns, "scenario_id"])))
    ok = ok.filter(in_years(F.col("transaction_time"), first_year, last_year))
    telco = scenarios(spark, source_dir).filter(F.col("sub_category") == TELCO_SUB_CATEGORY) \
        .select("scenario_id")
    return ok.join(telco, "scenario_id", "left_semi").select(*columns)


def _telco_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = telco_rows(spark, source_dir, 2019, 2019, ["customer_id", "transaction_time"])
    return retention(monthly_activity(rows, "customer_id", "transaction_time"))


JANUARY_2019 = 2019 * 12 + 1


def telco_retention_basic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retained customers per month since first purchase, January 2019 cohort."""
    r = _telco_retention(spark, source_dir).filter(F.col("first_month") == JANUARY_2019)
    return r.select(F.col("months_since").alias("subsequent_month"),
                    F.col("retained").alias("retained_users"))


def telco_retention_pct(spark: SparkSession, source_dir: str) -> DataFrame:
    """January 2019 cohort: retained customers and share of the cohort."""
    r = _telco_retention(spark, source_dir).filter(F.col("first_month") == JANUARY_2019)
    return r.select(F.col("months_since").alias("subsequent_month"),
                    F.col("retained").alias("retained_users"),
                    F.col("original").alias("original_users"),
                    F.col("pct").alias("pct_retained_users"))


def telco_retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retention per 2019 acquisition month."""
    r = _telco_retention(spark, source_dir)
    return r.select(month_of(F.col("first_month")).alias("acquisition_month"),
                    F.col("months_since").alias("subsequent_month"),
                    F.col("retained").alias("retained_users"),
                    F.col("original").alias("original_users"),
                    F.col("pct").alias("pct_retained_users"))


def telco_retention_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per acquisition month, share columns m0..m11 (pivot with a
    fixed value list, so no extra pass to discover the columns)."""
    r = telco_retention_cohorts(spark, source_dir)
    wide = r.groupBy("acquisition_month", "original_users") \
        .pivot("subsequent_month", list(range(12))).agg(F.first("pct_retained_users"))
    return wide.select("acquisition_month", "original_users",
                       *[F.col(str(i)).cast("double").alias(f"m{i}") for i in range(12)])


# --------------------------------------------------------------------------
# RFM
# --------------------------------------------------------------------------

def _rfm_base(spark: SparkSession, source_dir: str, literal_frequency: bool) -> DataFrame:
    rows = telco_rows(spark, source_dir, 2019, 2020,
                      ["customer_id", "transaction_time", "charged_amount"])
    if literal_frequency:
        # The pattern 'yyyy-mm-dd' reads mm as minutes: distinct
        # (year, minute-of-hour, day-of-month) triples.
        freq_key = F.date_format("transaction_time", "yyyy-mm-dd")
    else:
        freq_key = F.to_date("transaction_time")
    per_customer = rows.groupBy("customer_id").agg(
        F.datediff(F.lit(RFM_AS_OF), F.to_date(F.max("transaction_time"))).alias("recency"),
        F.count_distinct(freq_key).alias("frequency"),
        F.sum("charged_amount").cast("long").alias("monetary"))
    return rfm_scores(per_customer)


RFM_COLUMNS = ["customer_id", "recency", "frequency", "monetary", "r_rank", "f_rank", "m_rank",
               "r_score", "f_score", "m_score", "segment"]


def rfm_scores_telco(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency (distinct dates), monetary, ranks, scores and segment."""
    return _rfm_base(spark, source_dir, literal_frequency=False).select(*RFM_COLUMNS)


def rfm_scores_literal_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """As :func:`rfm_scores_telco` with frequency read through 'yyyy-mm-dd'
    where mm means minutes, as the original report's text computes it."""
    return _rfm_base(spark, source_dir, literal_frequency=True).select(*RFM_COLUMNS)


def rfm_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers and share per RFM segment."""
    return segment_shares(_rfm_base(spark, source_dir, literal_frequency=False))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)
# --------------------------------------------------------------------------

TELCO_CTE = """
st AS (
  SELECT * FROM payment_transactions
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) = 1
), tel AS (
  SELECT st.* FROM st JOIN payment_scenarios s USING (scenario_id)
  WHERE st.status_id = 1 AND st.transaction_time IS NOT NULL
    AND regexp_replace(s.sub_category, '\\s+$', '') = 'Telco Card'
)"""

RETENTION_COHORTS_SQL = "WITH " + TELCO_CTE + """
, t19 AS (SELECT customer_id, transaction_time FROM tel WHERE year(transaction_time) = 2019)
, f AS (SELECT customer_id, min(transaction_time) AS first_time FROM t19 GROUP BY 1)
, a AS (
  SELECT CAST(month(f.first_time) AS INTEGER) AS acquisition_month,
         CAST((year(t.transaction_time) * 12 + month(t.transaction_time))
              - (year(f.first_time) * 12 + month(f.first_time)) AS INTEGER) AS subsequent_month,
         count(DISTINCT t.customer_id) AS retained_users
  FROM t19 t JOIN f USING (customer_id) GROUP BY 1, 2)
SELECT *, max(CASE WHEN subsequent_month = 0 THEN retained_users END)
            OVER (PARTITION BY acquisition_month) AS original_users,
       retained_users / max(CASE WHEN subsequent_month = 0 THEN retained_users END)
            OVER (PARTITION BY acquisition_month) AS pct_retained_users
FROM a"""

RETENTION_BASIC_SQL = ("SELECT subsequent_month, retained_users FROM (" + RETENTION_COHORTS_SQL
                       + ") WHERE acquisition_month = 1")

RETENTION_PCT_SQL = ("SELECT subsequent_month, retained_users, original_users, pct_retained_users"
                     " FROM (" + RETENTION_COHORTS_SQL + ") WHERE acquisition_month = 1")

RETENTION_MATRIX_SQL = "SELECT acquisition_month, original_users, " + ", ".join(
    f"max(CASE WHEN subsequent_month = {i} THEN pct_retained_users END) AS m{i}"
    for i in range(12)) + " FROM (" + RETENTION_COHORTS_SQL + ") GROUP BY 1, 2"


def _score_sql(r: str) -> str:
    return (f"CAST(CASE WHEN {r} > 0.75 THEN 4 WHEN {r} > 0.5 THEN 3 "
            f"WHEN {r} > 0.25 THEN 2 ELSE 1 END AS INTEGER)")


def _rfm_sql(freq_expr: str) -> str:
    score = _score_sql
    rules = [("^111$", "Best Customers"), ("^[3-4][3-4][1-4]$", "Lost Bad Customers"),
             ("^[3-4]2[1-4]$", "Lost Customers"), ("^21[1-4]$", "Almost Lost"),
             ("^11[2-4]$", "Loyal Customers"), ("^[1-2][1-3]1$", "Big Spenders"),
             ("^14[1-4]$", "New Customers"), ("^[3-4]1[1-4]$", "Hibernating"),
             ("^[1-2][2-3][2-4]$", "Potential Loyalists")]
    case = "CASE " + " ".join(f"WHEN regexp_matches(code, '{p}') THEN '{n}'" for p, n in rules) \
        + " ELSE 'unknown' END"
    return "WITH " + TELCO_CTE + f"""
, c AS (
  SELECT customer_id,
         CAST(date_diff('day', max(transaction_time)::DATE, DATE '2020-12-31') AS INTEGER)
           AS recency,
         count(DISTINCT {freq_expr}) AS frequency,
         CAST(sum(charged_amount) AS BIGINT) AS monetary
  FROM tel WHERE year(transaction_time) IN (2019, 2020) GROUP BY 1)
, r AS (
  SELECT *, percent_rank() OVER (ORDER BY recency ASC NULLS FIRST) AS r_rank,
         percent_rank() OVER (ORDER BY frequency DESC NULLS LAST) AS f_rank,
         percent_rank() OVER (ORDER BY monetary DESC NULLS LAST) AS m_rank FROM c)
, s AS (
  SELECT *, {score('r_rank')} AS r_score, {score('f_rank')} AS f_score,
         {score('m_rank')} AS m_score FROM r)
SELECT customer_id, recency, frequency, monetary, r_rank, f_rank, m_rank,
       r_score, f_score, m_score, {case} AS segment
FROM (SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR)
               || CAST(m_score AS VARCHAR) AS code FROM s)"""


RFM_SCORES_SQL = _rfm_sql("CAST(transaction_time AS DATE)")
RFM_SCORES_LITERAL_FREQUENCY_SQL = _rfm_sql("strftime(transaction_time, '%Y-%M-%d')")
RFM_SEGMENTS_SQL = ("SELECT segment, count(*) AS num_users, count(*) / sum(count(*)) OVER () AS pct"
                    " FROM (" + RFM_SCORES_SQL + ") GROUP BY segment")
