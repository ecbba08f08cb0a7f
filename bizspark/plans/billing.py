"""Billing (utility bill) trends: monthly and weekly counts, shares, indices,
running totals, moving averages and year-over-year ratios.

All reductions happen in one aggregation over the transaction states; the
windows that follow run over the aggregated calendar rows (one per month or
week), so their size is bounded by the calendar, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizspark.functions.tsql import int_avg, ratio, week_of_year_sunday
from bizspark.plans.payment_base import scenarios, successful

BILLING_CATEGORY = "Billing"
UTILITIES = ["Electricity", "Internet", "Water"]


def billing_rows(spark: SparkSession, source_dir: str, columns: list[str],
                 utilities_only: bool = False) -> DataFrame:
    """Successful billing transaction states with the cleaned sub_category."""
    ok = successful(spark, source_dir, list(dict.fromkeys([*columns, "scenario_id"])))
    dim = scenarios(spark, source_dir).filter(F.col("category") == BILLING_CATEGORY)
    if utilities_only:
        dim = dim.filter(F.col("sub_category").isin(UTILITIES))
    return ok.join(dim.select("scenario_id", "sub_category"), "scenario_id") \
        .select(*columns, "sub_category")


def _ym(df: DataFrame) -> DataFrame:
    return df.withColumn("year", F.year("transaction_time")) \
        .withColumn("month", F.month("transaction_time"))


def billing_trend_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Successful billing transactions per year and month."""
    rows = _ym(billing_rows(spark, source_dir, ["transaction_time"]))
    return rows.groupBy("year", "month").agg(F.count(F.lit(1)).alias("num_trans"))


def billing_trend_by_subcategory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Successful billing transactions per year, month and sub-category."""
    rows = _ym(billing_rows(spark, source_dir, ["transaction_time"]))
    return rows.groupBy("year", "month", "sub_category") \
        .agg(F.count(F.lit(1)).alias("num_trans"))


def billing_trend_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly counts with one column per utility (null when none that month)."""
    rows = _ym(billing_rows(spark, source_dir, ["transaction_time"]))
    return rows.groupBy("year", "month").agg(
        *[F.sum(F.when(F.col("sub_category") == u, F.lit(1))).cast("long")
          .alias(f"{u.lower()}_trans") for u in UTILITIES])


def billing_trend_pct_of_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each utility in the month's combined utility transactions."""
    wide = billing_trend_wide(spark, source_dir)
    cols = [f"{u.lower()}_trans" for u in UTILITIES]
    total = sum((F.coalesce(F.col(c), F.lit(0)) for c in cols), F.lit(0)).cast("long")
    wide = wide.withColumn("total_trans_month", total)
    return wide.select("year", "month", *cols, "total_trans_month",
                       *[ratio(F.col(c), F.col("total_trans_month")).alias(f"{c}_pct")
                         for c in cols])


def _monthly_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = _ym(billing_rows(spark, source_dir, ["customer_id", "transaction_time"],
                            utilities_only=True))
    return rows.groupBy("year", "month") \
        .agg(F.count_distinct("customer_id").alias("num_customers"))


def _month_order():
    """Calendar-month order; windows without PARTITION BY over it run over
    one row per month."""
    return Window.orderBy("year", "month")


def billing_customers_index_to_first(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly utility-bill customers indexed to the first month."""
    m = _monthly_customers(spark, source_dir)
    first = F.first("num_customers").over(
        _month_order().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return m.withColumn("starting_point", first) \
        .withColumn("pct_from_starting_point",
                    F.col("num_customers").cast("double") / F.col("starting_point") - 1.0)


def _weekly_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = billing_rows(spark, source_dir, ["customer_id", "transaction_time"],
                        utilities_only=True)
    rows = rows.withColumn("year", F.year("transaction_time")) \
        .withColumn("week", week_of_year_sunday(F.col("transaction_time")))
    return rows.groupBy("year", "week") \
        .agg(F.count_distinct("customer_id").alias("num_customers")) \
        .withColumn("calendar", F.concat_ws("-", F.col("year").cast("string"),
                                            F.col("week").cast("string")))


def billing_rolling_weekly_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly utility-bill customers and their running total within the year."""
    w = _weekly_customers(spark, source_dir)
    running = Window.partitionBy("year").orderBy("week") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return w.withColumn("rolling_num_customers", F.sum("num_customers").over(running)) \
        .select("year", "week", "calendar", "num_customers", "rolling_num_customers")


def billing_moving_avg_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly customers against the integer average of this and three earlier weekly rows."""
    w = _weekly_customers(spark, source_dir)
    frame = Window.partitionBy("year").orderBy("week").rowsBetween(-3, Window.currentRow)
    avg = int_avg(F.sum("num_customers").over(frame), F.count("num_customers").over(frame))
    return w.withColumn("moving_avg", avg) \
        .withColumn("difference_avg", F.col("num_customers") - F.col("moving_avg")) \
        .select("year", "week", "calendar", "num_customers", "moving_avg", "difference_avg")


def billing_yoy_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers against the monthly row twelve rows earlier (own value when
    fewer rows precede), as the original report computes it."""
    m = _monthly_customers(spark, source_dir)
    last = F.coalesce(F.lag("num_customers", 12).over(_month_order()), F.col("num_customers"))
    return m.withColumn("last_period", last) \
        .withColumn("yoy_ratio", ratio(F.col("num_customers"), F.col("last_period")))


def billing_yoy_ratio_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers against the same calendar month of the previous year."""
    m = _monthly_customers(spark, source_dir)
    prev = m.select((F.col("year") + 1).alias("year"), "month",
                    F.col("num_customers").alias("last_period"))
    return m.join(prev, ["year", "month"], "left") \
        .withColumn("yoy_ratio", ratio(F.col("num_customers"), F.col("last_period"))) \
        .select("year", "month", "num_customers", "last_period", "yoy_ratio")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)
# --------------------------------------------------------------------------

BILLING_CTE = """
st AS (
  SELECT * FROM payment_transactions
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) = 1
), b AS (
  SELECT st.*, regexp_replace(s.sub_category, '\\s+$', '') AS sub,
         CAST(year(transaction_time) AS INTEGER) AS year,
         CAST(month(transaction_time) AS INTEGER) AS month
  FROM st JOIN payment_scenarios s USING (scenario_id)
  WHERE st.status_id = 1 AND st.transaction_time IS NOT NULL AND s.category = 'Billing'
), u AS (SELECT * FROM b WHERE sub IN ('Electricity', 'Internet', 'Water'))"""

TREND_MONTHLY_SQL = "WITH " + BILLING_CTE + """
SELECT year, month, count(*) AS num_trans FROM b GROUP BY 1, 2"""

TREND_BY_SUBCATEGORY_SQL = "WITH " + BILLING_CTE + """
SELECT year, month, sub AS sub_category, count(*) AS num_trans FROM b GROUP BY 1, 2, 3"""

TREND_WIDE_SQL = "WITH " + BILLING_CTE + """
SELECT year, month,
  CAST(sum(CASE WHEN sub = 'Electricity' THEN 1 END) AS BIGINT) AS electricity_trans,
  CAST(sum(CASE WHEN sub = 'Internet' THEN 1 END) AS BIGINT) AS internet_trans,
  CAST(sum(CASE WHEN sub = 'Water' THEN 1 END) AS BIGINT) AS water_trans
FROM b GROUP BY 1, 2"""

TREND_PCT_OF_TOTAL_SQL = """
SELECT *, CASE WHEN total_trans_month <> 0 THEN electricity_trans / total_trans_month END
            AS electricity_trans_pct,
          CASE WHEN total_trans_month <> 0 THEN internet_trans / total_trans_month END
            AS internet_trans_pct,
          CASE WHEN total_trans_month <> 0 THEN water_trans / total_trans_month END
            AS water_trans_pct
FROM (SELECT *, CAST(coalesce(electricity_trans, 0) + coalesce(internet_trans, 0)
                     + coalesce(water_trans, 0) AS BIGINT) AS total_trans_month
      FROM (""" + TREND_WIDE_SQL + "))"

MONTHLY_CUSTOMERS_SQL = "WITH " + BILLING_CTE + """
, m AS (SELECT year, month, count(DISTINCT customer_id) AS num_customers FROM u GROUP BY 1, 2)"""

INDEX_TO_FIRST_SQL = MONTHLY_CUSTOMERS_SQL + """
SELECT *, first(num_customers) OVER (ORDER BY year, month
          ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS starting_point,
       num_customers / first(num_customers) OVER (ORDER BY year, month
          ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) - 1 AS pct_from_starting_point
FROM m"""

YOY_RATIO_SQL = MONTHLY_CUSTOMERS_SQL + """
SELECT year, month, num_customers,
       lag(num_customers, 12, num_customers) OVER (ORDER BY year, month) AS last_period,
       num_customers / lag(num_customers, 12, num_customers) OVER (ORDER BY year, month)
         AS yoy_ratio
FROM m"""

YOY_RATIO_CALENDAR_SQL = MONTHLY_CUSTOMERS_SQL + """
SELECT m.year, m.month, m.num_customers, p.num_customers AS last_period,
       m.num_customers / p.num_customers AS yoy_ratio
FROM m LEFT JOIN m p ON p.year = m.year - 1 AND p.month = m.month"""

WEEKLY_CUSTOMERS_SQL = "WITH " + BILLING_CTE + """
, w AS (
  SELECT year,
         CAST(floor((dayofyear(transaction_time) + dayofweek(date_trunc('year', transaction_time))
                     - 1) / 7) + 1 AS INTEGER) AS week,
         count(DISTINCT customer_id) AS num_customers
  FROM u GROUP BY 1, 2)"""

ROLLING_WEEKLY_SQL = WEEKLY_CUSTOMERS_SQL + """
SELECT year, week, CAST(year AS VARCHAR) || '-' || CAST(week AS VARCHAR) AS calendar,
       num_customers,
       CAST(sum(num_customers) OVER (PARTITION BY year ORDER BY week) AS BIGINT)
         AS rolling_num_customers
FROM w"""

MOVING_AVG_SQL = WEEKLY_CUSTOMERS_SQL + """
, a AS (
  SELECT *, CAST(trunc(sum(num_customers) OVER f / count(num_customers) OVER f) AS BIGINT)
              AS moving_avg
  FROM w WINDOW f AS (PARTITION BY year ORDER BY week ROWS BETWEEN 3 PRECEDING AND CURRENT ROW))
SELECT year, week, CAST(year AS VARCHAR) || '-' || CAST(week AS VARCHAR) AS calendar,
       num_customers, moving_avg, num_customers - moving_avg AS difference_avg
FROM a"""
