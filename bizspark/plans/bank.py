"""Bank churn table: typed load with domain checks, and its profile
(overview, statistics, text summary, value counts, class balance, cross
counts, histograms, correlations)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizspark import sinks
from bizspark.functions.tsql import ratio, strip_ws
from bizspark.operators import profile
from bizspark.session import new_run_id, output_dir, prepare
from bizspark.sources.tables import BANK_CUSTOMERS, read_table

NUMERIC = ["customer_id", "credit_score", "age", "tenure", "balance", "products_number",
           "credit_card", "active_member", "estimated_salary", "churn"]
TEXT = ["country", "gender"]
CATEGORICAL = ["country", "gender", "products_number", "tenure", "credit_card",
               "active_member", "churn"]
HISTOGRAM_COLUMNS = ["age", "credit_score", "balance", "estimated_salary"]
FEATURE_COLUMNS = [c for c in NUMERIC if c != "customer_id"]
CROSS_FEATURES = ["country", "gender", "active_member", "credit_card", "products_number"]


def customers(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, source_dir, "bank_customers")


def normalise_gender(c: F.Column) -> F.Column:
    g = F.lower(strip_ws(c))
    return F.when(g == "male", "Male").when(g == "female", "Female")


def validity(df: DataFrame) -> F.Column:
    flags = [F.col(c).isin(0, 1) for c in ("credit_card", "active_member", "churn")]
    ok = flags[0] & flags[1] & flags[2] & F.col("age").between(18, 100) \
        & F.col("tenure").between(0, 10) & F.col("products_number").between(1, 4) \
        & F.col("balance").isNotNull()
    return F.coalesce(ok, F.lit(False))


#: CSV in which every text survives: quotes are doubled, blanks and line breaks
#: kept.  A null is written as nothing, an empty text as two quotes.
CSV_FORMAT = {"header": True, "quote": '"', "escape": '"', "encoding": "UTF-8",
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_customer_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Customers from CSV files, with the declared types."""
    # No text equals a new id, so only missing fields are read as null.
    return spark.read.schema(BANK_CUSTOMERS).options(
        **CSV_FORMAT, multiLine=True, nullValue=new_run_id(), mode="FAILFAST").csv(folder)


def bank_customers_csv_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer table written as CSV files and loaded from them."""
    folder = sinks.new_version(os.path.join(output_dir(spark), "bank_customers_csv"))
    customers(spark, source_dir).write.options(**CSV_FORMAT).csv(folder)
    return read_customer_csv(spark, folder)


LOAD_COLUMNS = ["customer_id", "credit_score", "country", "gender", "age", "tenure", "balance",
                "products_number", "credit_card", "active_member", "estimated_salary", "churn",
                "valid"]


def bank_customers_load_job(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Typed churn table with normalised gender and a validity flag; invalid
    rows are quarantined; row and null counts per column are logged."""
    df = customers(spark, source_dir)
    out = df.withColumn("gender", normalise_gender(F.col("gender"))) \
        .withColumn("valid", validity(df)).select(*LOAD_COLUMNS)
    out, obs = sinks.observed(out, "bank_load", rows=F.count(F.lit(1)),
                              **{f"null_{c}": F.count(F.when(F.col(c).isNull(), True))
                                 for c in LOAD_COLUMNS[:-1]})
    table = sinks.write_table(out, os.path.join(out_dir, "bank_customers"))
    sinks.write_table(table.filter(~F.col("valid")),
                      os.path.join(out_dir, "bank_customers_quarantine"))
    sinks.log_stage(spark, os.path.join(out_dir, "audit_log"), new_run_id(),
                    "bank_customers_load", "load", dict(obs.get))
    return table


def bank_customers_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed churn table with normalised gender and validity flag."""
    return bank_customers_load_job(spark, source_dir, output_dir(spark))


def bank_profile_info(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type and non-null count per column."""
    return profile.profile_info(customers(spark, source_dir))


def bank_profile_describe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summary statistics of every numeric column (exact quantiles)."""
    return profile.describe(customers(spark, source_dir), NUMERIC)


def bank_profile_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct values, most frequent value and its frequency of the text columns."""
    return profile.text_summary(customers(spark, source_dir), TEXT)


def bank_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequency of each value of the categorical columns."""
    return profile.value_counts(customers(spark, source_dir), CATEGORICAL)


def churn_class_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of churned and retained customers."""
    df = customers(spark, source_dir).filter(F.col("churn").isNotNull())
    total = df.select(F.count(F.lit(1))).scalar()
    g = df.groupBy("churn").agg(F.count(F.lit(1)).alias("customers"))
    share = F.col("customers").cast("double") / total
    return g.select("churn", "customers", share.alias("share"),
                    F.round(share * 100, 2).alias("share_pct"))


def churn_cross_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers by (feature, value, churn) with the churn rate of the value."""
    df = customers(spark, source_dir).filter(F.col("churn").isNotNull())
    long = df.select("churn", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value"))
        for c in CROSS_FEATURES])).alias("_kv")).select("_kv.*", "churn") \
        .filter(F.col("value").isNotNull())
    g = long.groupBy("feature", "value", "churn").agg(F.count(F.lit(1)).alias("customers"))
    from pyspark.sql import Window
    w = Window.partitionBy("feature", "value")
    rate = ratio(F.sum(F.when(F.col("churn") == 1, F.col("customers")).otherwise(0)).over(w),
                 F.sum("customers").over(w))
    return g.withColumn("churn_rate", rate)


def bank_histograms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten equal-width bins of age, credit score, balance and salary."""
    return profile.histograms(customers(spark, source_dir), HISTOGRAM_COLUMNS)


def churn_correlation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlation of all numeric feature columns, long form."""
    return profile.correlation_matrix(customers(spark, source_dir), FEATURE_COLUMNS)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)
# --------------------------------------------------------------------------

BANK_CUSTOMERS_LOAD_SQL = """
SELECT customer_id, credit_score, country,
  CASE lower(trim(gender)) WHEN 'male' THEN 'Male' WHEN 'female' THEN 'Female' END AS gender,
  age, tenure, balance, products_number, credit_card, active_member, estimated_salary, churn,
  coalesce(credit_card IN (0, 1) AND active_member IN (0, 1) AND churn IN (0, 1)
           AND age BETWEEN 18 AND 100 AND tenure BETWEEN 0 AND 10
           AND products_number BETWEEN 1 AND 4 AND balance IS NOT NULL, false) AS valid
FROM bank_customers"""

BANK_PROFILE_DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean,
  stddev_samp({c}) AS std, CAST(min({c}) AS DOUBLE) AS min,
  quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50,
  quantile_cont({c}, 0.75) AS p75, CAST(max({c}) AS DOUBLE) AS max
FROM bank_customers""" for c in NUMERIC)

BANK_PROFILE_TEXT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, (SELECT count({c}) FROM bank_customers) AS count,
  (SELECT count(DISTINCT {c}) FROM bank_customers) AS unique,
  (SELECT {c} FROM bank_customers WHERE {c} IS NOT NULL GROUP BY 1
   ORDER BY count(*) DESC, {c} LIMIT 1) AS top,
  (SELECT count(*) FROM bank_customers WHERE {c} IS NOT NULL GROUP BY {c}
   ORDER BY 1 DESC LIMIT 1) AS freq""" for c in TEXT)

BANK_VALUE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS customers
FROM bank_customers WHERE {c} IS NOT NULL GROUP BY 2""" for c in CATEGORICAL)

CHURN_CLASS_SHARE_SQL = """
SELECT churn, count(*) AS customers, count(*) / sum(count(*)) OVER () AS share,
       round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS share_pct
FROM bank_customers WHERE churn IS NOT NULL GROUP BY churn"""

CHURN_CROSS_COUNTS_SQL = "WITH l AS (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, CAST({c} AS VARCHAR) AS value, churn FROM bank_customers"
    for c in CROSS_FEATURES) + """)
, g AS (SELECT feature, value, churn, count(*) AS customers FROM l
        WHERE value IS NOT NULL AND churn IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, sum(CASE WHEN churn = 1 THEN customers ELSE 0 END) OVER (PARTITION BY feature, value)
          / sum(customers) OVER (PARTITION BY feature, value) AS churn_rate
FROM g"""

BANK_HISTOGRAMS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, b AS bin, lo + b * w AS lower, lo + (b + 1) * w AS upper,
  (SELECT count(*) FROM bank_customers x WHERE x.{c} IS NOT NULL AND
     CASE WHEN w = 0 THEN 0 ELSE least(greatest(
       CASE WHEN lo + floor((x.{c} - lo) / w) * w > x.{c} THEN floor((x.{c} - lo) / w) - 1
            WHEN lo + (floor((x.{c} - lo) / w) + 1) * w <= x.{c}
              THEN floor((x.{c} - lo) / w) + 1
            ELSE floor((x.{c} - lo) / w) END, 0), 9) END = b) AS count
FROM (SELECT CAST(min({c}) AS DOUBLE) AS lo, (CAST(max({c}) AS DOUBLE) - min({c})) / 10 AS w
      FROM bank_customers), range(10) t(b)""" for c in HISTOGRAM_COLUMNS)

CHURN_CORRELATION_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b, """ +
    (f"CASE WHEN stddev_samp({a}) > 0 THEN 1.0 END" if a == b else
     f"CASE WHEN var_samp({a}) FILTER (WHERE {b} IS NOT NULL) > 0 AND var_samp({b}) FILTER "
     f"(WHERE {a} IS NOT NULL) > 0 THEN corr({a}, {b}) END") +
    " AS corr FROM bank_customers" for a in FEATURE_COLUMNS for b in FEATURE_COLUMNS)
