"""Cohort retention by calendar month.

A customer's activity is first reduced to the *set* of calendar months in
which they were active (one aggregation keyed by customer; the set is bounded
by the number of months in the data range, however many rows a customer has).
The cohort is the first of those months; every other analysis works on the
(customer, month) pairs, so a bulk account with millions of rows costs the
same as any other customer after the map-side combine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizspark.functions.tsql import month_index


def monthly_activity(df: DataFrame, entity_col: str, time_col: str) -> DataFrame:
    """(entity, first_month, month) for every month with activity.

    Months are running indices year*12+month; ``months_since`` is their
    difference, i.e. calendar-month boundaries crossed.
    Shuffles: one, by entity.
    """
    months = df.filter(F.col(time_col).isNotNull()) \
        .groupBy(entity_col).agg(F.collect_set(month_index(F.col(time_col))).alias("_months"))
    return months.select(
        entity_col,
        F.array_min("_months").alias("first_month"),
        F.explode("_months").alias("month")) \
        .withColumn("months_since", (F.col("month") - F.col("first_month")).cast("int"))


def retention(activity: DataFrame) -> DataFrame:
    """Retained entities per (first_month, months_since) with the cohort size.

    Output: first_month, months_since, retained, original, pct.
    The window runs over the aggregated cohort table (cohorts x months).
    """
    counts = activity.groupBy("first_month", "months_since") \
        .agg(F.count(F.lit(1)).alias("retained"))
    w = Window.partitionBy("first_month")
    original = F.max(F.when(F.col("months_since") == 0, F.col("retained"))).over(w)
    return counts.withColumn("original", original) \
        .withColumn("pct", F.col("retained").cast("double") / F.col("original"))


def year_of(month_idx):
    """Calendar year of a running month index."""
    return F.floor((month_idx - 1) / 12).cast("int")


def month_of(month_idx):
    """Calendar month (1-12) of a running month index."""
    return (F.pmod(month_idx - 1, F.lit(12)) + 1).cast("int")
