"""Retention of users by their event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizspark.session import prepare
from bizspark.sources.tables import read_table


def weekly_event_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of the users who first came in a week (from Sunday) that came
    again in each later week."""
    prepare(spark)
    day = F.to_date("ts")
    weeks = read_table(spark, source_dir, "events").filter("ts is not null and user_id is not null").select(
        "user_id", F.date_sub(day, F.dayofweek(day) - 1).alias("week")).distinct()
    first = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    counts = first.groupBy("cohort_week", F.floor(F.datediff("week", "cohort_week") / 7).cast("int")
                           .alias("weeks_since")).agg(F.count("*").alias("retained"))
    original = F.max(F.when(F.col("weeks_since") == 0, F.col("retained"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("original", original).withColumn("pct_retained", F.col("retained") / F.col("original"))


WEEKLY_COHORTS_SQL = """
WITH w AS (SELECT DISTINCT user_id, CAST(ts AS DATE) - CAST(dayofweek(ts) AS INTEGER) AS week
           FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL),
f AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY 1),
o AS (SELECT cohort_week, count(*) AS original FROM f GROUP BY 1)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_since, count(*) AS retained,
       any_value(original) AS original, count(*) / any_value(original) AS pct_retained
FROM w JOIN f USING (user_id) JOIN o USING (cohort_week) GROUP BY 1, 2"""
