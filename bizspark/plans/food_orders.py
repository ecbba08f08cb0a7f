"""Revenue of food orders whose prices are text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizspark.functions.tsql import strip_ws
from bizspark.sources.tables import read_table


def order_items_revenue(spark: SparkSession, source_dir: str, top: int = 5) -> DataFrame:
    """Quantity and revenue per order, beside the table's total revenue, number
    of distinct items and most ordered items.  Items whose price is missing or
    no amount count in all but revenue."""
    items = read_table(spark, source_dir, "order_items")
    text = strip_ws(F.replace("item_price", F.lit("$"), F.lit("")))
    price = F.when(text.rlike(r"^[0-9]+(\.[0-9]{1,2})?$"), text.try_cast("decimal(20,2)"))
    items = items.select("order_id", "item_name", F.col("quantity").cast("long").alias("quantity"),
                         (F.col("quantity").cast("decimal(18,0)") * price).alias("amount"))
    totals = items.agg(F.sum("amount").cast("decimal(38,2)").alias("revenue"),
                       F.count_distinct("item_name").alias("items"))
    most = items.groupBy("item_name").agg((-F.sum("quantity")).alias("less")) \
        .orderBy("less", "item_name").limit(top) \
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("less", "item_name"))), lambda x: x["item_name"]))
    return items.groupBy("order_id").agg(
        F.sum("quantity").alias("quantity"), F.sum("amount").cast("decimal(38,2)").alias("revenue")).select(
        "*", totals.select("revenue").scalar().alias("total_revenue"),
        totals.select("items").scalar().alias("distinct_items"), most.scalar().alias("top_items"))


ORDER_ITEMS_SQL = """
WITH t AS (SELECT *, regexp_replace(replace(item_price, '$', ''), '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g') AS p
           FROM order_items),
i AS (SELECT *, CASE WHEN regexp_full_match(p, '[0-9]+([.][0-9]{1,2})?')
                     THEN quantity * CAST(p AS DECIMAL(20,2)) END AS amount FROM t)
SELECT order_id, CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(amount) AS DECIMAL(38,2)) AS revenue,
       (SELECT CAST(sum(amount) AS DECIMAL(38,2)) FROM i) AS total_revenue,
       (SELECT count(DISTINCT item_name) FROM i) AS distinct_items,
       (SELECT list(item_name ORDER BY q DESC, item_name) FROM (
          SELECT item_name, sum(quantity) AS q FROM i GROUP BY 1 ORDER BY q DESC, item_name LIMIT 5)) AS top_items
FROM i GROUP BY order_id"""
