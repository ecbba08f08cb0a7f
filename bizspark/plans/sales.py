"""Sales star (order lines, products, categories, territories, shoppers,
returns): profit and loss, top-k per group, 80/20 analysis, demand,
first/last orders, price-list products, retention, RFM, integrity and load.

Dimensions here are small fixed tables; joins against them are broadcast by
the optimizer's size check.  The order lines are the large side: they are
deduplicated once on their key and reduced by aggregation before anything
is ordered or ranked.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizspark import sinks
from bizspark.functions.tsql import in_year, ratio, rstrip_ws
from bizspark.operators.baskets import pair_counts
from bizspark.operators.cohort import month_of, monthly_activity, retention, year_of
from bizspark.operators.globalrank import cumulative_sum_global
from bizspark.operators.integrity import fk_check
from bizspark.operators.rfm import rfm_scores
from bizspark.operators.versions import dedupe_by_key
from bizspark.session import new_run_id, output_dir, prepare
from bizspark.sources.tables import read_table

LINE_KEY = ["order_number", "order_line_item"]
MONEY = "decimal(38,2)"


def raw_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, source_dir, "order_lines")


def lines(spark: SparkSession, source_dir: str, year: int | None = None) -> DataFrame:
    """Order lines (of one year), each (order_number, order_line_item) once.

    Copies are equal in all columns, so the year is filtered first, where it
    reaches the scan and keeps other years out of the shuffle."""
    raw = raw_lines(spark, source_dir)
    if year is not None:
        raw = raw.filter(in_year(F.col("order_date"), year))
    return dedupe_by_key(raw, LINE_KEY)


def products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with the name cleaned of trailing white space."""
    return read_table(spark, source_dir, "products") \
        .withColumn("product_name", rstrip_ws(F.col("product_name")))


def product_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """product_key -> product_name, category_name (inner joins through the subcategory)."""
    sub = read_table(spark, source_dir, "product_subcategories") \
        .select("product_subcategory_key", "product_category_key")
    cat = read_table(spark, source_dir, "product_categories")
    return products(spark, source_dir) \
        .join(sub, "product_subcategory_key").join(cat, "product_category_key")


def _qty(c: str = "order_quantity"):
    return F.col(c).cast("decimal(10,0)")


def _pnl_aggs():
    q = _qty()
    return [F.sum(q * F.col("product_cost")).alias("_cogs"),
            F.sum(q * F.col("product_price")).alias("_rev"),
            F.sum(q * F.col("product_price") - q * F.col("product_cost")).alias("_profit")]


def _pnl_select(*keys):
    return [*keys,
            F.round("_cogs", 2).cast(MONEY).alias("cogs"),
            F.round("_rev", 2).cast(MONEY).alias("revenue"),
            F.round("_profit", 2).cast(MONEY).alias("profit"),
            F.round(F.try_divide(F.col("_profit"), F.col("_rev")), 2).cast(MONEY)
            .alias("gross_profit_margin")]


def sales_yearly_pnl(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly cost of goods, revenue, profit and gross margin."""
    ls = lines(spark, source_dir).join(products(spark, source_dir), "product_key")
    g = ls.groupBy(F.year("order_date").alias("year")).agg(*_pnl_aggs())
    return g.select(*_pnl_select("year"))


def category_yearly_pnl(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly revenue, cost, profit and margin per product category."""
    ls = lines(spark, source_dir).join(product_categories(spark, source_dir), "product_key")
    g = ls.groupBy(F.year("order_date").alias("year"), "category_name").agg(*_pnl_aggs())
    return g.select(*_pnl_select("year", "category_name"))


def top_k_per_group(df: DataFrame, group_col: str, order_col: str, k: int = 3) -> DataFrame:
    """Rows ranked 1..k by ``order_col`` descending within the group, ties kept.

    ``rank() <= k`` is planned as a WindowGroupLimit (partial before the
    shuffle, final after), so only k tied-or-better rows per group move.
    """
    w = Window.partitionBy(group_col).orderBy(F.col(order_col).desc())
    return df.withColumn("_rank", F.rank().over(w)).filter(F.col("_rank") <= k).drop("_rank")


def top3_products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top three products by quantity in each category, 2016, ties kept."""
    ls = lines(spark, source_dir, 2016) \
        .join(product_categories(spark, source_dir), "product_key")
    g = ls.groupBy("category_name", "product_name") \
        .agg(F.sum("order_quantity").cast("long").alias("total_order_quantity"))
    return top_k_per_group(g, "category_name", "total_order_quantity")


def top3_products_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top three products by quantity in each sales region, 2016, ties kept."""
    terr = read_table(spark, source_dir, "territories") \
        .select(F.col("sales_territory_key").alias("territory_key"), "region")
    ls = lines(spark, source_dir, 2016) \
        .join(products(spark, source_dir).select("product_key", "product_name"), "product_key") \
        .join(terr, "territory_key")
    g = ls.groupBy("region", "product_name") \
        .agg(F.sum("order_quantity").cast("long").alias("total_order_quantity"))
    return top_k_per_group(g, "region", "total_order_quantity")


def top3_returned_products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top three most returned products per category, 2016 (every return row counts)."""
    r = read_table(spark, source_dir, "product_returns") \
        .filter(in_year(F.col("return_date"), 2016)) \
        .join(product_categories(spark, source_dir), "product_key")
    g = r.groupBy("category_name", "product_name") \
        .agg(F.sum("return_quantity").cast("long").alias("total_return_quantity"))
    return top_k_per_group(g, "category_name", "total_return_quantity")


def pareto_profit_products(spark: SparkSession, source_dir: str, year: int = 2017,
                           share: float = 80.0) -> DataFrame:
    """Products making up the first 80% of the year's profit (80/20 analysis).

    The cumulative profit over products ordered by profit (ties share one
    value) is a bucketed global running sum; the percentage is rounded to 2
    places before it is compared, so the product crossing the line is dropped.
    """
    ls = lines(spark, source_dir, year) \
        .join(product_categories(spark, source_dir), "product_key")
    g = ls.groupBy("product_name", "category_name").agg(
        F.sum(_qty() * (F.col("product_price") - F.col("product_cost"))).alias("_profit"))
    total = g.select(F.sum("_profit")).scalar()
    c = cumulative_sum_global(g, "_profit", "_profit", "_cum", ascending=False)
    fre = F.round(F.try_divide(F.col("_cum") * 100, total), 2)
    return c.withColumn("cum_fre", fre.cast(MONEY)).filter(F.col("cum_fre") <= share) \
        .select("category_name", "product_name",
                F.round("_profit", 2).cast(MONEY).alias("profit"),
                F.round("_cum", 2).cast(MONEY).alias("cum_sum"), "cum_fre")


CATEGORY_COLUMNS = ["Bikes", "Components", "Clothing", "Accessories"]


def monthly_demand_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines per month of 2016, one count column per category."""
    ls = lines(spark, source_dir, 2016) \
        .join(product_categories(spark, source_dir).select("product_key", "category_name"),
              "product_key")
    return ls.groupBy(F.month("order_date").alias("month")).agg(
        *[F.count(F.when(F.col("category_name") == c, True)).alias(c.lower())
          for c in CATEGORY_COLUMNS])


def first_last_order_per_shopper(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last order date per shopper (last is null when equal to first).

    One aggregation by customer replaces the two ranked unions and the join
    of the original report.
    """
    shoppers = read_table(spark, source_dir, "shoppers") \
        .select("customer_key", "first_name", "last_name")
    g = raw_lines(spark, source_dir).groupBy("customer_key").agg(
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("_last"))
    return g.join(shoppers, "customer_key").select(
        "customer_key", "first_name", "last_name", "first_order_date",
        F.when(F.col("_last") != F.col("first_order_date"), F.col("_last"))
        .alias("last_order_date"))


def top5_products_by_revenue(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The k products with the highest revenue (ties by name), with the
    number of distinct products sold."""
    ls = lines(spark, source_dir).join(
        products(spark, source_dir).select("product_key", "product_name", "product_price"),
        "product_key")
    g = ls.groupBy("product_name").agg(
        F.sum(_qty() * F.col("product_price")).cast("decimal(38,4)").alias("revenue"))
    distinct = g.select(F.count(F.lit(1))).scalar()
    top = g.orderBy(F.col("revenue").desc(), F.col("product_name").asc()).limit(k)
    # k rows at most: numbering them in one partition is bounded work.
    w = Window.orderBy(F.col("revenue").desc(), F.col("product_name").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "product_name",
                      "revenue", distinct.alias("distinct_products"))


def daily_revenue_by_price_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantity matrix (order date x product) times the price vector.

    The matrix is kept in long form (date, product, quantity); the product
    is a join on the product key and a sum per date.
    """
    matrix = lines(spark, source_dir).groupBy("order_date", "product_key") \
        .agg(F.sum("order_quantity").alias("q"))
    prices = products(spark, source_dir).select("product_key", "product_price")
    m = matrix.join(prices, "product_key")
    return m.groupBy("order_date").agg(
        F.sum("q").cast("long").alias("quantity"),
        F.sum(F.col("q").cast("decimal(20,0)") * F.col("product_price"))
        .cast("decimal(38,4)").alias("revenue"))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products in the same order, and how much more often than by
    chance (``lift``) they meet there."""
    sold = raw_lines(spark, source_dir).join(products(spark, source_dir).select("product_key"), "product_key") \
        .select("order_number", "product_key").distinct()
    orders = sold.groupBy("product_key").agg(F.count("*").alias("orders"))
    n = sold.select(F.count_distinct("order_number")).scalar()
    of = lambda side: orders.select(F.col("product_key").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}"))
    pairs = pair_counts(sold, "order_number", "product_key").select(
        F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"), F.col("baskets").alias("orders_both"))
    return pairs.join(of("a"), "product_a").join(of("b"), "product_b").select(
        "product_a", "product_b", "orders_both", "orders_a", "orders_b",
        (F.col("orders_both") * n / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))


def product_return_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returned against sold quantity per product and year."""
    prods = products(spark, source_dir).select("product_key", "product_name")
    sold = lines(spark, source_dir).join(prods.select("product_key"), "product_key") \
        .groupBy(F.year("order_date").alias("year"), "product_key") \
        .agg(F.sum("order_quantity").cast("long").alias("sold"))
    returned = read_table(spark, source_dir, "product_returns") \
        .join(prods.select("product_key"), "product_key") \
        .groupBy(F.year("return_date").alias("year"), "product_key") \
        .agg(F.sum("return_quantity").cast("long").alias("returned"))
    both = sold.join(returned, ["year", "product_key"], "full") \
        .select("year", "product_key", F.coalesce("sold", F.lit(0)).alias("sold"),
                F.coalesce("returned", F.lit(0)).alias("returned"))
    return both.join(prods, "product_key").select(
        "year", "product_key", "product_name", "sold", "returned",
        ratio(F.col("returned"), F.col("sold")).alias("return_rate"))


def shopper_monthly_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly cohort retention of shoppers by month of first order."""
    act = monthly_activity(raw_lines(spark, source_dir), "customer_key", "order_date")
    r = retention(act)
    return r.select(year_of(F.col("first_month")).alias("cohort_year"),
                    month_of(F.col("first_month")).alias("cohort_month"),
                    F.col("months_since"), F.col("retained"), F.col("original"),
                    F.col("pct").alias("pct_retained"))


SHOPPER_RFM_AS_OF = _dt.date(2017, 12, 31)


def shopper_rfm_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """RFM scores and segment of every shopper as of the end of 2017."""
    ls = lines(spark, source_dir).join(
        products(spark, source_dir).select("product_key", "product_price"), "product_key")
    per = ls.groupBy("customer_key").agg(
        F.datediff(F.lit(SHOPPER_RFM_AS_OF), F.to_date(F.max("order_date"))).alias("recency"),
        F.count_distinct(F.to_date("order_date")).alias("frequency"),
        F.sum(_qty() * F.col("product_price")).cast("decimal(38,4)").alias("monetary"))
    return rfm_scores(per).select("customer_key", "recency", "frequency", "monetary",
                                  "r_score", "f_score", "m_score", "segment")


# --------------------------------------------------------------------------
# Integrity and load
# --------------------------------------------------------------------------

def sales_fk_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphan child keys and duplicate parent keys per relationship of the star."""
    prepare(spark)
    t = {n: read_table(spark, source_dir, n) for n in
         ["order_lines", "product_returns", "products", "product_subcategories",
          "product_categories", "territories", "shoppers"]}
    rels = [
        ("order_lines", "product_key", "products", "product_key"),
        ("order_lines", "customer_key", "shoppers", "customer_key"),
        ("order_lines", "territory_key", "territories", "sales_territory_key"),
        ("product_returns", "product_key", "products", "product_key"),
        ("product_returns", "territory_key", "territories", "sales_territory_key"),
        ("products", "product_subcategory_key", "product_subcategories",
         "product_subcategory_key"),
        ("product_subcategories", "product_category_key", "product_categories",
         "product_category_key"),
    ]
    parts = [fk_check(t[c], ck, t[p], pk, f"{c}.{ck}->{p}.{pk}") for c, ck, p, pk in rels]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


LINE_COLUMNS = ["order_number", "order_line_item", "order_date", "stock_date", "product_key",
                "customer_key", "territory_key", "order_quantity"]


def order_lines_load_job(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Load the raw order lines: drop repeated exports, flag unknown products,
    quarantine lines with unknown product or customer, write by order year,
    and log rows read, repeats dropped and rows quarantined."""
    raw = raw_lines(spark, source_dir)
    raw, obs_in = sinks.observed(raw, "lines_read", rows_read=F.count(F.lit(1)))
    uniq = dedupe_by_key(raw, LINE_KEY)
    pk = read_table(spark, source_dir, "products").select(
        "product_key", F.lit(True).alias("product_known"))
    ck = read_table(spark, source_dir, "shoppers").select(
        "customer_key", F.lit(True).alias("_customer_known"))
    flagged = uniq.join(pk, "product_key", "left").join(ck, "customer_key", "left") \
        .withColumn("product_known", F.coalesce("product_known", F.lit(False))) \
        .withColumn("_customer_known", F.coalesce("_customer_known", F.lit(False))) \
        .withColumn("order_year", F.year("order_date"))
    flagged, obs_out = sinks.observed(
        flagged, "lines_written", rows_written=F.count(F.lit(1)),
        quarantined=F.count(F.when(~F.col("product_known") | ~F.col("_customer_known"), True)))
    path = os.path.join(out_dir, "order_lines_clean")
    cols = [*LINE_COLUMNS, "order_year", "product_known"]
    staged = sinks.write_table(flagged.select(*cols, "_customer_known"),
                               os.path.join(out_dir, "_staging", "order_lines_" + new_run_id()))
    written = sinks.write_table(staged.select(*cols), path, partition_by=["order_year"])
    sinks.write_table(staged.filter(~F.col("product_known") | ~F.col("_customer_known"))
                      .select(*cols), os.path.join(out_dir, "order_lines_quarantine"))
    m_in, m_out = obs_in.get, obs_out.get
    sinks.log_stage(spark, os.path.join(out_dir, "audit_log"), new_run_id(), "order_lines_load",
                    "load", {"rows_read": m_in.get("rows_read"),
                             "repeated_rows_dropped": (m_in.get("rows_read") or 0)
                             - (m_out.get("rows_written") or 0),
                             "quarantined_rows": m_out.get("quarantined")})
    return written.select(*cols)


def order_lines_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean line table by year, with unknown-product flag."""
    return order_lines_load_job(spark, source_dir, output_dir(spark))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)
# --------------------------------------------------------------------------

SALES_CTE = """
l AS (SELECT DISTINCT ON (order_number, order_line_item) * FROM order_lines),
p AS (SELECT * REPLACE (regexp_replace(product_name, '\\s+$', '') AS product_name)
      FROM products),
pc AS (SELECT p.*, c.category_name FROM p
       JOIN product_subcategories s USING (product_subcategory_key)
       JOIN product_categories c USING (product_category_key))"""

_PNL = """round(sum(order_quantity * product_cost), 2)::DECIMAL(38,2) AS cogs,
  round(sum(order_quantity * product_price), 2)::DECIMAL(38,2) AS revenue,
  round(sum(order_quantity * product_price - order_quantity * product_cost), 2)::DECIMAL(38,2)
    AS profit,
  round(sum(order_quantity * product_price - order_quantity * product_cost)
        / sum(order_quantity * product_price), 2)::DECIMAL(38,2) AS gross_profit_margin"""

SALES_YEARLY_PNL_SQL = "WITH " + SALES_CTE + """
SELECT CAST(year(order_date) AS INTEGER) AS year, """ + _PNL + """
FROM l JOIN p USING (product_key) GROUP BY 1"""

CATEGORY_YEARLY_PNL_SQL = "WITH " + SALES_CTE + """
SELECT CAST(year(order_date) AS INTEGER) AS year, category_name, """ + _PNL + """
FROM l JOIN pc USING (product_key) GROUP BY 1, 2"""

TOP3_BY_CATEGORY_SQL = "WITH " + SALES_CTE + """
, g AS (SELECT category_name, product_name, CAST(sum(order_quantity) AS BIGINT)
               AS total_order_quantity
        FROM l JOIN pc USING (product_key) WHERE year(order_date) = 2016 GROUP BY 1, 2)
SELECT category_name, product_name, total_order_quantity FROM g
QUALIFY rank() OVER (PARTITION BY category_name ORDER BY total_order_quantity DESC) <= 3"""

TOP3_BY_REGION_SQL = "WITH " + SALES_CTE + """
, g AS (SELECT t.region, product_name, CAST(sum(order_quantity) AS BIGINT)
               AS total_order_quantity
        FROM l JOIN p USING (product_key)
        JOIN territories t ON t.sales_territory_key = l.territory_key
        WHERE year(order_date) = 2016 GROUP BY 1, 2)
SELECT region, product_name, total_order_quantity FROM g
QUALIFY rank() OVER (PARTITION BY region ORDER BY total_order_quantity DESC) <= 3"""

TOP3_RETURNED_SQL = "WITH " + SALES_CTE + """
, g AS (SELECT category_name, product_name, CAST(sum(return_quantity) AS BIGINT)
               AS total_return_quantity
        FROM product_returns r JOIN pc USING (product_key)
        WHERE year(return_date) = 2016 GROUP BY 1, 2)
SELECT * FROM g
QUALIFY rank() OVER (PARTITION BY category_name ORDER BY total_return_quantity DESC) <= 3"""

PARETO_SQL = "WITH " + SALES_CTE + """
, g AS (SELECT product_name, category_name,
               sum(order_quantity * (product_price - product_cost)) AS profit
        FROM l JOIN pc USING (product_key) WHERE year(order_date) = 2017 GROUP BY 1, 2)
, c AS (SELECT *, sum(profit) OVER (ORDER BY profit DESC NULLS LAST) AS cum_sum,
               (SELECT sum(profit) FROM g) AS total FROM g)
SELECT category_name, product_name, round(profit, 2)::DECIMAL(38,2) AS profit,
       round(cum_sum, 2)::DECIMAL(38,2) AS cum_sum,
       round(cum_sum * 100 / total, 2)::DECIMAL(38,2) AS cum_fre
FROM c WHERE round(cum_sum * 100 / total, 2) <= 80"""

MONTHLY_DEMAND_SQL = "WITH " + SALES_CTE + """
SELECT CAST(month(order_date) AS INTEGER) AS month,
  count(*) FILTER (WHERE category_name = 'Bikes') AS bikes,
  count(*) FILTER (WHERE category_name = 'Components') AS components,
  count(*) FILTER (WHERE category_name = 'Clothing') AS clothing,
  count(*) FILTER (WHERE category_name = 'Accessories') AS accessories
FROM l JOIN pc USING (product_key) WHERE year(order_date) = 2016 GROUP BY 1"""

FIRST_LAST_ORDER_SQL = """
SELECT customer_key, s.first_name, s.last_name, min(order_date) AS first_order_date,
       CASE WHEN max(order_date) <> min(order_date) THEN max(order_date) END AS last_order_date
FROM order_lines JOIN shoppers s USING (customer_key) GROUP BY 1, 2, 3"""

TOP5_BY_REVENUE_SQL = "WITH " + SALES_CTE + """
, g AS (SELECT product_name, CAST(sum(order_quantity * product_price) AS DECIMAL(38,4))
               AS revenue FROM l JOIN p USING (product_key) GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_name) AS INTEGER) AS rank,
       product_name, revenue, (SELECT count(*) FROM g) AS distinct_products
FROM g ORDER BY revenue DESC, product_name LIMIT 5"""

DAILY_REVENUE_SQL = "WITH " + SALES_CTE + """
SELECT order_date, CAST(sum(order_quantity) AS BIGINT) AS quantity,
       CAST(sum(order_quantity * product_price) AS DECIMAL(38,4)) AS revenue
FROM l JOIN p USING (product_key) GROUP BY 1"""

RETURN_RATE_SQL = "WITH " + SALES_CTE + """
, s AS (SELECT CAST(year(order_date) AS INTEGER) AS year, product_key,
               CAST(sum(order_quantity) AS BIGINT) AS sold
        FROM l JOIN p USING (product_key) GROUP BY 1, 2)
, r AS (SELECT CAST(year(return_date) AS INTEGER) AS year, product_key,
               CAST(sum(return_quantity) AS BIGINT) AS returned
        FROM product_returns JOIN p USING (product_key) GROUP BY 1, 2)
SELECT year, product_key, p.product_name, coalesce(sold, 0) AS sold,
       coalesce(returned, 0) AS returned,
       CASE WHEN coalesce(sold, 0) <> 0 THEN coalesce(returned, 0) / sold END AS return_rate
FROM s FULL JOIN r USING (year, product_key) JOIN p USING (product_key)"""

SHOPPER_RETENTION_SQL = """
WITH f AS (SELECT customer_key, min(year(order_date) * 12 + month(order_date)) AS fm
           FROM order_lines GROUP BY 1)
, a AS (SELECT CAST((fm - 1) // 12 AS INTEGER) AS cohort_year,
               CAST((fm - 1) % 12 + 1 AS INTEGER) AS cohort_month,
               CAST(year(order_date) * 12 + month(order_date) - fm AS INTEGER) AS months_since,
               count(DISTINCT customer_key) AS retained
        FROM order_lines JOIN f USING (customer_key) GROUP BY 1, 2, 3)
SELECT *, max(CASE WHEN months_since = 0 THEN retained END)
            OVER (PARTITION BY cohort_year, cohort_month) AS original,
       retained / max(CASE WHEN months_since = 0 THEN retained END)
            OVER (PARTITION BY cohort_year, cohort_month) AS pct_retained
FROM a"""

SALES_FK_CHECK_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}.{ck}->{p}.{pk}' AS relationship,
  (SELECT count(*) FROM {c} WHERE {ck} IS NOT NULL) AS child_rows,
  (SELECT count(*) FROM {c} WHERE {ck} IS NOT NULL AND {ck} NOT IN (SELECT {pk} FROM {p}))
    AS orphan_rows,
  (SELECT count(DISTINCT {ck}) FROM {c}
    WHERE {ck} IS NOT NULL AND {ck} NOT IN (SELECT {pk} FROM {p})) AS orphan_keys,
  (SELECT count(*) FROM (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL
    GROUP BY 1 HAVING count(*) > 1)) AS parent_duplicate_keys"""
    for c, ck, p, pk in [
        ("order_lines", "product_key", "products", "product_key"),
        ("order_lines", "customer_key", "shoppers", "customer_key"),
        ("order_lines", "territory_key", "territories", "sales_territory_key"),
        ("product_returns", "product_key", "products", "product_key"),
        ("product_returns", "territory_key", "territories", "sales_territory_key"),
        ("products", "product_subcategory_key", "product_subcategories",
         "product_subcategory_key"),
        ("product_subcategories", "product_category_key", "product_categories",
         "product_category_key")])

ORDER_LINES_LOAD_SQL = """
SELECT l.*, CAST(year(order_date) AS INTEGER) AS order_year,
       product_key IN (SELECT product_key FROM products) AS product_known
FROM (SELECT DISTINCT ON (order_number, order_line_item) order_number, order_line_item,
             order_date, stock_date, product_key, customer_key, territory_key, order_quantity
      FROM order_lines) l"""

_SEGMENT_CASE = "CASE " + " ".join(
    f"WHEN regexp_matches(code, '{p}') THEN '{n}'" for p, n in [
        ("^111$", "Best Customers"), ("^[3-4][3-4][1-4]$", "Lost Bad Customers"),
        ("^[3-4]2[1-4]$", "Lost Customers"), ("^21[1-4]$", "Almost Lost"),
        ("^11[2-4]$", "Loyal Customers"), ("^[1-2][1-3]1$", "Big Spenders"),
        ("^14[1-4]$", "New Customers"), ("^[3-4]1[1-4]$", "Hibernating"),
        ("^[1-2][2-3][2-4]$", "Potential Loyalists")]) + " ELSE 'unknown' END"


def _score_sql(r: str) -> str:
    return (f"CAST(CASE WHEN {r} > 0.75 THEN 4 WHEN {r} > 0.5 THEN 3 "
            f"WHEN {r} > 0.25 THEN 2 ELSE 1 END AS INTEGER)")


SHOPPER_RFM_SQL = "WITH " + SALES_CTE + f"""
, c AS (SELECT customer_key,
               CAST(date_diff('day', max(order_date)::DATE, DATE '2017-12-31') AS INTEGER)
                 AS recency,
               count(DISTINCT order_date::DATE) AS frequency,
               CAST(sum(order_quantity * product_price) AS DECIMAL(38,4)) AS monetary
        FROM l JOIN p USING (product_key) GROUP BY 1)
, s AS (SELECT *,
          {_score_sql("percent_rank() OVER (ORDER BY recency ASC)")} AS r_score,
          {_score_sql("percent_rank() OVER (ORDER BY frequency DESC NULLS LAST)")} AS f_score,
          {_score_sql("percent_rank() OVER (ORDER BY monetary DESC NULLS LAST)")} AS m_score
        FROM c)
SELECT customer_key, recency, frequency, monetary, r_score, f_score, m_score,
       {_SEGMENT_CASE} AS segment
FROM (SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR)
                || CAST(m_score AS VARCHAR) AS code FROM s)"""


# --------------------------------------------------------------------------
# Shopper dimension load
# --------------------------------------------------------------------------

SHOPPER_COLUMNS = ["customer_key", "prefix", "first_name", "last_name", "full_name",
                   "birth_date", "marital_status", "gender", "email_address", "email_valid",
                   "annual_income", "total_children", "education_level", "occupation",
                   "home_owner", "created_at"]


def clean_shoppers(df: DataFrame) -> DataFrame:
    """Normalised e-mail (trimmed, lower case), full name and e-mail check."""
    from bizspark.functions.tsql import strip_ws
    email = F.lower(strip_ws(F.col("email_address")))
    full = F.when(F.col("first_name").isNull(), F.col("last_name")) \
        .otherwise(F.concat_ws(" ", F.col("first_name"), F.col("last_name")))
    return df.withColumn("email_address", email).withColumn("full_name", full) \
        .withColumn("email_valid", F.coalesce(F.col("email_address").rlike("^[^@]+@[^@]+$"),
                                              F.lit(False))) \
        .select(*SHOPPER_COLUMNS)


def shoppers_clean_load_job(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Validated customer dimension: fails on a repeated customer_key, writes
    the dimension and quarantines rows with an invalid e-mail."""
    prepare(spark)
    raw = read_table(spark, source_dir, "shoppers")
    repeated = raw.groupBy("customer_key").count().filter(F.col("count") > 1).limit(1).count()
    if repeated:
        raise ValueError("shoppers: customer_key is not unique")
    dim = sinks.write_table(clean_shoppers(raw), os.path.join(out_dir, "dim_shopper"))
    sinks.write_table(dim.filter(~F.col("email_valid")),
                      os.path.join(out_dir, "dim_shopper_quarantine"))
    return dim


def shoppers_clean_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension with normalised e-mail and full name."""
    return shoppers_clean_load_job(spark, source_dir, output_dir(spark))


SHOPPERS_CLEAN_LOAD_SQL = """
SELECT customer_key, prefix, first_name, last_name,
       CASE WHEN first_name IS NULL THEN last_name ELSE first_name || ' ' || last_name END
         AS full_name,
       birth_date, marital_status, gender, lower(trim(email_address)) AS email_address,
       coalesce(regexp_matches(lower(trim(email_address)), '^[^@]+@[^@]+$'), false)
         AS email_valid,
       annual_income, total_children, education_level, occupation, home_owner, created_at
FROM shoppers"""


# --------------------------------------------------------------------------
# Enriched sales lines and monthly revenue
# --------------------------------------------------------------------------

def sales_mart_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with product, category, region, revenue, cost and profit,
    written as a table by order year.  Lines with unknown keys stay."""
    sub = read_table(spark, source_dir, "product_subcategories")
    cat = read_table(spark, source_dir, "product_categories")
    territory = read_table(spark, source_dir, "territories").withColumnRenamed("sales_territory_key", "territory_key")
    joined = lines(spark, source_dir).join(products(spark, source_dir), "product_key", "left") \
        .join(sub, "product_subcategory_key", "left").join(cat, "product_category_key", "left") \
        .join(territory, "territory_key", "left")
    revenue, cost = _qty() * F.col("product_price"), _qty() * F.col("product_cost")
    mart = joined.select(
        "order_number", "order_line_item", "order_date", F.year("order_date").alias("order_year"), "customer_key",
        "product_key", "product_name", "subcategory_name", "category_name", "region", "country", "order_quantity",
        *[x.cast("decimal(38,4)").alias(name)
          for name, x in [("revenue", revenue), ("cost", cost), ("profit", revenue - cost)]])
    return sinks.write_table(mart, os.path.join(output_dir(spark), "sales_mart"), ["order_year"]).select(*mart.columns)


SALES_MART_SQL = """
SELECT order_number, order_line_item, order_date, CAST(year(order_date) AS INTEGER) AS order_year, customer_key,
       l.product_key, regexp_replace(product_name, '[\\s\\p{Z}]+$', '') AS product_name, subcategory_name,
       category_name, region, country, order_quantity,
       CAST(order_quantity * product_price AS DECIMAL(38,4)) AS revenue,
       CAST(order_quantity * product_cost AS DECIMAL(38,4)) AS cost,
       CAST(order_quantity * (product_price - product_cost) AS DECIMAL(38,4)) AS profit
FROM (SELECT DISTINCT * FROM order_lines) AS l LEFT JOIN products AS p ON l.product_key = p.product_key
LEFT JOIN product_subcategories USING (product_subcategory_key)
LEFT JOIN product_categories USING (product_category_key)
LEFT JOIN territories ON territory_key = sales_territory_key"""


def shopper_monthly_revenue_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue against the first month and the same month last year."""
    prices = read_table(spark, source_dir, "products").select("product_key", "product_price")
    months = lines(spark, source_dir).join(prices, "product_key").groupBy(
        F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.sum(_qty() * F.col("product_price")).cast("decimal(38,4)").alias("revenue"))
    start = months.agg(F.min_by("revenue", F.struct("year", "month"))).scalar()
    last = months.select((F.col("year") + 1).alias("year"), "month", F.col("revenue").alias("last_period"))
    double = lambda name: F.col(name).cast("double")
    return months.withColumn("starting_point", start).join(last, ["year", "month"], "left").select(
        "year", "month", "revenue", "starting_point",
        (F.try_divide(double("revenue"), double("starting_point")) - 1).alias("pct_from_starting_point"),
        "last_period", F.try_divide(double("revenue"), double("last_period")).alias("yoy_ratio"))


REVENUE_INDEX_SQL = """
WITH m AS (SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
                  CAST(sum(order_quantity * product_price) AS DECIMAL(38,4)) AS revenue
           FROM (SELECT DISTINCT * FROM order_lines) JOIN products USING (product_key) GROUP BY 1, 2),
s AS (SELECT *, first_value(revenue) OVER (ORDER BY year, month) AS starting_point FROM m)
SELECT s.year, s.month, s.revenue, starting_point,
       s.revenue::DOUBLE / nullif(starting_point::DOUBLE, 0) - 1 AS pct_from_starting_point,
       b.revenue AS last_period, s.revenue::DOUBLE / nullif(b.revenue::DOUBLE, 0) AS yoy_ratio
FROM s LEFT JOIN m AS b ON b.year = s.year - 1 AND b.month = s.month"""

BOUGHT_TOGETHER_SQL = """
WITH sold AS (SELECT DISTINCT order_number, product_key FROM order_lines SEMI JOIN products USING (product_key)),
     orders AS (SELECT product_key, count(*) AS n FROM sold GROUP BY product_key),
     pairs AS (SELECT a.product_key AS product_a, b.product_key AS product_b, count(*) AS orders_both
               FROM sold a JOIN sold b ON a.order_number = b.order_number AND a.product_key < b.product_key GROUP BY ALL)
SELECT product_a, product_b, orders_both, a.n AS orders_a, b.n AS orders_b,
       orders_both * (SELECT count(DISTINCT order_number) FROM sold) / (a.n * b.n) AS lift
FROM pairs JOIN orders a ON product_a = a.product_key JOIN orders b ON product_b = b.product_key"""
