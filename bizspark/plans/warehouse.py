"""The raw tables of the warehouse as a whole."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizspark.operators.profile import column_statistics
from bizspark.session import prepare
from bizspark.sources.tables import table_path

RAW_TABLES = ["payment_transactions", "payment_scenarios", "order_lines", "product_returns", "products",
              "product_subcategories", "product_categories", "territories", "shoppers", "bank_customers",
              "crawled_pages", "exchange_rates", "order_items", "cities"]


def warehouse_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type, fill and statistics of every column of every raw table, as stored.

    Shows at a glance what a load has changed: new columns, changed types,
    columns that have run empty, values out of their usual range."""
    prepare(spark)
    profiles = [column_statistics(spark.read.parquet(table_path(source_dir, name)))
                .select(F.lit(name).alias("table_name"), "*") for name in RAW_TABLES]
    return reduce(DataFrame.union, profiles)
