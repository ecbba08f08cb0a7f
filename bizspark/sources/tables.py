"""Readers of the landed tables, each with its declared schema.

A table ``name`` lives at ``<source_dir>/<name>.parquet``.  Reading with the
declared schema (rather than trusting whatever the files say) makes type
drift in a landing fail loudly, and lets the reader prune columns early.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, I, S, D, TS, DT = (T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType(),
                      T.TimestampType(), T.DateType())


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PAYMENT_TRANSACTIONS = _schema(
    ("transaction_id", L), ("customer_id", L), ("transaction_time", TS), ("scenario_id", L),
    ("payment_channel_id", L), ("platform_id", L), ("promotion_id", S), ("status_id", I),
    ("charged_amount", L), ("loaded_at", TS))

PAYMENT_SCENARIOS = _schema(
    ("scenario_id", L), ("transaction_type", S), ("category", S), ("sub_category", S))

ORDER_LINES = _schema(
    ("order_number", S), ("order_date", TS), ("stock_date", TS), ("order_line_item", I),
    ("product_key", L), ("customer_key", L), ("territory_key", L), ("order_quantity", I))

PRODUCT_RETURNS = _schema(
    ("return_date", TS), ("territory_key", L), ("product_key", L), ("return_quantity", I))

PRODUCTS = _schema(
    ("product_key", L), ("product_subcategory_key", L), ("product_sku", S), ("product_name", S),
    ("model_name", S), ("product_description", S), ("product_color", S), ("product_size", S),
    ("product_cost", T.DecimalType(19, 4)), ("product_price", T.DecimalType(19, 4)))

PRODUCT_SUBCATEGORIES = _schema(
    ("product_subcategory_key", L), ("subcategory_name", S), ("product_category_key", L))

PRODUCT_CATEGORIES = _schema(("product_category_key", L), ("category_name", S))

TERRITORIES = _schema(
    ("sales_territory_key", L), ("region", S), ("country", S), ("continent", S))

SHOPPERS = _schema(
    ("customer_key", L), ("prefix", S), ("first_name", S), ("last_name", S), ("birth_date", DT),
    ("marital_status", S), ("gender", S), ("email_address", S), ("annual_income", L),
    ("total_children", I), ("education_level", S), ("occupation", S), ("home_owner", S),
    ("created_at", TS))

BANK_CUSTOMERS = _schema(
    ("customer_id", L), ("credit_score", I), ("country", S), ("gender", S), ("age", I),
    ("tenure", I), ("balance", D), ("products_number", I), ("credit_card", I),
    ("active_member", I), ("estimated_salary", D), ("churn", I))

CRAWLED_PAGES = _schema(
    ("page_id", L), ("site", S), ("url", S), ("fetched_at", TS), ("http_status", I), ("html", S))

EXCHANGE_RATES = _schema(("currency", S), ("rate", D))

EMBEDDINGS = _schema(
    ("vec_id", L), ("embedding", T.ArrayType(T.FloatType(), True)), ("label", I))

SCHEMAS: dict[str, T.StructType] = {
    "payment_transactions": PAYMENT_TRANSACTIONS,
    "payment_scenarios": PAYMENT_SCENARIOS,
    "order_lines": ORDER_LINES,
    "product_returns": PRODUCT_RETURNS,
    "products": PRODUCTS,
    "product_subcategories": PRODUCT_SUBCATEGORIES,
    "product_categories": PRODUCT_CATEGORIES,
    "territories": TERRITORIES,
    "shoppers": SHOPPERS,
    "bank_customers": BANK_CUSTOMERS,
    "crawled_pages": CRAWLED_PAGES,
    "exchange_rates": EXCHANGE_RATES,
    "embeddings": EMBEDDINGS,
}


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema (when it has one)."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(source_dir, name))
