"""Streaming extraction of listing cards from crawled pages.

Each micro-batch is reduced to the newest good fetch per url; its cards are
extracted in Spark tasks and appended as one row per fetch.  Readers take the
newest fetch of every url, so a newer page replaces all cards of an older
one, also when it has none, and a repeated micro-batch changes nothing.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bizspark.functions.tsql import strip_ws
from bizspark.operators.versions import latest_version
from bizspark.session import ensure_checkpoint_dir
from bizspark.sinks import path_exists
from bizspark.sources.html import extract_cards
from bizspark.sources.tables import CRAWLED_PAGES
from bizspark.streaming.feed import run_stream, stream_source

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Card selector and name field per listing site.
LISTING_NAME_SPECS = {
    "bookshop": ({"tag": "a", "class": "product-item", "exact": True}, {"class": "card-name"}),
    "motorbike_ads": ({"tag": "a", "class": "ad-item", "exact": True}, {"class": "ad-title"}),
}
CARD_COLUMNS = ["site", "url", "card_no", "page_id", "product_name"]


def cards_of(pages: DataFrame) -> DataFrame:
    """(site, url, page_id, html) -> one row per card with its cleaned name."""
    parts = []
    for site, (card, name) in LISTING_NAME_SPECS.items():
        c = extract_cards(pages.filter(F.col("site") == site), card, {"name": name},
                          keep=("site", "url", "page_id"))
        parts.append(c.select("site", "url", "card_no", "page_id",
                              strip_ws(F.col("name")).alias("product_name")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stream_listing_cards(spark: SparkSession, pages_path: str, table_path: str, checkpoint: str,
                         max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Maintain the table of fetches and their cards."""
    ensure_checkpoint_dir(spark)
    reader = spark.readStream.schema(CRAWLED_PAGES)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    pages = reader.parquet(stream_source(spark, pages_path)).filter(
        F.col("site").isin(list(LISTING_NAME_SPECS)) & (F.col("http_status") == 200) &
        F.col("html").isNotNull())

    def append(batch: DataFrame, epoch: int) -> None:
        fetches = latest_version(batch.withColumn("fetch", F.struct("fetched_at", "page_id")),
                                 ["site", "url"], "fetch").checkpoint()
        cards = cards_of(fetches).groupBy("site", "url").agg(
            F.collect_list(F.struct("card_no", "product_name")).alias("cards"))
        fetches.select("site", "url", "fetch").join(cards, ["site", "url"], "left") \
            .write.mode("append").parquet(table_path)

    return run_stream(pages, append, checkpoint, available_now)


def read_listing_cards(spark: SparkSession, table_path: str) -> DataFrame:
    """Cards of the newest fetch of every url."""
    if not path_exists(spark, table_path):
        return spark.createDataFrame(
            [], "site string, url string, card_no int, page_id bigint, product_name string")
    current = latest_version(spark.read.parquet(table_path), ["site", "url"], "fetch")
    return current.select("site", "url", F.col("fetch.page_id").alias("page_id"), F.inline("cards")) \
        .select(*CARD_COLUMNS)
