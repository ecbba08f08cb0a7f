"""Prepares a training corpus: cleans, deduplicates, mixes and tokenises.

Each stage takes (spark, docs, source_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizspark.llm import passages, quality, queries, simhash
from bizspark.llm.common import new_folder, read_table


def _measured(docs: DataFrame) -> DataFrame:
    """The documents with the length of their present text."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def clean(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality rules keep, without the lines that fail."""
    return _measured(quality.keep_clean(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_first(docs, shingle_words=3, max_bits=3)


def without_repeats(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; a document of
    which nothing is left goes."""
    left = passages.drop_repeated_passages(docs)
    return _measured(left.filter("size(removed) = 0 or trim(text) != ''").select(*docs.columns))


def mixed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents drawn to balance sources, languages and topics."""
    return queries.balanced_mix(docs).select(*docs.columns)


def tokenised(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of the documents and their decoded text, as digests."""
    return queries.round_trip(docs)


STAGES = [
    ("quality rules", clean),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeats),
    ("source mix", mixed),
    ("tokens", tokenised),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages, one after the other, over the documents table."""
    docs, folder = read_table(spark, source_dir, "documents"), new_folder(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
