"""The corpus operators applied to their tables, with production settings.

Each function takes the session and the folder of landed tables and gives
identifiers, counts and digests of what its operator returns."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizspark.llm import (bpe, extraction, jaccard_join, mixing, passages, quality, simhash, token_counts, token_files,
                          topk, warc, whitening)
from bizspark.llm.common import new_folder, read_table, tokenizer_path
from bizspark.llm.vectors import whole_vectors

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
#: Ends every document in the token files.
END_ID = 1
#: How far the mix flattens the present shares (1 keeps them, 0 evens them out).
FLATTENING = {"source": 0.7, "lang": 0.8, "topic": 0.9}


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.simhash_groups(read_table(spark, source_dir, "documents"), shingle_words=3, max_bits=3)


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return token_counts.count_tokens(read_table(spark, source_dir, "documents"), tokenizer_path(BYTE_BPE), limit=512)


def balanced_mix(docs: DataFrame) -> DataFrame:
    """Documents drawn so that sources, languages and topics are balanced."""
    return mixing.mix_to_targets(
        docs, {"source": F.col("source"), "lang": F.col("lang"), "topic": mixing.topic_of(F.col("text"))},
        FLATTENING, mixing.token_count(F.col("text")))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents of a balanced mix, with the probability of each."""
    return balanced_mix(read_table(spark, source_dir, "documents")).select(
        "doc_id", "source", "lang", "n_chars", F.col("_probability").alias("probability"))


def document_token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the token files."""
    folder = new_folder(spark, "tokens")
    token_files.write_token_files(read_table(spark, source_dir, "documents"), folder, tokenizer_path(WORD_BPE), END_ID)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def page_archive_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """The record of every page, read back from its archives."""
    folder = new_folder(spark, "archives")
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    warc.write_archives(read_table(spark, source_dir, "pages"), folder, now)
    page = lambda column: F.regexp_extract(column, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")
    return warc.read_archives(spark, folder).filter(F.col("type").isin("response", "revisit")).select(
        page("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload"), "payload_bytes").cast("long").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "digest").alias("payload_digest"), F.col("type").alias("record_type"),
        page("refers_to").alias("refers_to"))


def best_inner_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five rows with the highest inner product for every fiftieth vector."""
    vectors = whole_vectors(read_table(spark, source_dir, "embeddings"))
    return topk.top_k(vectors, vectors.filter("id % 50 = 0"), k=5).select(
        F.col("query_id"), "rank", F.col("id").alias("vec_id"), "score")


def round_trip(docs: DataFrame) -> DataFrame:
    """Digests of every document's token ids and of their decoded text."""
    file = tokenizer_path(WORD_BPE)
    return bpe.decode(bpe.encode(docs, file), file).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_bpe_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token ids of every document and their decoded text, as digests."""
    return round_trip(read_table(spark, source_dir, "documents"))


def page_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    return extraction.extract_main_text(read_table(spark, source_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality.judge(read_table(spark, source_dir, "documents")).drop("clean_text")


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    return passages.drop_repeated_passages(read_table(spark, source_dir, "documents")).select(
        "doc_id", "text", "removed", F.size("removed").alias("n_removed"))


def similar_document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of word shingles of every document, and its group by links of
    documents that share at least nine tenths of their shingles."""
    return jaccard_join.similar_groups(read_table(spark, source_dir, "documents"), shingle_words=3, min_percent=90)


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding on the four leading whitened components."""
    return whitening.whiten(whole_vectors(read_table(spark, source_dir, "embeddings")), components=4) \
        .withColumnRenamed("id", "vec_id")
