"""The corpus queries and the pipeline over a small folder of tables."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from bizspark.llm import queries
from bizspark.llm.common import tokenizer_path

RNG = random.Random(11)
WORDS = ["".join(RNG.choice("abcdefghij") for _ in range(RNG.randint(2, 8))) for _ in range(900)]
PASSAGE = " ".join(RNG.choices(WORDS, k=60)) + "."


def prose(n):
    return " ".join(w + "." * (i % 9 == 8) for i, w in enumerate(RNG.choices(WORDS, k=n)))


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: a copied one, a passage in three of them, junk, nothing."""
    made = {i: prose(80 + i) for i in range(30)}
    for i in (30, 31, 32):
        made[i] = f"{prose(70)} {PASSAGE} {prose(60)}"
    return made | {40: made[3], 41: made[3], 50: "# $ % | " * 40, 51: "too short", 52: None, 53: ""}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}", len(t or "")) for i, t in texts.items()]
    write = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(os.path.join(path, f"{name}.parquet"))
    write(rows, "doc_id long, text string, lang string, source string, n_chars long", "documents")
    html = "<nav><a href=x>Menu</a></nav><article><p>" + "Long text. " * 20 + "</article>"
    write([(5, "u5", html), (2, "u2", html), (9, "u9", "<p>x"), (10, None, None)], "page_id long, url string, html string", "pages")
    vectors = [(i, np.random.default_rng(i).normal(size=6).tolist(), i % 3) for i in range(120)]
    vectors += [(200, None, 1), (250, [float("nan")] * 6, 1), (300, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1)]
    write(vectors, "vec_id long, embedding array<float>, label int", "embeddings")
    return path


def library_ids(name, text):
    return Tokenizer.from_file(tokenizer_path(name)).encode(text or "", add_special_tokens=False).ids


def test_token_queries(spark, folder, texts):
    got = {r.doc_id: r for r in queries.document_token_counts(spark, folder).collect()}
    files = sorted(queries.document_token_files(spark, folder).collect(), key=lambda r: r.doc_id)
    digests = {r.doc_id: r for r in queries.document_bpe_digests(spark, folder).collect()}
    start = 0
    assert len(got) == len(files) == len(digests) == len(texts)
    for r in files:
        text, n = texts[r.doc_id], len(library_ids(queries.BYTE_BPE, texts[r.doc_id]))
        assert (got[r.doc_id].n_bytes, got[r.doc_id].n_tokens, got[r.doc_id].over_limit) == (len((text or "").encode()), n, n > 512)
        ids = library_ids(queries.WORD_BPE, text)
        assert (r.start, r.n_tokens) == (start, len(ids) + 1)
        assert r.ids_crc32 == zlib.crc32(np.array([*ids, queries.END_ID], "<u4").tobytes())
        start += len(ids) + 1
        assert digests[r.doc_id].n_tokens == len(ids)
        assert digests[r.doc_id].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()


def test_page_queries(spark, folder):
    records = {r.page_id: r for r in queries.page_archive_records(spark, folder).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in records.items()} == {
        2: ("response", None), 5: ("revisit", 2), 9: ("response", None), 10: ("response", None)}
    assert records[10].payload_digest == hashlib.sha256(b"").hexdigest() and records[5].payload_bytes == records[2].payload_bytes
    text = ("Long text. " * 20).strip()
    got = {r.page_id: (r.url, r.text, r.n_chars) for r in queries.page_main_text(spark, folder).collect()}
    assert got[2] == ("u2", text, len(text)) and got[10] == (None, "", 0) and len(got) == 4


def test_vector_queries(spark, folder):
    whole = {i: np.floor(256 * np.random.default_rng(i).normal(size=6).astype(np.float32).astype(float)).astype(int)
             for i in range(120)}
    want = {}
    for q in (0, 50, 100):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(best, 1)}
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in queries.best_inner_products(spark, folder).collect()}
    assert got == want
    table = queries.whitened_embeddings(spark, folder)
    assert table.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert table.count() == 480 and table.first().n == 120 and table.first().identity_error < 1e-9


def test_document_queries(spark, folder, texts):
    near = {r.doc_id: r for r in queries.near_duplicate_groups(spark, folder).collect()}
    similar = {r.doc_id: r for r in queries.similar_document_groups(spark, folder).collect()}
    assert [near[i].component_id for i in (3, 40, 41, 4)] == [similar[i].component_id for i in (3, 40, 41, 4)] == [3, 3, 3, 4]
    assert near[52].fingerprint == "0" * 16 and near[53].component_id == 52 and similar[53].component_id == 53
    kept = {r.doc_id: r.kept for r in queries.document_quality(spark, folder).collect()}
    assert {i for i, k in kept.items() if not k} == {50, 51, 52, 53}
    left = {r.doc_id: r for r in queries.documents_without_repeats(spark, folder).collect()}
    assert {i for i in texts if left[i].n_removed} == {31, 32, 40, 41, 50} and PASSAGE in left[30].text
    mix = queries.source_mix(spark, folder)
    assert mix.columns == ["doc_id", "source", "lang", "n_chars", "probability"] and 25 < mix.count() < 55


def test_pipeline(spark, folder, texts):
    """Every stage works on what the one before kept."""
    from pyspark.sql import functions as F
    docs, counts = spark.read.parquet(f"{folder}/documents.parquet"), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        counts.append({r.doc_id for r in docs.collect()})
    assert counts == [set(texts) - {50, 51, 52, 53}] + 2 * [set(range(33))]
    assert docs.filter(F.contains("text", F.lit(PASSAGE[:-1]))).count() == 1
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert {r.doc_id for r in out.collect()} <= set(range(33)) and out.count() > 20


def test_pipeline_of_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
