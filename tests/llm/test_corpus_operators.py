"""Corpus operators against brute-force versions, on rows made up here."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bizspark.llm import bpe, extraction, mixing, passages, quality, simhash, token_counts, token_files, topk, warc
from bizspark.llm.common import new_folder, open_fs, tokenizer_path
from bizspark.llm.components import connected_components
from bizspark.llm.page_layouts import labelled_pages

WORD, BYTE = "word_bpe_49k.json", "byte_bpe_50k.json"
RNG = random.Random(3)
VOCABULARY = ["".join(RNG.choice("abcdefghij") for _ in range(RNG.randint(2, 9))) for _ in range(800)]


def prose(n: int, rng: random.Random = RNG) -> str:
    """``n`` made-up words in sentences of ten."""
    words = [rng.choice(VOCABULARY) for _ in range(n)]
    return " ".join(w + "." * (i % 10 == 9) for i, w in enumerate(words))


ODD_TEXTS = [None, "", " \n\t ", "one", "two words", "  spaced   out \n\n lines ", "Straße ΣΑΣ İ é 中文 <|endoftext|>'s",
             "a\x1cb\x85c\xa0d", "x" * 3000, "!" * 500, "the " * 400, "12 345,678 don't", "🏴🏴 mixed 🎉"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}", "clash") for i, t in enumerate(ODD_TEXTS)]
    rows += [(100 + i, prose(60 + i), "s0", "clash") for i in range(40)]
    rows += [(300, rows[20][1], "s1", "clash"), (301, rows[20][1], "s1", "clash"), (302, rows[20][1], None, "clash")]
    rows += [rows[30], (None, rows[31][1], "s2", None), (None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, removed string").repartition(4)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def brute_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    grams = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g, seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints: dict[int, int], max_bits: int) -> dict[int, int]:
    component = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= max_bits and component[a] > component[b]:
                    component[a], changed = component[b], True
    return component


def test_simhash_groups(docs):
    got = simhash.simhash_groups(docs).collect()
    assert len(got) == docs.count()
    prints = {r.doc_id: brute_fingerprint(r.text) for r in docs.collect() if r.doc_id is not None}
    want = brute_components(prints, 3)
    for r in got:
        if r.doc_id is not None:
            assert (int(r.fingerprint, 16), r.component_id) == (prints[r.doc_id], want[r.doc_id])


def test_dense_fingerprints_link_in_small_buckets(spark, monkeypatch):
    """Many fingerprints around one centre overfill their buckets."""
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 8)
    rng = random.Random(5)
    values = {0x0123456789ABCDEF ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for _ in range(150)}
    prints = dict(enumerate(sorted(values)))
    table = spark.createDataFrame([(d, v - (1 << 64) if v >> 63 else v) for d, v in prints.items()],
                                  "doc_id long, bits long")
    found = {r.node: r.component for r in connected_components(simhash.close_links(table, 3)).collect()}
    want = brute_components(prints, 3)
    assert {d: found.get(d, d) for d in prints} == want


def test_keep_first_leaves_one_of_each_group(docs):
    kept = [r.doc_id for r in simhash.keep_first(docs).collect() if r.doc_id is not None]
    groups = {r.doc_id: r.component_id for r in simhash.simhash_groups(docs).collect() if r.doc_id is not None}
    assert set(kept) == set(groups.values())


def test_connected_components_of_a_long_path(spark):
    path = [(i, i + 1) for i in range(60)] + [(100, 200), (200, 150), (7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(path, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, 150: 100, 200: 100}


def test_token_counts_equal_the_library(docs):
    library = Tokenizer.from_file(tokenizer_path(BYTE))
    got = {(r.doc_id, r.n_bytes, r.n_tokens, r.over_limit)
           for r in token_counts.count_tokens(docs, tokenizer_path(BYTE)).collect()}
    want = {(r.doc_id, len((r.text or "").encode()), n := len(library.encode(r.text or "", add_special_tokens=False).ids),
             n > 512) for r in docs.collect()}
    assert got == want


def test_bpe_equals_the_library_and_decodes(docs):
    library, file = Tokenizer.from_file(tokenizer_path(WORD)), tokenizer_path(WORD)
    got = Counter((r.doc_id, tuple(r.token_ids), r.decoded)
                  for r in bpe.decode(bpe.encode(docs, file), file).collect())
    want = Counter()
    for r in docs.collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        want[r.doc_id, tuple(ids), library.decode(ids, skip_special_tokens=False)] += 1
    assert got == want


def test_token_files_round_trip(spark, docs):
    library, folder = Tokenizer.from_file(tokenizer_path(WORD)), new_folder(spark, "tokens")
    token_files.write_token_files(docs, folder, tokenizer_path(WORD), end_id=1)
    got = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    start = 0
    for r in got:
        assert r.start == start
        start += len(r.ids) // 4
    assert [r.doc_id for r in got] == sorted((r.doc_id for r in docs.collect()), key=lambda d: -1 if d is None else d)
    want = Counter((r.doc_id, zlib.crc32(np.array(
        [*library.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4").tobytes())) for r in docs.collect())
    assert Counter((r.doc_id, zlib.crc32(r.ids)) for r in got) == want


def test_archives_round_trip(spark):
    """Pages that quote whole archive records must not break the chain."""
    quoted = warc.page_record(9, "http://made.up", b"<p>inside</p>" * 20, "0" * 64, None, "2020-01-01T00:00:00Z").decode()
    rows = [(1, "http://a", "<p>" + "long page " * 30), (2, None, "<p>" + "long page " * 30), (3, "u", "short"),
            (4, "u", "short"), (5, "u\r\nX: y", None), (6, "u", quoted * 3), (7, "u", "WARC/1.1\r\n" * 9), (8, "u", quoted * 3)]
    rows += [(20 + i, "u", prose(50)) for i in range(30)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    folder = new_folder(spark, "archives")
    warc.write_archives(pages, folder, "2020-01-01T00:00:00Z")
    got = {r.record_id: r for r in warc.read_archives(spark, folder).filter("type != 'warcinfo'").collect()}
    assert len(got) == len(rows)
    for page_id, _, html in rows:
        record, payload = got[f"<urn:page:{page_id}>"], (html or "").encode()
        first = {2: 1, 8: 6}.get(page_id)
        assert record.type == ("revisit" if first else "response")
        assert record.refers_to == (f"<urn:page:{first}>" if first else None)
        assert (record.payload_bytes, record.digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert record.payload == (None if first else payload)


def test_archives_with_long_urls(spark, monkeypatch):
    urls = {i: "data:text/plain," + "x" * (i % 3 * 70_000) for i in range(9)}
    pages = spark.createDataFrame([(i, u, prose(40)) for i, u in urls.items()], "page_id long, url string, html string")
    for split in (warc.SPLIT_BYTES, 50_000):
        monkeypatch.setattr(warc, "SPLIT_BYTES", split)
        folder = new_folder(spark, "archives")
        warc.write_archives(pages.coalesce(1), folder, "2020-01-01T00:00:00Z")
        got = warc.read_archives(spark, folder).filter("type = 'response'").collect()
        assert {r.record_id: r.url for r in got} == {f"<urn:page:{i}>": u for i, u in urls.items()}


def test_broken_archives_are_an_error(spark):
    folder = new_folder(spark, "archives")
    pages = spark.createDataFrame([(i, "u", prose(40)) for i in range(5)], "page_id long, url string, html string")
    warc.write_archives(pages.coalesce(1), folder, "2020-01-01T00:00:00Z")
    fs, path = open_fs(f"{folder}/pages-000000.warc")
    with fs.open_input_file(path) as f:
        data = f.read()
    # One record's mark is damaged on purpose for this test.
    at = data.index(warc.MARK, len(data) // 2)
    with fs.open_output_stream(path) as f:
        f.write(data[:at] + b"X" + data[at + 1:])
    with pytest.raises(ValueError, match="break off"):
        warc.read_archives(spark, folder)


def test_small_splits_find_the_same_records(spark, monkeypatch):
    monkeypatch.setattr(warc, "SPLIT_BYTES", 700)
    folder = new_folder(spark, "archives")
    pages = spark.createDataFrame([(i, "u", prose(40)) for i in range(25)], "page_id long, url string, html string")
    warc.write_archives(pages.coalesce(1), folder, "2020-01-01T00:00:00Z")
    assert warc.read_archives(spark, folder).filter("type = 'response'").count() == 25


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "SHARD_ROWS", 60)
    rng = np.random.default_rng(1)
    vectors = {i: rng.normal(0, 60, 12).astype(int).tolist() for i in range(200)} | {i: [9] * 12 for i in range(200, 230)}
    table = spark.createDataFrame([*vectors.items(), (999, None)], "id long, terms array<long>")
    got = {(r.query_id, r.rank): (r.id, r.score) for r in topk.top_k(table, table.filter("id % 10 = 0")).collect()}
    want = {}
    for q in (i for i in vectors if i % 10 == 0):
        scored = sorted((-int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:5]
        want |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(scored, 1)}
    assert got == want
    few = table.filter("id < 3")
    assert topk.top_k(few, few).count() == 6 and topk.top_k(few.limit(0), few.limit(0)).count() == 0


def test_top_k_with_many_rows_of_the_query(spark):
    """Copies of a query's own row must not hide its neighbours."""
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(0, 9, 12).astype(int).tolist()) for i in range(300)] + [(7, [90] * 12)] * 8
    table = spark.createDataFrame(rows, "id long, terms array<long>")
    asked = spark.createDataFrame([(7, [90] * 12)], table.schema)
    want = sorted((-int(np.dot([90] * 12, v)), i) for i, v in rows if i != 7)[:5]
    assert [(-r.score, r.id) for r in topk.top_k(table, asked).orderBy("rank").collect()] == want


def test_extraction_on_held_out_pages(spark):
    pages = [extraction.leaf_blocks(p, labelled=True) for p in labelled_pages(100, seed=77)]
    field = extraction.BlockField.fit([extraction.leaf_blocks(p, labelled=True) for p in labelled_pages()])
    blocks = [(b.label, label) for p in pages for b, label in zip(p, field.decode(p))]
    assert sum(a == b for a, b in blocks) / len(blocks) > 0.99
    rows = [(1, "u", "<nav><a href=x>Menu</a></nav><article><h1>Title</h1><p>One &amp;\n two.<script>no</script><p>Three."
             "<div class=comments><p>Nice post!</p></div></article><footer>(c)</footer>"), (2, None, None), (3, "u", "")]
    got = {r.page_id: r.text for r in extraction.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "Title\nOne & two.\nThree.", 2: "", 3: ""}


def test_extraction_of_usual_page_shapes(spark):
    """Classes of the whole page, a form around it, and attributes named like
    the labels of the training pages."""
    page = ("<nav><a href=x>Menu</a></nav><div class=post-content><p>First part, with words.</p><p>Second part.</p></div>"
            "<form class=search><p>Search here</p></form><div class=sidebar><p>Other posts.</p></div>")
    shapes = [f"<body>{page}", f'<html class="no-js menu"><body class="has-sidebar single-post comments-open">{page}',
              f'<body><form method="post" id="form1">{page}</form>',
              f'<head><script data-main="js/app" src="require.js"></script></head><body><div data-main="x">{page}</div>']
    rows = list(enumerate(shapes))
    got = {r.page_id: r.text for r in extraction.extract_main_text(
        spark.createDataFrame(rows, "page_id long, html string").withColumn("url", F.lit("u"))).collect()}
    assert got == {i: "First part, with words.\nSecond part." for i, _ in rows}


def test_decoding_finds_the_best_labelling():
    """Compared with the score of every possible labelling."""
    rng = np.random.default_rng(6)
    for n in range(1, 9):
        field = extraction.BlockField({f"<t{i}>": rng.normal() for i in range(n)}, rng.normal(size=(2, 2)))
        blocks = [extraction.Block("x", 0, frozenset([f"<t{i}>"]), None) for i in range(n)]
        score = lambda labels: sum(y * field.weights[f"<t{i}>"] for i, y in enumerate(labels)) + sum(
            field.steps[a, b] for a, b in zip(labels, labels[1:]))
        assert tuple(field.decode(blocks)) == max(product((0, 1), repeat=n), key=score)


def test_text_after_an_open_head():
    for rest in ("<body><p>Shown.", "<p>Shown.", "<b>Shown.</b>", "Shown.", "<script>no</script><div>Shown.</div>"):
        blocks = extraction.leaf_blocks(f"<html><head> <meta charset=utf-8><title>Hidden</title>\n{rest}")
        assert [b.text for b in blocks] == ["Shown."]


def test_unknown_declarations_are_skipped():
    for odd in ("<![x y]>", "<![ b>", "<![if !IE]>", "<![CDATA[x]]>", "<!x y>"):
        assert [b.text for b in extraction.leaf_blocks(f"<p>One.</p>{odd}<p>Two.</p>")] == ["One.", "Two."]
    assert extraction.leaf_blocks("<p>One.</p><![ b")[0].text == "One."


def brute_counts(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(inside))


def test_quality_counts_and_verdicts(spark, docs):
    more = [(900, prose(80) + "\n" + prose(30) + " # $ |"), (901, ("a b c d e f g\n" * 4) + prose(50)),
            (902, "\n".join("LOUD!! " * 12 for _ in range(4)) + prose(11)), (903, prose(90) + "\nAll rights reserved."),
            (904, " | ".join(VOCABULARY[:60]))]
    table = docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))
    texts = {(r.doc_id, brute_counts(r.text)) for r in table.collect()}
    got = quality.judge(table).collect()
    assert {(r.doc_id, (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)) for r in got} == texts
    for r in got:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
    kept = {r.doc_id: r.kept for r in got}
    assert kept[900] and kept[903] and kept[105] and not (kept[902] or kept[904] or kept[0])
    assert next(r.clean_text for r in got if r.doc_id == 903) == more[3][1].split("\n")[0]
    clean = quality.keep_clean(docs)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in clean.collect()) == sorted(
        r.doc_id or 0 for r in quality.judge(docs).collect() if r.kept)


def test_repeated_passages_go_from_all_but_the_first(spark):
    rng = random.Random(9)
    shared, other = prose(70, rng), [prose(50, rng) for _ in range(6)]
    texts = [other[0] + " " + shared + " " + other[1], other[2] + "\n" + shared + "\n" + other[3],
             other[4] + " Some lead " + shared + " tail " + other[5], "Short stock phrase here.", "Short stock phrase here.",
             None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in passages.drop_repeated_passages(table).collect()}
    assert [got[i].text for i in (0, 3, 4, 5, 6)] == [texts[i] for i in (0, 3, 4, 5, 6)]
    for i in (1, 2):
        (cut,) = got[i].removed
        assert cut.kept_in == 0 and got[i].text == texts[i][:cut.start] + texts[i][cut.end:]
        assert len(texts[i][cut.start:cut.end].split()) > 55 and texts[i][cut.start:cut.end].strip() in texts[0]


def brute_repeats(texts: dict[int, str], size: int) -> dict[int, str]:
    """Words left when every window of ``size`` words that came before goes."""
    seen, left = {}, {}
    for doc, text in sorted(texts.items()):
        words, gone = text.split(), set()
        for i in range(len(words) - size + 1):
            first = seen.setdefault(tuple(words[i:i + size]), (doc, i))
            if first[0] != doc or i >= first[1] + size:
                gone.update(range(i, i + size))
        left[doc] = " ".join(w for i, w in enumerate(words) if i not in gone)
    return left


def test_passages_inside_sentences_go_whole(spark):
    """Also those of one long sentence, and pieces of several documents."""
    rng = random.Random(12)
    words = lambda n: " ".join(rng.choice(VOCABULARY) for _ in range(n))
    long, parts = words(53) + ".", [words(n) for n in (29, 30, 31, 45, 90)]
    texts = {0: f"{words(20)}. {long} {words(9)}", 1: f"{words(8)} {long} {words(12)}", 2: words(5) + " again" * 99}
    texts |= {10 + i: " ".join(x for p in rng.sample(parts, 3) for x in (p, words(rng.randint(0, 3)))) for i in range(40)}
    table = spark.createDataFrame([*texts.items()], "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in passages.drop_repeated_passages(table).collect()}
    assert {d: " ".join(r.text.split()) for d, r in got.items()} == brute_repeats(texts, 30)
    assert texts[1][got[1].removed[0].start:got[1].removed[0].end].strip() == long


def test_short_lines_count_in_passages(spark):
    """Repeated lists of short lines go; short values of one's own stay."""
    listed = "\n".join(VOCABULARY[:40])
    form = [" ".join(VOCABULARY[i:i + 12]) + "." for i in range(100, 160, 12)]
    texts = [listed, f"Own start.\n{listed}\nOwn end.", *("\n".join(f"{x}\n{v} {i}." for i, x in enumerate(form))
                                                          for v in ("Ann", "Bob"))]
    table = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in passages.drop_repeated_passages(table).collect()}
    assert got == {0: texts[0], 1: "Own start.\n\nOwn end.", 2: texts[2], 3: texts[3]}


def test_mix_meets_its_targets(spark):
    rows = [(i, prose(20), f"s{min(i % 10, 3)}", "en" if i % 3 else None) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    drawn = mixing.mix_to_targets(table, {"source": F.col("source"), "lang": F.col("lang")},
                                  {"source": 0.5, "lang": 1.0}, F.lit(1))
    assert drawn.columns == [*table.columns, "_probability"]
    got = {r.source: r["count"] for r in drawn.groupBy("source").count().collect()}
    present = Counter(r[2] for r in rows)
    scale = sum(n ** 0.5 for n in present.values())
    for source, n in present.items():
        assert abs(got[source] / sum(got.values()) - n ** 0.5 / scale) < 0.04


def test_rare_sources_do_not_shrink_the_mix(spark):
    rows = [(i, prose(5), "rare" if i < 2 else "common") for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    drawn = mixing.mix_to_targets(table, {"source": F.col("source")}, {"source": 0.5}, F.lit(1))
    got = Counter(r.source for r in drawn.collect())
    rare = 3000 * 2 ** 0.5 / (2 ** 0.5 + 2998 ** 0.5)
    assert abs(got["rare"] - rare) <= 2 and abs(got["common"] - (3000 - rare)) < 60


def test_raking_equals_numpy(spark):
    rng = np.random.default_rng(5)
    mass = rng.integers(1, 90, (3, 4)).astype(float)
    mass[1, 2] = 0
    want, rows_to, columns_to = mass.copy(), np.array([0.2, 0.5, 0.3]), np.array([0.1, 0.2, 0.3, 0.4])
    for _ in range(200):
        want *= (rows_to * mass.sum() / want.sum(axis=1))[:, None]
        want *= columns_to * mass.sum() / want.sum(axis=0)
    cells = spark.createDataFrame([(f"a{i}", f"b{j}", float(mass[i, j])) for i in range(3) for j in range(4)],
                                  "a string, b string, mass double")
    target = lambda name, shares: spark.createDataFrame([(f"{name}{i}", float(x)) for i, x in enumerate(shares)],
                                                        "value string, share double")
    got = mixing.rake(cells, {"a": target("a", rows_to), "b": target("b", columns_to)}, tolerance=1e-9, max_rounds=30)
    assert {(r.a, r.b): r.fitted for r in got.collect()} == pytest.approx(
        {(f"a{i}", f"b{j}"): want[i, j] for i in range(3) for j in range(4)}, rel=1e-5)


def test_mix_keeps_texts_without_words_and_all_columns(spark):
    rows = [(i, None if i % 5 == 0 else "some words", "blank" if i % 5 == 0 else "full", i) for i in range(50)]
    names = "doc_id long, text string, source string, `key 0` long"
    table = spark.createDataFrame(rows, names).withColumns({c: F.col("key 0") for c in (
        "_weight", "_copies", "ratio", "row", "weight", "digest", "copies", "expected", "_probability")})
    drawn = mixing.mix_to_targets(table, {"source": F.col("source")}, {"source": 0.5}, mixing.token_count(F.col("text")))
    assert sorted(drawn.columns) == sorted(table.columns)
    got = drawn.collect()
    assert sorted(r.doc_id for r in got) == list(range(50)) and all(r.ratio == r["key 0"] == r.doc_id for r in got)
    assert {r._probability for r in got} == {1.0}


def test_keep_first_with_clashing_columns(spark):
    text = prose(30)
    table = spark.createDataFrame([(1, text, 1), (2, text, 1), (3, prose(30), 2)], "doc_id long, text string, _other long")
    kept = simhash.keep_first(table.withColumn("component_id", F.lit(1)))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_empty_tables_give_no_rows(spark, docs, empty):
    file = tokenizer_path(WORD)
    folder = new_folder(spark, "tokens")
    token_files.write_token_files(empty, folder, file, 1)
    results = [simhash.simhash_groups(empty), token_counts.count_tokens(empty, tokenizer_path(BYTE)),
               bpe.decode(bpe.encode(empty, file), file), token_files.read_token_files(spark, folder),
               quality.judge(empty), passages.drop_repeated_passages(empty),
               mixing.mix_to_targets(empty, {"source": F.col("source")}, {"source": 1.0}, F.lit(1))]
    assert [r.count() for r in results] == [0] * len(results)
    assert passages.drop_repeated_passages(docs).count() == docs.count()
