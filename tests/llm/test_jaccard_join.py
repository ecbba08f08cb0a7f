"""The Jaccard join against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from bizspark.llm import jaccard_join

RNG = random.Random(8)
WORDS = ["".join(RNG.choice("abcdefghij") for _ in range(RNG.randint(2, 7))) for _ in range(3000)]


def brute_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def brute_groups(texts, size, percent):
    sets, group = {d: brute_set(t, size) for d, t in texts.items()}, {d: d for d in texts}
    links = [(a, b) for a in texts for b in texts if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return {d: (len(sets[d]), group[d]) for d in texts}


def edited(words, edits):
    words = list(words)
    for _ in range(edits):
        words[RNG.randrange(len(words))] = RNG.choice(WORDS)
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: groups of near copies around the limit, a passage
    that many share, small and odd texts."""
    made = {i: t for i, t in enumerate(["", None, " \n", "one", "One", "two words", "Two Words", "a b c", "x " * 300,
                                        "x " * 200, "é ß", "É ß", "a\x1cb c\x85d"])}
    passage = RNG.choices(WORDS, k=60)
    for g in range(12):
        base = RNG.choices(WORDS, k=RNG.choice((12, 40, 150, 600)))
        for _ in range(RNG.randint(1, 6)):
            made[len(made)] = edited(base + passage * (g % 3 == 0), RNG.randint(0, len(base) // 30))
    crowd = RNG.choices(WORDS, k=120)
    for _ in range(40):
        made[len(made)] = edited(crowd, RNG.randint(0, 4))
    for _ in range(30):
        made[len(made)] = " ".join(RNG.choices(WORDS, k=20) + passage)
    return made


@pytest.mark.parametrize("block, size, percent", [(1 << 21, 3, 90), (2000, 3, 90), (600, 5, 80)])
def test_groups_equal_brute_force(spark, texts, monkeypatch, block, size, percent):
    """Small blocks make prefixes longer and deal one group to several tasks."""
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block)
    table = spark.createDataFrame([(d, t, "clash") for d, t in texts.items()], "doc_id long, text string, n string")
    got = jaccard_join.similar_groups(table.repartition(3), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_groups(texts, size, percent)


def test_rows_without_id_and_repeated_rows(spark):
    long = " ".join(WORDS[:50])
    rows = [(5, long), (5, long), (None, long), (None, "other words only"), (None, None), (3, long + " end"), (5, "else")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, jaccard_join.similar_groups(table, 3, 90).collect()), key=str)
    assert got == sorted([(5, 48, 3), (5, 48, 3), (None, 48, 3), (None, 1, None), (None, 0, None), (3, 49, 3), (5, 1, 3)], key=str)
    assert jaccard_join.similar_groups(table.limit(0)).count() == 0
