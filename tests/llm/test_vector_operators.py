"""Hard negatives and whitening against brute-force versions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from bizspark.llm import hard_negatives, whitening
from bizspark.llm.vectors import whole_vectors


def brute_negatives(rows, anchors, positives=5, negatives=10):
    """(anchor, positive, rank) -> (negative, scores), from all pairs of rows."""
    found = {}
    for a, label, vector in anchors:
        scored = sorted((-int(np.dot(vector, v)), i, other) for i, other, v in rows)
        best = [(-s, i) for s, i, other in scored if other == label and i != a][:positives]
        for score, positive in best:
            hard = [(-s, i) for s, i, other in scored if other != label and 30 * score <= -100 * s <= 90 * score]
            found |= {(a, positive, rank): (i, score, s) for rank, (s, i) in enumerate(hard[:negatives], 1)}
    return found


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    """Also with ties, copies of a row, and several blocks of rows."""
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 120)
    rng = np.random.default_rng(2)
    rows = [(i, i % 3, rng.integers(-4, 9, 6).tolist()) for i in range(200)]
    rows += [(i, 1, [5] * 6) for i in range(200, 215)] + [(300, 9, [1] * 6), (301, 0, [0] * 6), (302, 0, [-7] * 6)]
    odd = [(None, 1, [1] * 6), (900, None, [1] * 6), (901, 1, None)]
    table = spark.createDataFrame(rows + odd, "id long, label int, terms array<long>").withColumn("rank", F.lit("clash"))
    got = hard_negatives.mine_hard_negatives(table, table.filter("id % 10 = 0 or id > 298")).collect()
    want = brute_negatives(rows, [r for r in rows if r[0] % 10 == 0 or r[0] > 298])
    assert len(got) == len(want) > 300
    assert {(r.anchor_id, r.positive_id, r["rank"]): (r.negative_id, r.positive_score, r.negative_score) for r in got} == want


def test_hard_negatives_of_few_rows(spark):
    table = spark.createDataFrame([(1, 1, [9]), (2, 1, [9]), (3, 2, [5]), (3, 2, [5])], "id long, label int, terms array<long>")
    got = hard_negatives.mine_hard_negatives(table, table.filter("id = 1")).collect()
    assert [tuple(r) for r in got] == [(1, 2, 1, 3, 81, 45), (1, 2, 2, 3, 81, 45)]
    none = table.limit(0)
    assert hard_negatives.mine_hard_negatives(none, none).count() == hard_negatives.mine_hard_negatives(table, none).count() == 0


def test_rank_one_terms_give_the_spectrum():
    """Of ordinary vectors, and where eigenvalues repeat or vanish."""
    rng = np.random.default_rng(1)
    for rows in (rng.normal(0, 40, (150, 16)), np.repeat(rng.integers(-3, 4, (20, 8)), 3, 0).astype(float),
                 rng.integers(-99, 99, (5, 12)).astype(float), np.outer(rng.integers(0, 9, 30), np.arange(6)).astype(float),
                 np.ones((4, 3))):
        parts = []
        for part in np.array_split(rows, 3):
            parts.append(whitening.Spectrum.empty(rows.shape[1]))
            for vector in part:
                parts[-1].add(vector)
        whole = parts[0]
        for other in parts[1:]:
            whole.combine(other)
        apart = rows - rows.mean(axis=0)
        rebuilt = whole.vectors * whole.values @ whole.vectors.T
        assert np.allclose(rebuilt, apart.T @ apart, atol=1e-10 * (apart ** 2).sum() + 1e-12)
        assert np.allclose(whole.vectors.T @ whole.vectors, np.eye(rows.shape[1]), atol=1e-12)
        assert whole.n == len(rows) and np.allclose(whole.mean, rows.mean(axis=0))


def test_whitening_equals_a_direct_decomposition(spark, monkeypatch):
    monkeypatch.setattr(whitening, "COMBINED", 2)
    rng = np.random.default_rng(3)
    made = (rng.normal(0, 1, (300, 8)) @ np.diag([90, 60, 40, 25, 9, 5, 3, 1])).round().astype(int)
    rows = [(i, v.tolist()) for i, v in enumerate(made)] + [(500 + i, made[0].tolist()) for i in range(60)] + [(999, None)]
    table = spark.createDataFrame(rows, "id long, terms array<long>").repartition(5)
    fit = np.unique(made, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, basis = np.linalg.eigh(np.cov(fit.T, bias=True))
    got = whitening.whiten(table).collect()
    assert len(got) == 4 * 360
    of = dict(rows)
    for r in got:
        e, b = values[-r.component], basis[:, -r.component]
        vector = np.array(of[r.id])
        assert abs(abs(r.whitened) - abs((vector - total / n) @ b / np.sqrt(e))) < 1e-9
        assert r.n == n and r.deviation == ((n * vector - total) ** 2).sum()
        assert abs(r.explained - e / values.sum()) < 1e-12 and r.identity_error < 1e-9
    signs = {(r.component, np.sign(r.whitened)) for r in got if r.id in (0, 500, 559)}
    assert len(signs) == 4


@pytest.mark.parametrize("rows", [[], [(1, [3, 4]), (2, [3, 4])], [(1, None)]])
def test_whitening_without_variance_gives_no_rows(spark, rows):
    assert whitening.whiten(spark.createDataFrame(rows, "id long, terms array<long>")).count() == 0


def test_whitening_of_one_dimension_and_short_vectors(spark):
    table = spark.createDataFrame([(1, [2, 0]), (2, [4]), (3, [6, 0])], "id long, terms array<long>")
    got = {r.id: abs(r.whitened) for r in whitening.whiten(table).collect()}
    assert got == pytest.approx({1: 1.5 ** 0.5, 2: 0, 3: 1.5 ** 0.5}, abs=1e-12)


def test_deviations_beyond_64_bits_are_null(spark):
    table = spark.createDataFrame([(1, [2 ** 40]), (2, [-2 ** 40]), (3, [5])], "id long, terms array<long>")
    assert {r.id: r.deviation for r in whitening.whiten(table).collect()} == {1: None, 2: None, 3: 100}


def test_whole_vectors_leave_out_broken_ones(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, -0.001], 4), (2, None, 4), (3, [0.1, None], 4), (4, [nan, 0.1], 4), (5, [-inf, 0.1], 4), (6, [], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    assert [tuple(r) for r in whole_vectors(table, "label").collect()] == [(1, 4, [128, -1]), (6, None, [])]
