"""Operators checked on small hand-built rows (including odd ones) against
brute force or worked values."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from bizspark.functions.tsql import like_brackets, month_diff, rstrip_ws, strip_ws, \
    week_of_year_sunday
from bizspark.operators.globalrank import cumulative_sum_global, ordinal_global, \
    percent_rank_global, percent_ranks
from bizspark.operators.integrity import fk_check
from bizspark.operators.rfm import SEGMENT_RULES, segment
from bizspark.operators.versions import latest_version


def test_week_of_year_matches_brute_force(spark):
    days = [dt.date(1995, 1, 1) + dt.timedelta(days=i) for i in range(0, 366 * 32, 1)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = {r["d"]: r["w"] for r in df.select("d", week_of_year_sunday(F.col("d")).alias("w"))
           .collect()}
    for d in days:
        jan1 = dt.date(d.year, 1, 1)
        # Sunday-start weeks: shift so that the week of 1 January is week 1.
        offset = (jan1.weekday() + 1) % 7
        assert got[d] == (d.timetuple().tm_yday - 1 + offset) // 7 + 1


def test_month_diff_counts_boundaries(spark):
    df = spark.createDataFrame([(dt.datetime(2019, 1, 31, 23), dt.datetime(2019, 2, 1, 1)),
                                (dt.datetime(2019, 1, 1), dt.datetime(2019, 1, 31)),
                                (dt.datetime(2018, 12, 15), dt.datetime(2019, 3, 1))],
                               "a timestamp, b timestamp")
    assert [r[0] for r in df.select(month_diff(F.col("a"), F.col("b"))).collect()] == [1, 0, 3]


def test_segments_of_all_64_codes(spark):
    codes = ["".join(map(str, c)) for c in itertools.product([1, 2, 3, 4], repeat=3)]
    df = spark.createDataFrame([(c,) for c in codes], "code string")
    got = {r["code"]: r["s"] for r in df.select("code", segment(F.col("code")).alias("s"))
           .collect()}
    import re
    for c in codes:
        want = "unknown"
        for pattern, name in SEGMENT_RULES:
            if re.fullmatch(pattern, c):
                want = name
                break
        assert got[c] == want
    assert sum(1 for v in got.values() if v == "unknown") == 4
    assert got["241"] == "unknown" and got["111"] == "Best Customers"


def test_like_brackets(spark):
    df = spark.createDataFrame([("321",), ("421",), ("521",), ("32",), ("3214",)], "c string")
    got = [r[0] for r in df.select(like_brackets(F.col("c"), "[3-4]2[1-4]")).collect()]
    assert got == [True, True, False, False, False]


def test_unicode_strip(spark):
    # Made-up strings with no-break and ideographic spaces.
    df = spark.createDataFrame([("  Water 　\n",), (None,), ("x",)], "s string")
    rows = df.select(strip_ws(F.col("s")), rstrip_ws(F.col("s"))).collect()
    assert rows[0][0] == "Water" and rows[0][1] == "  Water"
    assert rows[1][0] is None and rows[2][0] == "x"


def _naive_percent_rank(values, descending, nulls_last):
    keyed = [v for v in values]
    n = len(keyed)

    def key(v):
        if v is None:
            return (1 if nulls_last else -1, 0)
        return (0, -v if descending else v)
    out = []
    for v in keyed:
        before = sum(1 for u in keyed if key(u) < key(v))
        out.append(0.0 if n == 1 else before / (n - 1))
    return out


@pytest.mark.parametrize("descending,nulls_last", [(False, False), (True, True), (True, False)])
def test_percent_rank_global_matches_naive(spark, descending, nulls_last):
    rnd = random.Random(7)
    values = [rnd.choice([None, 1, 2, 2, 3, 5, 8, 8, 8, 13]) for _ in range(300)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    got = {r["id"]: r["r"] for r in percent_rank_global(
        df, "v", "r", ascending=not descending, nulls_last=nulls_last, buckets=5).collect()}
    want = _naive_percent_rank(values, descending, nulls_last)
    for i, w in enumerate(want):
        assert got[i] == pytest.approx(w)


@pytest.mark.parametrize("buckets", [1, 9])
def test_percent_ranks_of_several_measures_match_naive(spark, buckets):
    rnd = random.Random(5)
    rows = [(i, rnd.choice([None, 1, 2, 3]), 7.0 if i % 3 else rnd.random(), None) for i in range(400)]
    df = spark.createDataFrame(rows, "id int, a int, b double, c long").repartition(4)
    got = {r["id"]: r for r in percent_ranks(df, {"ra": ("a", F.asc), "rb": ("b", F.desc_nulls_last), "rc": ("c", F.asc)},
                                             buckets).collect()}
    assert len(got) == len(rows) and set(got[0].asDict()) == {"id", "a", "b", "c", "ra", "rb", "rc"}
    for at, name, descending, nulls_last in ((1, "ra", False, False), (2, "rb", True, True), (3, "rc", False, False)):
        want = _naive_percent_rank([r[at] for r in rows], descending, nulls_last)
        assert [got[i][name] for i in range(400)] == pytest.approx(want)
    assert percent_ranks(df.limit(1), {"r": ("b", F.asc)}).first()["r"] == 0.0
    assert percent_ranks(df.filter("id < 0"), {"r": ("b", F.asc)}).count() == 0


def test_percent_rank_single_row_and_all_null(spark):
    one = spark.createDataFrame([(1, 5)], "id int, v int")
    assert percent_rank_global(one, "v", "r").first()["r"] == 0.0
    nulls = spark.createDataFrame([(1, None), (2, None)], "id int, v int")
    assert [r["r"] for r in percent_rank_global(nulls, "v", "r").collect()] == [0.0, 0.0]


def test_cumulative_sum_global_matches_window(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice([1, 2, 3, 3, 4, 10]), rnd.randint(-5, 50)) for i in range(200)]
    df = spark.createDataFrame(rows, "id int, v int, w int")
    got = {r["id"]: r["c"] for r in cumulative_sum_global(df, "v", "w", "c", ascending=False,
                                                          buckets=4).collect()}
    want = {r["id"]: r["c"] for r in df.withColumn(
        "c", F.sum("w").over(Window.orderBy(F.col("v").desc()))).collect()}
    assert got == want


def test_ordinal_global_is_a_permutation(spark):
    rnd = random.Random(5)
    base = dt.datetime(2020, 1, 1)
    rows = [(i, base + dt.timedelta(seconds=rnd.randint(0, 50))) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, t timestamp")
    got = ordinal_global(df, ["t", "id"], "o", buckets=6).collect()
    order = sorted(rows, key=lambda r: (r[1], r[0]))
    want = {r[0]: i + 1 for i, r in enumerate(order)}
    assert {r["id"]: r["o"] for r in got} == want


def test_ordinal_global_splits_a_hot_value(spark):
    rnd = random.Random(9)
    base = dt.datetime(2020, 1, 1)
    hot = base + dt.timedelta(seconds=17)
    rows = [(i, hot if i % 3 == 0 else base + dt.timedelta(seconds=rnd.randint(0, 40)))
            for i in range(900)]
    rows += [(5000, None), (None, hot)]
    df = spark.createDataFrame(rows, "id long, t timestamp")
    got = ordinal_global(df, ["t", "id"], "o", buckets=8).collect()

    def key(r):
        return (r[1] is not None, r[1] or base, r[0] is not None, r[0] or 0)
    want = [r[0] for r in sorted(rows, key=key)]
    assert [r["id"] for r in sorted(got, key=lambda r: r["o"])] == want
    assert sorted(r["o"] for r in got) == list(range(1, len(rows) + 1))


def test_latest_version_absorbs_replays(spark):
    rows = [(1, 10, "pending"), (1, 20, "final"), (1, 20, "final"), (2, 5, "x"), (3, 7, None)]
    df = spark.createDataFrame(rows, "k int, v int, p string")
    got = sorted(tuple(r) for r in latest_version(df, "k", "v").collect())
    assert got == [(1, 20, "final"), (2, 5, "x"), (3, 7, None)]


def test_fk_check_counts(spark):
    child = spark.createDataFrame([(1,), (1,), (2,), (None,), (9,), (9,), (8,)], "k int")
    parent = spark.createDataFrame([(1,), (2,), (2,), (3,)], "k int")
    r = fk_check(child, "k", parent, "k", "c.k->p.k").first()
    assert (r["child_rows"], r["orphan_rows"], r["orphan_keys"],
            r["parent_duplicate_keys"]) == (6, 3, 2, 1)


@pytest.mark.parametrize("gather", [3, 10_000])
def test_exact_quantiles_match_numpy(spark, gather):
    from bizspark.operators.profile import exact_quantiles
    rnd = np.random.default_rng(1)
    columns = {"a": rnd.integers(0, 50, 501).astype(float), "b": rnd.normal(size=37), "c": np.array([4.0]),
               "d": np.r_[np.full(300, 7.0), rnd.normal(7, 1, 201)], "e": np.array([])}
    rows = [tuple(float(v[i]) if i < len(v) else None for v in columns.values()) for i in range(501)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in columns)).repartition(3)
    qs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = exact_quantiles(df, list(columns), qs, gather)
    for name, values in columns.items():
        assert got[name] == (pytest.approx(np.quantile(values, qs)) if len(values) else [None] * 5)


def test_exact_quantiles_do_not_rest_on_the_sketch(spark, monkeypatch):
    """Bounds far from the wanted value only cost further steps."""
    from bizspark.operators import profile
    df = spark.range(200).selectExpr("cast(id as double) as v")
    look = profile._look_between

    def look_badly(column, low, high, before, size, positions, gather):
        if size <= gather:
            return look(column, low, high, before, size, positions, gather)
        least = F.expr(f"min({profile._inside(column, low, high)})")
        return F.array(*[F.array(least, least + 3) for _ in positions])
    monkeypatch.setattr(profile, "_look_between", look_badly)
    assert profile.exact_quantiles(df, ["v"], [0.9], gather=20) == {"v": [pytest.approx(179.1)]}


def test_histogram_edges(spark):
    from bizspark.operators.profile import histograms
    df = spark.createDataFrame([(0.0, 5.0), (10.0, 5.0), (1.0, 5.0), (9.99, None)],
                               "x double, y double")
    rows = {(r["column_name"], r["bin"]): r["count"] for r in histograms(df, ["x", "y"]).collect()}
    assert rows[("x", 0)] == 1 and rows[("x", 1)] == 1 and rows[("x", 9)] == 2
    assert rows[("y", 0)] == 3 and sum(rows[("y", b)] for b in range(10)) == 3
    assert len(rows) == 20


def test_gram_matrix_matches_numpy(spark):
    from bizspark.operators.matrix import gram_long
    rnd = np.random.default_rng(2)
    x = rnd.normal(size=(50, 4))
    df = spark.createDataFrame([(i, [float(v) for v in r]) for i, r in enumerate(x)],
                               "id int, v array<double>").repartition(3)
    g = {(r["i"], r["j"]): r["value"] for r in gram_long(df, "v", 4).collect()}
    want = x.T @ x
    for i in range(4):
        for j in range(4):
            assert g[(i, j)] == pytest.approx(want[i, j])


def test_matrix_product_long_form(spark):
    from bizspark.operators.matrix import multiply_long, transpose_long
    a = np.arange(9).reshape(3, 3).astype(float)
    b = np.arange(6).reshape(3, 2).astype(float)

    def long(m):
        return spark.createDataFrame([(i, j, float(m[i, j])) for i in range(m.shape[0])
                                      for j in range(m.shape[1])], "i int, j int, v double")
    c = {(r["i"], r["j"]): r["v"] for r in multiply_long(long(a), long(b)).collect()}
    want = a @ b
    assert all(c[(i, j)] == want[i, j] for i in range(3) for j in range(2))
    t = {(r["i"], r["j"]): r["v"] for r in multiply_long(transpose_long(long(b)), long(a))
         .collect()}
    assert all(t[(i, j)] == (b.T @ a)[i, j] for i in range(2) for j in range(3))


def test_ordinal_global_keeps_the_order_of_64_bit_ids(spark):
    ids = [2 ** 60 + i for i in range(500)]
    df = spark.createDataFrame([(i,) for i in reversed(ids)], "id long")
    got = {r["id"]: r["o"] for r in ordinal_global(df, ["id"], "o", buckets=7).collect()}
    assert got == {v: i + 1 for i, v in enumerate(ids)}


def test_percent_rank_is_zero_when_all_are_null_and_nulls_go_last(spark):
    nulls = spark.createDataFrame([(1, None), (2, None)], "id int, v int")
    got = percent_rank_global(nulls, "v", "r", ascending=False, nulls_last=True).collect()
    assert [r["r"] for r in got] == [0.0, 0.0]


def test_correlation_with_a_constant_column_is_null(spark):
    from bizspark.operators.profile import correlation_matrix
    df = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, 4.5), (4.0, 5.0, 7.0), (9.0, 5.0, None)],
                               "a double, b double, c double")
    got = {(r.col_a, r.col_b): r["corr"] for r in correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert got["a", "b"] is None and got["b", "b"] is None
    assert got["a", "c"] == pytest.approx(df.dropna().corr("a", "c"))


def test_correlations_over_shared_rows_match_numpy(spark):
    from bizspark.operators.profile import correlation_matrix
    rnd = np.random.default_rng(3)
    x = rnd.normal(size=(400, 4)) * [1, 10, 1e-3, 5] + [0, 1e8, 3, -2]
    x[:, 3] += x[:, 0]
    x[rnd.random(x.shape) < 0.2] = np.nan
    df = spark.createDataFrame([[None if np.isnan(v) else float(v) for v in row] for row in x],
                               "a double, b double, c double, d double").repartition(5)
    got = {(r.col_a, r.col_b): r["corr"] for r in correlation_matrix(df, list("abcd")).collect()}
    assert len(got) == 16
    for i, a in enumerate("abcd"):
        for j, b in enumerate("abcd"):
            shared = x[~np.isnan(x[:, i]) & ~np.isnan(x[:, j])]
            assert got[a, b] == pytest.approx(np.corrcoef(shared[:, i], shared[:, j])[0, 1], abs=1e-9)
    nothing = correlation_matrix(df.limit(0), ["a", "b"]).collect()
    assert [r["corr"] for r in nothing] == [None] * 4


def test_gender_is_cleaned_of_all_white_space(spark):
    from bizspark.plans.bank import normalise_gender
    df = spark.createDataFrame([("Female\t",), (" male",), ("x",), (None,)], "g string")
    assert [r[0] for r in df.select(normalise_gender(F.col("g"))).collect()] == ["Female", "Male", None, None]


def test_year_filter_reaches_the_order_line_scan(spark, sf0001):
    from bizspark.plans.sales import lines
    plan = lines(spark, sf0001, 2016)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date" in plan
