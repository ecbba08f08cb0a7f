"""Profiles made from schemas, basket pairs, and tables that many jobs write."""

from __future__ import annotations

import math
import os
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import combinations

import pandas as pd
import pytest

from bizspark import sinks
from bizspark.operators import baskets
from bizspark.operators.merge import compact, merge_batches, read_batch_log, read_current
from bizspark.operators.profile import column_statistics
from bizspark.plans import payments, warehouse


def test_profile_equals_pandas(spark, sf0001):
    got = {(r.table_name, r.column_name): r for r in warehouse.warehouse_column_profile(spark, sf0001).collect()}
    for name in warehouse.RAW_TABLES:
        frame = pd.read_parquet(os.path.join(sf0001, f"{name}.parquet"))
        assert [c for t, c in got if t == name] == list(frame.columns)
        for at, column in enumerate(frame.columns, 1):
            r, values = got[name, column], frame[column].dropna()
            assert (r.position, r.rows, r.non_null) == (at, len(frame), len(values))
            if r.data_type in ("string", "timestamp", "date"):
                assert r.mean is r.std is r.min is r.max is None
            else:
                values = values.astype(float)
                assert [r.mean, r.std, r.min, r.max] == pytest.approx(
                    [values.mean(), values.std(), values.min(), values.max()], rel=1e-9)


def test_profile_covers_any_schema(spark):
    rows = [(1, float("nan"), None, [1], 2.5), (None, 3.0, None, None, 3.5)]
    table = spark.createDataFrame(rows, "`a.b` tinyint, x double, nothing decimal(9,2), list array<int>, f float")
    got = {r.column_name: r for r in column_statistics(table).collect()}
    assert (got["a.b"].mean, got["a.b"].std, got["a.b"].non_null) == (1.0, None, 1)
    assert (got["x"].max, got["x"].non_null) == (3.0, 1)
    assert (got["nothing"].data_type, got["nothing"].mean, got["nothing"].non_null) == ("decimal(9,2)", None, 0)
    assert (got["list"].non_null, got["list"].max) == (1, None) and math.isclose(got["f"].std, 0.5 ** 0.5)
    assert {r.rows for r in column_statistics(table.limit(0)).collect()} == {0}


@pytest.mark.parametrize("piece", [500, 7])
def test_pairs_equal_brute_force(spark, monkeypatch, piece):
    """One basket holds every item; with small pieces it is dealt out."""
    monkeypatch.setattr(baskets, "PIECE_ITEMS", piece)
    made = {b: {(b * k) % 60 for k in range(b % 9)} for b in range(80)} | {999: set(range(60))}
    rows = [(b, i) for b, items in made.items() for i in items] * 2 + [(5, None), (None, 5), (None, 6)]
    got = baskets.pair_counts(spark.createDataFrame(rows, "b long, i long"), "b", "i").collect()
    want = Counter(pair for items in made.values() for pair in combinations(sorted(items), 2))
    assert {(r.item_a, r.item_b): r.baskets for r in got} == want and len(got) == len(want) == 60 * 59 // 2


def test_many_jobs_write_one_log(spark, scratch_dir):
    path = os.path.join(scratch_dir, "log")
    assert sinks.read_appended(spark, path, sinks.AUDIT_SCHEMA).count() == 0
    with ThreadPoolExecutor(4) as threads:
        list(threads.map(lambda i: sinks.log_stage(spark, path, f"run{i}", "job", "load", {"rows": i}), range(32)))
    log = sinks.read_appended(spark, path, sinks.AUDIT_SCHEMA)
    assert sorted(r.value for r in log.collect()) == list(range(32))


def test_merges_at_the_same_time_lose_nothing(spark, scratch_dir):
    def merge(i):
        rows = spark.createDataFrame([(k, 10 * i + k % 3, f"day{i}") for k in range(i, i + 5)], "id long, v long, b string")
        return merge_batches(spark, scratch_dir, rows, "b", "id", "v")

    assert read_current(spark, scratch_dir, "id", "v") is None
    with ThreadPoolExecutor(4) as threads:
        assert list(threads.map(merge, range(8))) == [[f"day{i}"] for i in range(8)]
    want = {k: max(10 * i + k % 3 for i in range(8) if i <= k < i + 5) for k in range(12)}
    current = lambda: {r.id: r.v for r in read_current(spark, scratch_dir, "id", "v").collect()}
    assert current() == want
    compact(spark, scratch_dir, "id", "v")
    assert current() == want
    merge(9)
    assert current() == want | {k: 90 + k % 3 for k in range(9, 14)}
    assert read_batch_log(spark, scratch_dir).count() == 9


def test_audits_at_the_same_time(spark, sf0001, scratch_dir):
    with ThreadPoolExecutor(3) as threads:
        runs = list(threads.map(lambda _: payments.feed_audit_job(spark, sf0001, scratch_dir).collect(), range(3)))
    assert sorted(runs[0]) == sorted(runs[1]) == sorted(runs[2]) and len(runs[0]) == 19


def test_audit_deals_a_large_feed_over_more_tasks(spark, sf0001, monkeypatch):
    want = {tuple(r) for r in payments._audit_counts(spark, sf0001).collect()}
    monkeypatch.setattr(payments, "AUDIT_ROWS", 100)
    counts = payments._audit_counts(spark, sf0001)
    parts = -(-dict(want)["rows"] // 100)
    assert parts > 8 and "hashpartitioning(transaction_id#" in (plan := counts._jdf.queryExecution().toString())
    assert f", {parts})" in plan and {tuple(r) for r in counts.collect()} == want
