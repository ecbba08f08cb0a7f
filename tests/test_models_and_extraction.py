"""kNN, SMOTE, split, approximate measures, HTML extraction, merge and
stream restarts, checked against brute force, worked values or exact round
trips on rows the tests build."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F


def _points(spark, x, ids=None):
    ids = ids if ids is not None else list(range(len(x)))
    return spark.createDataFrame([(int(i), [float(v) for v in r]) for i, r in zip(ids, x)],
                                 "id long, vec array<double>")


def _brute(x, ids, k):
    d = ((x[:, None, :] - x[None, :, :]) ** 2).sum(-1)
    out = {}
    for a in range(len(x)):
        order = sorted((j for j in range(len(x)) if j != a), key=lambda j: (d[a, j], ids[j]))
        out[ids[a]] = [ids[j] for j in order[:k]]
    return out


def _brute_all(ids, x, k):
    out = {}
    for lo in range(0, len(x), 256):
        d = ((x[lo:lo + 256, None, :] - x[None, :, :]) ** 2).sum(-1)
        for a in range(d.shape[0]):
            d[a, lo + a] = np.inf
            out[ids[lo + a]] = list(ids[np.lexsort((ids, d[a]))[:k]])
    return out


def _exact_counts(sf, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW payment_transactions AS SELECT * FROM "
                f"read_parquet('{os.path.join(sf, 'payment_transactions.parquet')}')")
    con.execute(f"CREATE VIEW payment_scenarios AS SELECT * FROM "
                f"read_parquet('{os.path.join(sf, 'payment_scenarios.parquet')}')")
    return con.execute(sql).fetchall()


STATES = """WITH st AS (SELECT * FROM payment_transactions QUALIFY row_number() OVER
  (PARTITION BY transaction_id ORDER BY loaded_at DESC) = 1) """


def test_approx_monthly_customers_within_bounds(spark, sf001):
    from bizspark.plans.payments import approx_monthly_active_customers
    exact = {(y, m): n for y, m, n in _exact_counts(sf001, STATES + """
        SELECT year(transaction_time), month(transaction_time), count(DISTINCT customer_id)
        FROM st WHERE status_id = 1 AND transaction_time IS NOT NULL GROUP BY 1, 2""")}
    got = {(r[0], r[1]): r[2] for r in approx_monthly_active_customers(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= (0.05 * n if n >= 1000 else max(0.05 * n, 20))


def test_approx_quantiles_rank_within_one_percent(spark, sf001):
    from bizspark.plans.payments import approx_amount_quantiles
    amounts = {}
    for t, a in _exact_counts(sf001, STATES + """
        SELECT coalesce(s.transaction_type, 'unknown'), charged_amount FROM st
        LEFT JOIN payment_scenarios s USING (scenario_id)
        WHERE status_id = 1 AND charged_amount IS NOT NULL"""):
        amounts.setdefault(t, []).append(a)
    for r in approx_amount_quantiles(spark, sf001).collect():
        vals = sorted(amounts[r["transaction_type"]])
        n = len(vals)
        lo = np.searchsorted(vals, r["amount"], "left")
        hi = np.searchsorted(vals, r["amount"], "right")
        target = r["q"] * n
        assert r["amount"] in vals
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


# ---------------------------------------------------------------------------
# HTML
# ---------------------------------------------------------------------------

def _page(rows, nested_table=True):
    """A made-up ranking page: a table of other content first, then a table
    whose rows come from ``rows`` with entities, a dash cell, an unclosed td,
    a nested table and a row without a link."""
    body = ["<tr><th>Country</th><th>Region</th><th>GDP</th></tr>",
            "<tr><td>World</td><td>—</td><td>1,000,000</td></tr>"]
    for name, gdp in rows:
        cell = "—" if gdp is None else f"{gdp:,}"
        body.append(f"<tr><td><span class='f'></span> <a href='/w'>{name.replace('&', '&amp;')}"
                    f"</a></td><td>R<td>{cell}\n</td></tr>")
    nested = "<table><tbody><tr><td>inner</td></tr></tbody></table>" if nested_table else ""
    return ("<html><body><table><tbody><tr><td>Contents</td></tr></tbody></table>"
            f"<table><tbody><tr><td>x{nested}</td></tr></tbody></table>"
            "<table><tbody>" + "".join(body) + "</tbody></table></body></html>")


# ---------------------------------------------------------------------------
# Merge and streams
# ---------------------------------------------------------------------------

FEED_SCHEMA = ("transaction_id long, customer_id long, transaction_time timestamp, "
               "scenario_id long, payment_channel_id long, platform_id long, "
               "promotion_id string, status_id int, charged_amount long, loaded_at timestamp")


def _feed_rows():
    """Made-up feed rows: a pending then final version, a verbatim replay, a
    success later reversed, a null time and a late row."""
    import datetime as dt
    t = dt.datetime
    return [
        (1, 10, t(2019, 1, 5, 10), 1000, 1, 1, None, 0, 100, t(2019, 1, 5, 10, 1)),
        (1, 10, t(2019, 1, 5, 10), 1000, 1, 1, None, 1, 100, t(2019, 1, 6, 9)),
        (1, 10, t(2019, 1, 5, 10), 1000, 1, 1, None, 1, 100, t(2019, 1, 6, 9)),
        (2, 11, t(2019, 1, 5, 12), 1000, 1, 1, "P", 1, None, t(2019, 1, 5, 12, 5)),
        (3, 10, t(2019, 1, 4, 8), 1021, 2, 2, None, 1, 50, t(2019, 1, 4, 8, 1)),
        (3, 10, t(2019, 1, 4, 8), 1021, 2, 2, None, -3, 50, t(2019, 3, 1)),
        (4, 12, None, None, None, None, None, 1, 70, t(2019, 1, 7)),
        (5, 11, t(2019, 1, 2, 9), 1000, 1, 1, None, 1, 30, t(2019, 4, 20)),
    ]


def _write_feed_files(spark, folder, rows, groups):
    df = spark.createDataFrame(rows, FEED_SCHEMA)
    for i, idx in enumerate(groups):
        spark.createDataFrame([rows[j] for j in idx], FEED_SCHEMA).coalesce(1) \
            .write.parquet(os.path.join(folder, f"part{i}"))
    return df


def _latest(rows):
    best = {}
    for r in rows:
        if r[0] not in best or r[9] > best[r[0]][9]:
            best[r[0]] = r
    return best


def test_merge_is_idempotent_and_order_free(spark, scratch_dir):
    from bizspark.operators.merge import merge_batches, read_current
    rows = _feed_rows()
    df = spark.createDataFrame(rows, FEED_SCHEMA).withColumn(
        "_batch", F.date_format(F.to_date("loaded_at"), "yyyy-MM-dd"))
    want = sorted(_latest(rows).values())
    days = sorted(r[0] for r in df.select("_batch").distinct().collect())
    for order, table in [(days, "a"), (list(reversed(days)), "b")]:
        path = os.path.join(scratch_dir, table)
        for d in order:
            merge_batches(spark, path, df.filter(F.col("_batch") == d), "_batch",
                          "transaction_id", "loaded_at")
        # All batches once more: known versions change nothing.
        assert sorted(merge_batches(spark, path, df, "_batch", "transaction_id", "loaded_at")) == days
        got = sorted(tuple(r) for r in read_current(spark, path, "transaction_id", "loaded_at").select(
            *[c.split()[0] for c in FEED_SCHEMA.split(", ")]).collect())
        assert got == want


def test_merge_takes_a_second_file_of_a_logged_day(spark, scratch_dir):
    from bizspark.operators.merge import merge_batches, read_current
    path = os.path.join(scratch_dir, "late")
    for rows in ([(1, 10, "d1"), (2, 10, "d1")], [(3, 10, "d1"), (1, 9, "d1"), (2, 11, "d1")]):
        merge_batches(spark, path, spark.createDataFrame(rows, "id long, v long, b string"), "b", "id", "v")
    assert sorted(map(tuple, read_current(spark, path, "id", "v").collect())) == [(1, 10), (2, 11), (3, 10)]


def test_streams_survive_restart(spark, scratch_dir):
    from bizspark.streaming import feed
    rows = _feed_rows()
    src = os.path.join(scratch_dir, "feed")
    # Later versions land first for transaction 3 and 5.
    _write_feed_files(spark, src, rows, [[5, 7], [0, 1], [2, 3, 4, 6]])
    src = os.path.join(src, "part*", "*.parquet")
    out = os.path.join(scratch_dir, "days")
    ck = os.path.join(scratch_dir, "ck")
    feed.stream_daily_success(spark, src, out, ck, max_files=1)
    # Restart on the same checkpoint with nothing new: no change.
    feed.stream_daily_success(spark, src, out, ck, max_files=1)
    got = sorted(tuple(r) for r in feed.read_daily_success(spark, out).collect())
    import datetime as dt
    assert got == [(dt.date(2019, 1, 2), 1, 1, 30), (dt.date(2019, 1, 5), 2, 2, 100)]
    table = os.path.join(scratch_dir, "state")
    ck2 = os.path.join(scratch_dir, "ck2")
    q = feed.stream_current_state(spark, src, table, ck2, max_files=1)
    q.awaitTermination()
    cur = {r["transaction_id"]: r["status_id"] for r in feed.read_current_state(spark, table)
           .collect()}
    assert cur == {k: v[7] for k, v in _latest(rows).items()}
    firsts = os.path.join(scratch_dir, "firsts")
    feed.stream_first_purchase(spark, src, firsts, os.path.join(scratch_dir, "ck3"), max_files=2)
    got = sorted(tuple(r) for r in feed.read_new_customers(spark, firsts).collect())
    # Transaction 4 has no time and never counts; customer 11 first paid on 2 January.
    assert got == [(dt.date(2019, 1, 2), 1), (dt.date(2019, 1, 5), 1)]


def test_stream_stopped_between_its_writes(spark, scratch_dir, monkeypatch):
    """The job fails after the versions of a micro-batch are stored, and starts again."""
    import datetime as dt
    from bizspark.streaming import feed
    src, out, ck = (os.path.join(scratch_dir, x) for x in ("feed", "days", "ck"))
    _write_feed_files(spark, src, _feed_rows(), [[4, 0], [5, 1, 2], [3, 6, 7]])
    src, whole, calls = os.path.join(src, "part*", "*.parquet"), feed._append_changed, []

    def stop_once(*args):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        whole(*args)

    monkeypatch.setattr(feed, "_append_changed", stop_once)
    with pytest.raises(Exception):
        feed.stream_daily_success(spark, src, out, ck, max_files=1)
    feed.stream_daily_success(spark, src, out, ck, max_files=1)
    assert sorted(map(tuple, feed.read_daily_success(spark, out).collect())) == [
        (dt.date(2019, 1, 2), 1, 1, 30), (dt.date(2019, 1, 5), 2, 2, 100)]


def test_a_newer_page_without_cards_removes_the_old_cards(spark, scratch_dir):
    import datetime as dt
    from bizspark.sources.tables import CRAWLED_PAGES
    from bizspark.streaming import pages
    src, table, ck = (os.path.join(scratch_dir, x) for x in ("pages", "cards", "ck"))
    card = '<a class="product-item"><p class="card-name"> Book </p></a>'
    for page_id, html in [(1, card * 2), (2, "<p>Sold out</p>")]:
        spark.createDataFrame([(page_id, "bookshop", "u", dt.datetime(2024, 1, page_id), 200, html)],
                              CRAWLED_PAGES).write.mode("append").parquet(src)
        pages.stream_listing_cards(spark, src, table, ck)
        rows = [tuple(r) for r in pages.read_listing_cards(spark, table).orderBy("card_no").collect()]
        assert rows == ([("bookshop", "u", 0, 1, "Book"), ("bookshop", "u", 1, 1, "Book")] if page_id == 1 else [])


def test_results_of_an_earlier_run_stay_readable(spark, scratch_dir):
    from bizspark import sinks
    first = sinks.write_table(spark.range(3), scratch_dir)
    sinks.write_table(spark.range(5), scratch_dir)
    assert (first.count(), sinks.read_newest(spark, scratch_dir).count()) == (3, 5)


def test_customer_csv_round_trip(spark, scratch_dir):
    from bizspark.plans import bank
    from bizspark.sources.tables import BANK_CUSTOMERS
    # Made-up texts that CSV readers tend to change.
    texts = [None, "", " a ", 'say "hi", you', "back\\slash\\", "two\nlines", "cr\r\nlf", '"', "\\N", "#x", "\t"]
    rows = [(i, 1, text, "Male", 30, 1, 0.1 + 0.2, 1, 1, 1, 1e-7, 0) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, BANK_CUSTOMERS).write.parquet(os.path.join(scratch_dir, "bank_customers.parquet"))
    got = bank.bank_customers_csv_load(spark, scratch_dir).orderBy("customer_id").collect()
    assert [tuple(r) for r in got] == rows


def _auc(spark, scores):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    return BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="churn").evaluate(scores)
