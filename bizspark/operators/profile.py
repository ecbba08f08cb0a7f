"""Data profiling: column overview, summary statistics with exact quantiles,
text summaries, value counts, equal-width histograms and correlations.

One job profiles all columns together.  Exact quantiles avoid Spark's
``percentile``, which holds all distinct values in one task: sketches and
exact counts narrow the range in which each wanted value lies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SKETCH_ACCURACY = 10_000


def long_form(df: DataFrame, columns: Sequence[str], value_type: str = "double",
              name_col: str = "column_name", value_col: str = "value") -> DataFrame:
    """(column_name, value) for the given columns, nulls dropped."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias(name_col), F.col(c).cast(value_type).alias(value_col))
        for c in columns])).alias("_kv")).select("_kv.*")
    return long.filter(F.col(value_col).isNotNull())


def profile_info(df: DataFrame) -> DataFrame:
    """column_name, position, data_type, non_null, rows - one aggregation."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f"`{c}`")).alias(f"_nn{i}") for i, c in enumerate(df.columns)])
    entries = [F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                        F.lit(t).alias("data_type"), F.col(f"_nn{i}").alias("non_null"))
               for i, (c, t) in enumerate(df.dtypes)]
    return counts.select(F.explode(F.array(*entries)).alias("_e"), F.col("_rows").alias("rows")) \
        .select("_e.*", "rows")


def column_statistics(df: DataFrame) -> DataFrame:
    """Counts of every column, and statistics of those that are numeric by type.

    One scan and one aggregation, made up from the stored schema, so that a new
    column is covered without a change.  Returns ``column_name``, ``position``,
    ``data_type``, ``rows``, ``non_null``, ``mean``, ``std`` (of a sample),
    ``min`` and ``max``.  NaN counts as no value."""
    entries = []
    for at, field in enumerate(df.schema.fields, 1):
        value, floating = F.col(f"`{field.name}`"), isinstance(field.dataType, (T.FloatType, T.DoubleType))
        if floating:
            value = F.when(~F.isnan(value), value)
        number = value.cast("double") if isinstance(field.dataType, T.NumericType) else F.lit(None).cast("double")
        entries.append(F.struct(
            F.lit(field.name).alias("column_name"), F.lit(at).alias("position"),
            F.lit(field.dataType.simpleString()).alias("data_type"), F.count(F.lit(1)).alias("rows"),
            F.count(value).alias("non_null"), F.avg(number).alias("mean"), F.stddev_samp(number).alias("std"),
            F.min(number).alias("min"), F.max(number).alias("max")))
    return df.agg(F.array(*entries).alias("columns")).select(F.inline("columns"))


def exact_quantiles(df: DataFrame, columns: Sequence[str], qs: Sequence[float],
                    gather: int = 10_000) -> dict[str, list[float | None]]:
    """Quantiles with linear interpolation between order statistics (position
    q*(n-1), 0-based) of numeric columns: a list in the order of ``qs`` for each.

    Every order statistic starts between no bounds.  A sketch of the values
    between its bounds proposes closer ones, and an exact count then says on
    which side of them it lies, so the sketch's error never reaches the result.
    Once at most ``gather`` values are left between the bounds, they are sorted.
    Each step is one scan without a shuffle of values and keeps about one value
    in 2,500; ``df`` should therefore be cheap to read again.  Nulls are left
    out; a column without values has the quantile null.
    """
    total = df.agg(*[F.count(c).alias(c) for c in columns]).first()
    spots = {(c, q): q * (total[c] - 1) for c in columns for q in qs if total[c]}
    wanted = {(c, k) for (c, _), at in spots.items() for k in (math.floor(at), math.ceil(at))}
    # (column, position) -> (lower bound, upper bound, values up to the lower one, values between)
    ranges = {(c, k): (None, None, 0, total[c]) for c, k in wanted}
    found: dict[tuple[str, int], float] = {}
    while ranges:
        shared: dict[tuple, list[int]] = {}
        for (c, k), r in sorted(ranges.items(), key=lambda item: item[0]):
            shared.setdefault((c, *r), []).append(k)
        looks = _scan(df, {key: _look_between(*key, ks, gather) for key, ks in shared.items()})
        closer = {(key[0], k): seen for key, ks in shared.items() for k, seen in zip(ks, looks[key])}
        found |= {t: closer[t] for t, r in ranges.items() if r[3] <= gather}
        ranges = {t: r for t, r in ranges.items() if t not in found}
        counts = _scan(df, {t: _counts_around(t, r, *closer[t]) for t, r in ranges.items()})
        for t, (low, high, before, _) in list(ranges.items()):
            (a, b), (under, at_a, between, at_b, over) = closer[t], counts[t]
            steps = [(under, (low, a)), (at_a, a), (between, (a, b)), (at_b, b), (over, (b, high))]
            for size, part in steps:
                if t[1] < before + size:
                    break
                before += size
            if isinstance(part, tuple):
                ranges[t] = (*part, before, size)
            else:
                found[t] = part
                del ranges[t]

    def between(c: str, q: float) -> float | None:
        if not total[c]:
            return None
        at = spots[c, q]
        low, high = found[c, math.floor(at)], found[c, math.ceil(at)]
        return low if low == high else low + (at - math.floor(at)) * (high - low)

    return {c: [between(c, q) for q in qs] for c in columns}


def _scan(df: DataFrame, aggregates: dict) -> dict:
    """The aggregates' values under the same keys, from one scan."""
    if not aggregates:
        return {}
    return dict(zip(aggregates, df.agg(*[a.alias(f"_{i}") for i, a in enumerate(aggregates.values())]).first()))


def _number(value: float) -> str:
    return f"double('{value!r}')"


def _inside(column: str, low: float | None, high: float | None) -> str:
    """SQL for the column's value where it lies between the bounds."""
    value = f"double(`{column}`)"
    tests = [f"{value} {sign} {_number(bound)}" for sign, bound in ((">", low), ("<", high)) if bound is not None]
    return f"IF({' AND '.join(tests)}, {value}, NULL)" if tests else value


def _look_between(column: str, low: float | None, high: float | None, before: int, size: int,
                  positions: list[int], gather: int) -> Column:
    """For each position, in ascending order: its value if few are left between
    the bounds, else two values around it."""
    inside = _inside(column, low, high)
    if size <= gather:
        wanted = ", ".join(str(k - before) for k in positions)
        return F.expr(f"filter(sort_array(collect_list({inside})), (_, i) -> i IN ({wanted}))")
    margin = 2 / _SKETCH_ACCURACY
    shares = [(k - before) / (size - 1) for k in positions]
    around = ", ".join(_number(min(max(s + side, 0.0), 1.0)) for s in shares for side in (-margin, margin))
    return F.expr(f"transform(sequence(1, {2 * len(shares) - 1}, 2), i -> slice("
                  f"percentile_approx({inside}, array({around}), {_SKETCH_ACCURACY}), i, 2))")


def _counts_around(target: tuple[str, int], bounds: tuple, a: float, b: float) -> Column:
    """Values between the bounds: under a, at a, between, at b and over b."""
    value, a, b = _inside(target[0], *bounds[:2]), _number(a), _number(b)
    tests = (f"< {a}", f"= {a}", f"BETWEEN {a} AND {b} AND {value} NOT IN ({a}, {b})",
             f"= {b} AND {a} < {b}", f"> {b}")
    return F.expr(f"array({', '.join(f'count_if({value} {test})' for test in tests)})")


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, p25, p50, p75, max per numeric column."""
    quantiles = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    entries = []
    for c in columns:
        value = F.col(c).cast("double")
        entries.append(F.struct(
            F.lit(c).alias("column_name"), F.count(value).alias("count"), F.avg(value).alias("mean"),
            F.stddev_samp(value).alias("std"), F.min(value).alias("min"),
            *[F.lit(q).cast("double").alias(name) for name, q in zip(("p25", "p50", "p75"), quantiles[c])],
            F.max(value).alias("max")))
    return df.agg(F.array(*entries).alias("columns")).select(F.inline("columns"))


def text_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, unique, top (most frequent, ties by smallest value), freq per column."""
    counts = long_form(df, columns, "string").groupBy("column_name", "value") \
        .agg(F.count(F.lit(1)).alias("n"))
    per = counts.groupBy("column_name").agg(
        F.sum("n").alias("count"), F.count(F.lit(1)).alias("unique"),
        F.max("n").alias("freq"))
    tops = counts.join(per.select("column_name", "freq"), "column_name") \
        .filter(F.col("n") == F.col("freq")).groupBy("column_name") \
        .agg(F.min("value").alias("top"))
    return per.join(tops, "column_name").select(
        "column_name", F.col("count").cast("long").alias("count"),
        F.col("unique").cast("long").alias("unique"), "top", F.col("freq").cast("long"))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """column_name, value (as text), customers - nulls not counted."""
    return long_form(df, columns, "string").groupBy("column_name", "value") \
        .agg(F.count(F.lit(1)).alias("customers"))


def _bin(v: Column, lo: Column, w: Column, nbins: int) -> Column:
    b0 = F.floor(F.try_divide(v - lo, w))
    b1 = F.when(lo + b0 * w > v, b0 - 1).when(lo + (b0 + 1) * w <= v, b0 + 1).otherwise(b0)
    return F.when(w == 0, F.lit(0)).otherwise(F.least(F.greatest(b1, F.lit(0)),
                                                     F.lit(nbins - 1))).cast("int")


def histograms(df: DataFrame, columns: Sequence[str], nbins: int = 10) -> DataFrame:
    """Equal-width bins between min and max per column, empty bins listed.

    Bin b holds lo + b*w <= v < lo + (b+1)*w; the last bin also holds max.
    """
    long = long_form(df, columns)
    stats = long.groupBy("column_name").agg(F.min("value").alias("lo"),
                                            F.max("value").alias("hi")) \
        .withColumn("w", (F.col("hi") - F.col("lo")) / nbins)
    counts = long.join(F.broadcast(stats), "column_name") \
        .withColumn("bin", _bin(F.col("value"), F.col("lo"), F.col("w"), nbins)) \
        .groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = stats.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(nbins - 1))))
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name", "bin", (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair (pairwise complete rows), in
    long form.  The diagonal is 1 unless the column has fewer than two values or
    no variance (then null); a pair is null when either column has no variance
    over the rows they share.  NaN counts as no value.

    Each batch of rows gives the sums of all pairs at once, as products of its
    matrices of values, squares and presence.  Values are taken from their
    column's mean, so that large values lose no digits."""
    values = df.select(*[F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(f"c{i}")
                         for i, c in enumerate(columns)])
    means = [m or 0.0 for m in values.agg(*[F.avg(c) for c in values.columns]).first()]
    size = len(means)

    def pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, x, xx, xy = np.zeros((4, size, size))
        low, high = np.full((size, size), np.inf), np.full((size, size), -np.inf)
        for batch in batches:
            rows = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns]) - means
            present = ~np.isnan(rows)
            shown, filled = present.astype(float), np.where(present, rows, 0.0)
            n += shown.T @ shown
            x += filled.T @ shown
            xx += (filled ** 2).T @ shown
            xy += filled.T @ filled
            for b in range(size):
                of_b = rows[present[:, b]]
                low[:, b] = np.fmin(low[:, b], np.fmin.reduce(of_b, axis=0, initial=np.inf))
                high[:, b] = np.fmax(high[:, b], np.fmax.reduce(of_b, axis=0, initial=-np.inf))
        a, b = np.indices((size, size))
        # Row a, column b describes a over the rows that b shares; transposed, b over those of a.
        sums = {"a": a, "b": b, "n": n, "x": x, "y": x.T, "xx": xx, "yy": xx.T, "xy": xy,
                "x_low": low, "x_high": high, "y_low": low.T, "y_high": high.T}
        yield pa.RecordBatch.from_pydict({name: matrix.ravel() for name, matrix in sums.items()})

    schema = "a long, b long, " + ", ".join(f"{c} double" for c in (
        "n", "x", "y", "xx", "yy", "xy", "x_low", "x_high", "y_low", "y_high"))
    total = values.mapInArrow(pair_sums, schema).groupBy("a", "b").agg(
        *[F.sum(c).alias(c) for c in ("n", "x", "y", "xx", "yy", "xy")],
        *[F.min(c).alias(c) for c in ("x_low", "y_low")], *[F.max(c).alias(c) for c in ("x_high", "y_high")])
    n, x, y = F.col("n"), F.col("x"), F.col("y")
    spread = F.sqrt(F.col("xx") - x * x / n) * F.sqrt(F.col("yy") - y * y / n)
    corr = F.when(F.col("a") == F.col("b"), 1.0).otherwise(F.try_divide(F.col("xy") - x * y / n, spread))
    varied = (F.col("x_low") < F.col("x_high")) & (F.col("y_low") < F.col("y_high"))
    names = F.array(*[F.lit(c) for c in columns])
    pairs = df.sparkSession.range(size * size).select(F.floor(F.col("id") / size).alias("a"),
                                                      (F.col("id") % size).alias("b"))
    return pairs.join(total, ["a", "b"], "left").select(names[F.col("a")].alias("col_a"), names[F.col("b")].alias("col_b"),
                                                        F.when(varied, corr).alias("corr"))
