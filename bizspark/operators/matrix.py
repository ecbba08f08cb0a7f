"""Matrices held as array columns (one row per matrix row) or in long form.

* ``gram_long``: E^T E of the vectors of a column, as (i, j, value) rows.
  Every task multiplies its own partition's block with NumPy (Arrow batches
  in) and emits d x d partial sums; one aggregation adds them up, so the
  shuffle is d^2 rows per task whatever the number of vectors.
* column statistics (mean, population std) per dimension and column-wise
  standardisation (broadcasting a row of means over the matrix);
* long-form products: ``multiply_long`` joins on the inner index and sums.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Functions below run in Python workers: ship this module with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARTIAL_SCHEMA = T.StructType([
    T.StructField("i", T.IntegerType()), T.StructField("j", T.IntegerType()),
    T.StructField("value", T.DoubleType()), T.StructField("rows", T.LongType()),
])


def _partial_gram(dim: int, centred_sums: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        g = np.zeros((dim, dim))
        s = np.zeros(dim)
        n = 0
        for b in batches:
            if len(b) == 0:
                continue
            x = np.stack(b["_v"].to_numpy()).astype(np.float64)
            g += x.T @ x
            s += x.sum(axis=0)
            n += len(x)
        if n == 0:
            return
        ii, jj = np.meshgrid(np.arange(dim), np.arange(dim), indexing="ij")
        out = pd.DataFrame({"i": ii.ravel().astype("int32"), "j": jj.ravel().astype("int32"),
                            "value": g.ravel(), "rows": np.full(dim * dim, n, dtype="int64")})
        if centred_sums:
            extra = pd.DataFrame({"i": np.full(dim, -1, dtype="int32"),
                                  "j": np.arange(dim, dtype="int32"), "value": s,
                                  "rows": np.full(dim, n, dtype="int64")})
            out = pd.concat([out, extra], ignore_index=True)
        yield out
    return run


def gram_long(df: DataFrame, vec_col: str, dim: int, with_sums: bool = False) -> DataFrame:
    """(i, j, value, rows): E^T E over the vectors of ``vec_col`` (length dim).

    With ``with_sums`` extra rows i = -1 carry the column sums in j.
    """
    parts = df.select(F.col(vec_col).cast("array<double>").alias("_v")) \
        .mapInPandas(_partial_gram(dim, with_sums), PARTIAL_SCHEMA)
    return parts.groupBy("i", "j").agg(F.sum("value").alias("value"),
                                       F.sum("rows").alias("rows"))


def gram_numpy(df: DataFrame, vec_col: str, dim: int) -> tuple[np.ndarray, np.ndarray, int]:
    """E^T E, column means and row count as NumPy arrays (d x d numbers on the
    Spark driver, independent of the row count)."""
    g = np.zeros((dim, dim))
    s = np.zeros(dim)
    n = 0
    for r in gram_long(df, vec_col, dim, with_sums=True).collect():
        if r["i"] < 0:
            s[r["j"]] = r["value"]
        else:
            g[r["i"], r["j"]] = r["value"]
        n = max(n, int(r["rows"]))
    return g, s / max(n, 1), n


def column_stats(df: DataFrame, vec_col: str, dim: int) -> DataFrame:
    """One row: arrays of per-dimension means and population standard deviations."""
    v = F.col(vec_col)
    long = df.select(F.posexplode(v).alias("j", "x"))
    stats = long.groupBy("j").agg(F.avg("x").alias("m"), F.stddev_pop("x").alias("s"))
    return stats.agg(
        F.transform(F.array_sort(F.collect_list(F.struct("j", "m"))), lambda e: e["m"])
        .alias("means"),
        F.transform(F.array_sort(F.collect_list(F.struct("j", "s"))), lambda e: e["s"])
        .alias("stds"))


def standardize_columns(df: DataFrame, vec_col: str, dim: int, out_col: str = "z") -> DataFrame:
    """Element j becomes (e_j - mean_j) / sd_j (null where sd_j = 0).

    The statistics are one row of two d-long arrays, attached by a scalar
    subquery (broadcast of a bounded row), so no join is needed.
    """
    stats = column_stats(df, vec_col, dim)
    means = stats.select("means").scalar()
    stds = stats.select("stds").scalar()
    x = df.withColumn("_means", means).withColumn("_stds", stds)
    z = F.transform(F.col(vec_col), lambda e, j: F.when(
        F.element_at("_stds", j + 1) != 0,
        (e.cast("double") - F.element_at("_means", j + 1)) / F.element_at("_stds", j + 1)))
    return x.withColumn(out_col, z).drop("_means", "_stds")


def multiply_long(a: DataFrame, b: DataFrame) -> DataFrame:
    """C = A B for long-form matrices (i, j, v): join on A.j = B.i, sum by (i, j)."""
    ab = a.select(F.col("i"), F.col("j").alias("_k"), F.col("v").alias("_a")).join(
        b.select(F.col("i").alias("_k"), F.col("j"), F.col("v").alias("_b")), "_k")
    return ab.groupBy("i", "j").agg(F.sum(F.col("_a") * F.col("_b")).alias("v"))


def transpose_long(a: DataFrame) -> DataFrame:
    return a.select(F.col("j").alias("i"), F.col("i").alias("j"), "v")
