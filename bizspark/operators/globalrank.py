"""Global ranks, running sums and ordinals without a single-partition window.

``percent_rank() OVER (ORDER BY x)`` or ``SUM(y) OVER (ORDER BY x)`` without a
``PARTITION BY`` makes Spark move every row into one task (``Exchange
SinglePartition``).  Here the rows are range-partitioned by all order columns
and the result is checkpointed with each row's partition number; the totals
of the partitions before it (one row for each partition) place every row in
the whole order.  Equal values are collapsed first where ties share a result,
so a hot value is one row.  Partitions follow the session's shuffle settings,
and no value is converted, so 64-bit keys keep their order.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizspark.session import ensure_checkpoint_dir

_PART, _INDEX = "_part", "_index"


def _ranged(df: DataFrame, order: Sequence[Column], buckets: int | None) -> DataFrame:
    """``df`` in range partitions of ``order``, with each row's partition and
    its position there from 0.

    The row number that Spark gives holds the partition above bit 33.  The
    checkpoint fixes both, whatever is computed again later."""
    ensure_checkpoint_dir(df.sparkSession)
    parts = [buckets] if buckets else []
    numbered = df.repartitionByRange(*parts, *order).sortWithinPartitions(*order) \
        .withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    return numbered.withColumn(_PART, F.shiftright("_id", 33)) \
        .withColumn(_INDEX, F.col("_id").bitwiseAND((1 << 33) - 1)).drop("_id")


def _before(totals: DataFrame, *sums: str) -> DataFrame:
    """Sums over the partitions before each; one row for each partition."""
    w = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    return F.broadcast(totals.select(_PART, *(F.coalesce(F.sum(c).over(w), F.lit(0)).alias(f"{c}_off")
                                              for c in sums)))


def ranked_values(df: DataFrame, value_col: str, ascending: bool = True,
                  nulls_last: bool | None = None, weight_col: str | None = None,
                  buckets: int | None = None) -> DataFrame:
    """Per distinct value: rows and weight strictly before it in the order.

    Returns ``value_col, _cnt, _wsum, _rows_before, _w_before`` where *before*
    means all rows whose value comes earlier (equal values share).  Null values
    sort first ascending / last descending unless ``nulls_last`` says otherwise.
    """
    if nulls_last is None:
        nulls_last = not ascending
    weight = F.col(weight_col) if weight_col else F.lit(0)
    vals = df.groupBy(value_col).agg(F.count(F.lit(1)).alias("_cnt"),
                                     F.sum(weight).alias("_wsum"))
    vals = vals.withColumn("_w", F.coalesce("_wsum", F.lit(0)))
    order = {(True, False): F.asc_nulls_first, (True, True): F.asc_nulls_last,
             (False, False): F.desc_nulls_first, (False, True): F.desc_nulls_last}[ascending, nulls_last](value_col)
    vals = _ranged(vals, [order], buckets)
    w_in = Window.partitionBy(_PART).orderBy(_INDEX).rowsBetween(Window.unboundedPreceding, -1)
    inside = vals.withColumn("_c_in", F.coalesce(F.sum("_cnt").over(w_in), F.lit(0))) \
        .withColumn("_w_in", F.coalesce(F.sum("_w").over(w_in), F.lit(0)))
    totals = vals.groupBy(_PART).agg(F.sum("_cnt").alias("_c"), F.sum("_w").alias("_w"))
    out = inside.join(_before(totals, "_c", "_w"), _PART)
    return out.select(
        value_col, "_cnt", "_wsum",
        (F.col("_c_off") + F.col("_c_in")).alias("_rows_before"),
        (F.col("_w_off") + F.col("_w_in")).alias("_w_before"))


def percent_rank_values(df: DataFrame, value_col: str, out_col: str, ascending: bool = True,
                        nulls_last: bool | None = None, buckets: int | None = None) -> DataFrame:
    """Table (value_col, out_col): the percent rank of every distinct value.

    ``out_col`` = (rank - 1) / (n - 1) over all rows of ``df``, 0 when n = 1,
    ties sharing the lowest rank.  One row per distinct value, so the caller
    can join it back (null-safe) onto any table carrying the value.
    """
    ranked = ranked_values(df, value_col, ascending, nulls_last, None, buckets)
    n = df.select(F.count(F.lit(1)).alias("n")).scalar()
    return ranked.select(
        value_col,
        F.when(n > 1, F.col("_rows_before") / (n - 1)).otherwise(F.lit(0.0)).alias(out_col))


def join_on_value(df: DataFrame, table: DataFrame, value_col: str) -> DataFrame:
    """Attach a per-value table to ``df`` (null values match null)."""
    return df.join(table, df[value_col].eqNullSafe(table[value_col]), "left") \
        .drop(table[value_col])


def percent_rank_global(df: DataFrame, value_col: str, out_col: str, ascending: bool = True,
                        nulls_last: bool | None = None, buckets: int | None = None) -> DataFrame:
    """Add ``out_col`` = (rank - 1) / (n - 1) over all rows, 0 when n = 1.

    Equal to ``percent_rank() OVER (ORDER BY value_col)`` with ties sharing
    the lowest rank, computed without collecting rows into one partition.
    """
    table = percent_rank_values(df, value_col, out_col, ascending, nulls_last, buckets)
    return join_on_value(df, table, value_col)


def percent_ranks(df: DataFrame, orders: Mapping[str, tuple[str, Callable[[str], Column]]],
                  buckets: int | None = None) -> DataFrame:
    """Add percent ranks by several columns, such as ``{"r_rank": ("recency",
    F.asc)}``; ties share the lowest rank, and a single row has 0.

    The distinct values of all columns, with their counts, are sorted by one
    range shuffle, column by column.  Ranks return to the rows by value, where
    adaptive execution broadcasts the columns with few values and splits a value
    that many rows share."""
    ensure_checkpoint_dir(df.sparkSession)
    rows = df.checkpoint()
    n = rows.count()
    keys = [f"_key{i}" for i in range(len(orders))]
    # A key is null in the entries of the other columns, where it changes nothing.
    entries = [F.struct(F.lit(i).alias("_order"), *[F.when(F.lit(i == j), F.col(value)).alias(key)
                                                    for j, (key, (value, _)) in enumerate(zip(keys, orders.values()))])
               for i in range(len(orders))]
    values = rows.select(F.inline(F.array(*entries))).groupBy("_order", *keys).agg(F.count(F.lit(1)).alias("_cnt"))
    ranged = _ranged(values, [F.asc("_order"), *[by(key) for key, (_, by) in zip(keys, orders.values())]], buckets)
    inside = Window.partitionBy(_PART).orderBy(_INDEX).rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("_cnt_off") + F.coalesce(F.sum("_cnt").over(inside), F.lit(0)) - F.col("_order") * n
    ranks = ranged.join(_before(ranged.groupBy(_PART).agg(F.sum("_cnt").alias("_cnt")), "_cnt"), _PART) \
        .select("_order", *keys, (before / max(n - 1, 1)).alias("_rank")).checkpoint()
    for i, (name, (value, _)) in enumerate(orders.items()):
        of_value = ranks.filter(F.col("_order") == i).select(F.col(keys[i]).alias("_value"), F.col("_rank").alias(name))
        rows = rows.join(of_value, F.col(value).eqNullSafe(F.col("_value")), "left").drop("_value")
    return rows


def cumulative_sum_global(df: DataFrame, value_col: str, weight_col: str, out_col: str,
                          ascending: bool = True, buckets: int | None = None) -> DataFrame:
    """Add ``out_col`` = SUM(weight) OVER (ORDER BY value RANGE UNBOUNDED PRECEDING).

    Rows with equal value share the sum that includes all of them.
    """
    ranked = ranked_values(df, value_col, ascending, None, weight_col, buckets)
    ranked = ranked.select(value_col,
                           (F.col("_w_before") + F.coalesce("_wsum", F.lit(0))).alias(out_col))
    return df.join(ranked, df[value_col].eqNullSafe(ranked[value_col]), "left") \
        .drop(ranked[value_col])


def ordinal_global(df: DataFrame, order_cols: Sequence[str], out_col: str = "ordinal",
                   buckets: int | None = None) -> DataFrame:
    """Add a 1-based position in the order of ``order_cols`` (ascending, nulls
    first).

    The columns may have any orderable type and must identify rows (no two
    rows equal in all of them).  One shuffle moves the rows; partition sizes
    come from the checkpointed result."""
    ranged = _ranged(df, [F.asc(c) for c in order_cols], buckets)
    totals = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    return ranged.join(_before(totals, "_n"), _PART) \
        .withColumn(out_col, (F.col("_n_off") + F.col(_INDEX) + 1).cast("long")).drop(_PART, _INDEX, "_n_off")
