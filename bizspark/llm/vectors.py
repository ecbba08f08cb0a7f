"""Vectors of whole numbers: made from embeddings, and multiplied exactly."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(embeddings: DataFrame, *others: str, id_col: str = "vec_id", vector_col: str = "embedding",
                  scale: int = 256) -> DataFrame:
    """``id``, the columns ``others``, and ``terms``: every component times
    ``scale``, rounded down.  Rows whose vector is null, or holds null or
    non-finite components, are left out."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return embeddings.filter(F.forall(vector_col, finite)).select(
        F.col(id_col).cast("long").alias("id"), *others,
        F.transform(vector_col, lambda x: F.floor(scale * x.cast("double"))).alias("terms"))


def widest(*columns: pa.ChunkedArray) -> int:
    """The length of the longest vector."""
    return max((pc.max(pc.list_value_length(c)).as_py() or 0 for c in columns), default=0)


def as_matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of one matrix; shorter ones end in zeros."""
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False) if isinstance(column, pa.Array) \
        else pc.list_value_length(column).to_numpy()
    values = pc.list_flatten(column)
    values = values.to_numpy(zero_copy_only=False) if isinstance(values, pa.Array) else values.to_numpy()
    out = np.zeros((len(lengths), width), dtype=np.int64)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def for_products(*matrices: np.ndarray) -> list[np.ndarray]:
    """The matrices in the fastest type that keeps their inner products exact."""
    sizes = [max(abs(int(m.min(initial=0))), abs(int(m.max(initial=0)))) for m in matrices]
    exact = max(sizes) ** 2 * matrices[0].shape[1] < 1 << 53
    return [m.astype(np.float64) if exact else m for m in matrices]


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores; equal ones in the order of ids."""
    at = np.arange(len(scores))
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return at[np.lexsort((ids[at], -scores[at]))[:k]]
