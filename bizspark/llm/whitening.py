"""Whitening of embeddings by incremental eigendecomposition.

The spectrum of a covariance is built one vector at a time: a new vector adds
a centred rank-one term, and the new eigenvalues are the roots of a secular
equation.  Every partition builds a spectrum of its own this way, and spectra
are combined by adding the terms of one to the other.  A last pass over all
rows projects them on the combined eigenvectors and solves what is left of
their covariance (Rayleigh-Ritz), which removes the rounding of all steps.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizspark.llm.common import settle
from bizspark.llm.vectors import as_matrix
from bizspark.operators.matrix import gram_numpy

#: Spectra that one task combines.
COMBINED = 8
_STATE = "part int, n long, mean array<double>, values array<double>, vectors array<double>"
_TINY = float(np.finfo(np.float64).eps)


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Roots of 1 + sum(weights / (poles - x)) for rising poles and positive
    weights; one lies above every pole.

    Returned as the distance of each root (row) from each pole (column).  Each
    root is sought from the pole next to it, so that the smallest distances
    keep all their digits."""
    d = np.arange(len(poles))
    gaps = np.append(np.diff(poles), weights.sum())
    halfway = 1 + (weights / (poles - (poles + gaps / 2)[:, None])).sum(axis=1)
    upper = (halfway < 0) & (d < len(d) - 1)
    origin, side = d + upper, np.where(upper, -1, 1)
    from_origin, own = poles - poles[origin][:, None], weights[origin]
    low = np.where(upper, -gaps / 2, np.where(halfway < 0, gaps / 2, 0))
    high = np.where(upper, 0, np.where(halfway < 0, gaps, gaps / 2))
    x, left = (low + high) / 2, d
    for _ in range(60):
        now, w, sign = x[left], own[left], side[left]
        apart = from_origin[left] - now[:, None]
        terms = weights / apart
        terms[d[:len(left)], origin[left]] = 0
        others, slope = 1 + terms.sum(axis=1), (terms / apart).sum(axis=1)
        over = others > w / now
        low[left[~over]], high[left[over]] = now[~over], now[over]
        # The other poles taken as a line leave a quadratic equation.
        line = sign * (others - slope * now)
        root = np.sqrt(line * line + 4 * slope * w)
        new = sign * np.where(line > 0, 2 * w / (line + root), (root - line) / np.maximum(2 * slope, 1e-300))
        moved = np.abs(new - now) > 1e-11 * np.abs(now)
        lost = moved & ((new < low[left]) | (new > high[left]))
        x[left] = np.where(lost, (low[left] + high[left]) / 2, new)
        left = left[moved]
        if not len(left):
            break
    return x[:, None] - from_origin


def add_term(values: np.ndarray, vectors: np.ndarray, term: np.ndarray, weight: float
             ) -> tuple[np.ndarray, np.ndarray]:
    """Rising eigenvalues and their eigenvectors (columns) of a symmetric
    matrix to which ``weight`` times the outer product of ``term`` is added."""
    z = term @ vectors
    length = float(np.sqrt(z @ z))
    tolerance = _TINY * max(values[-1], weight * length * length)
    if weight * length * length <= 0:
        return values, vectors
    # Deflation: of equal eigenvalues, one eigenvector can carry the whole term ...
    borders = np.flatnonzero(np.diff(values) > tolerance) + 1
    if len(borders) < len(values) - 1:
        vectors = vectors.copy()
        for a, b in zip([0, *borders], [*borders, len(values)]):
            part = z[a:b]
            if b - a > 1 and part.any():
                mirror = part.copy()
                mirror[0] += np.copysign(np.sqrt(part @ part), part[0])
                mirror /= np.sqrt(mirror @ mirror)
                vectors[:, a:b] -= np.outer(vectors[:, a:b] @ mirror, 2 * mirror)
                z[a:b] -= 2 * (part @ mirror) * mirror
                z[a + 1:b] = 0
    # ... and eigenvectors that the term hardly touches stay as they are.
    moves = np.flatnonzero(weight * length * np.abs(z) > tolerance)
    poles = values[moves]
    roots = secular_roots(poles, weight * z[moves] ** 2)
    # The term for which these roots are exact gives orthogonal eigenvectors.
    between = poles[:, None] - poles
    np.fill_diagonal(between, 1)
    exact = np.sqrt(np.abs(np.prod(roots / between, axis=0))) * np.sign(z[moves])
    turn = exact / roots
    turn /= np.sqrt((turn * turn).sum(axis=1))[:, None]
    values, vectors = values.copy(), vectors.copy()
    values[moves] = poles + np.diagonal(roots)
    vectors[:, moves] = vectors[:, moves] @ turn.T
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


class Spectrum:
    """Number, mean and eigendecomposed scatter of the vectors seen so far."""

    def __init__(self, n: int, mean: np.ndarray, values: np.ndarray, vectors: np.ndarray) -> None:
        self.n, self.mean, self.values, self.vectors = n, mean, values, vectors

    @classmethod
    def empty(cls, width: int) -> Spectrum:
        return cls(0, np.zeros(width), np.zeros(width), np.eye(width))

    def add(self, vector: np.ndarray) -> None:
        apart = vector - self.mean
        if self.n:
            self.values, self.vectors = add_term(self.values, self.vectors, apart, self.n / (self.n + 1))
        self.n += 1
        self.mean = self.mean + apart / self.n

    def combine(self, other: Spectrum) -> None:
        for value, vector in zip(other.values, other.vectors.T):
            self.values, self.vectors = add_term(self.values, self.vectors, vector, value)
        n, apart = self.n + other.n, other.mean - self.mean
        self.values, self.vectors = add_term(self.values, self.vectors, apart, self.n * other.n / n)
        self.mean, self.n = self.mean + apart * (other.n / n), n

    def row(self, part: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{
            "part": part, "n": self.n, "mean": self.mean.tolist(), "values": self.values.tolist(),
            "vectors": self.vectors.ravel().tolist()}], pa.schema([
                ("part", pa.int32()), ("n", pa.int64()), *((c, pa.list_(pa.float64())) for c in ("mean", "values", "vectors"))]))


def fit_spectrum(vectors: DataFrame, width: int) -> Spectrum:
    """The spectrum of all rows of ``terms``, built in every partition and
    combined in a tree."""

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = Spectrum.empty(width)
        for batch in batches:
            for vector in as_matrix(batch.column("terms"), width).astype(np.float64):
                spectrum.add(vector)
        if spectrum.n:
            yield spectrum.row(TaskContext.get().partitionId())

    def combine(states: pa.Table) -> pa.Table:
        whole = None
        for s in states.sort_by("part").to_pylist():
            one = Spectrum(s["n"], np.array(s["mean"]), np.array(s["values"]), np.array(s["vectors"]).reshape(width, width))
            if whole is None:
                whole, part = one, s["part"] // COMBINED
            else:
                whole.combine(one)
        return pa.Table.from_batches([whole.row(part)])

    states = settle(vectors.select("terms").mapInArrow(build, _STATE))
    while states.count() > 1:
        states = settle(states.groupBy(F.floor(F.col("part") / COMBINED)).applyInArrow(combine, _STATE))
    found = states.first()
    return Spectrum(found.n, np.array(found["mean"]), np.array(found["values"]),
                    np.array(found["vectors"]).reshape(width, width))


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Every vector on the leading principal components, scaled to unit variance.

    ``vectors`` has ``id`` and ``terms``, an array of integers; shorter arrays
    end in zeros.  The components are fitted to the distinct vectors.  Returns
    a row for each row and component: ``id``, ``component`` (from 1, by falling
    variance), ``n`` (distinct vectors), ``deviation`` (the exact sum of
    (n * term - sum of terms)^2, null beyond 64 bits), ``whitened``,
    ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the covariance of the whitened vectors is from
    the identity).

    Null vectors take no part; repeated rows stay repeated.  Components
    without variance have no rows, so equal vectors alone, or an empty table,
    give none."""
    vectors = vectors.select("id", "terms").filter("terms is not null")
    distinct = settle(vectors.select("terms").distinct())
    sums = {r.j: r.total for r in distinct.select(F.posexplode("terms").alias("j", "x")).groupBy("j").agg(
        F.sum("x").alias("total")).collect()}
    n, width = distinct.count(), len(sums)
    total = np.array([sums[j] for j in range(width)], dtype=np.int64)
    schema = "id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not width:
        return vectors.sparkSession.createDataFrame([], schema)

    def centred(column: pa.Array) -> np.ndarray:
        """n times each vector, less the sums; exact."""
        terms = as_matrix(column, width)
        fits = n * int(np.abs(terms).max(initial=0)) + int(np.abs(total).max()) < 2 ** 62
        return n * terms - total if fits else n * terms.astype(object) - total

    def projected(basis: np.ndarray) -> DataFrame:
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = (centred(batch.column("terms")) / n).astype(np.float64) @ basis
                yield pa.record_batch({"point": pa.array(list(points), pa.list_(pa.float64()))})
        return distinct.mapInArrow(run, "point array<double>")

    rough = fit_spectrum(distinct, width).vectors
    values, turn = np.linalg.eigh(gram_numpy(projected(rough), "point", width)[0] / n)
    values, basis = values[::-1], (rough @ turn)[:, ::-1]
    kept = int((values[:components] > values[0] * width * _TINY).sum()) if values[0] > 0 else 0
    if not kept:
        return vectors.sparkSession.createDataFrame([], schema)
    basis = basis[:, :kept] / np.sqrt(values[:kept])
    products, means, _ = gram_numpy(projected(basis), "point", kept)
    error = float(np.abs(products / n - np.outer(means, means) - np.eye(kept)).max())
    shares = values[:kept] / values.sum()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = centred(batch.column("terms"))
            if apart.dtype != object and float(np.abs(apart).max(initial=0)) ** 2 * width >= 2 ** 62:
                apart = apart.astype(object)
            squares = [s if s < 2 ** 63 else None for s in (apart * apart).sum(axis=1).tolist()]
            rows = np.repeat(np.arange(len(squares)), kept)
            points = (apart / n).astype(np.float64) @ basis
            yield pa.record_batch({
                "id": batch.column("id").take(pa.array(rows)),
                "component": pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(squares))),
                "n": pa.array(np.full(len(rows), n)), "deviation": pa.array(squares, pa.int64()).take(pa.array(rows)),
                "whitened": pa.array(points.ravel()), "explained": pa.array(np.tile(shares, len(squares))),
                "identity_error": pa.array(np.full(len(rows), error))})

    return vectors.select(F.col("id").cast("long").alias("id"), "terms").mapInArrow(run, schema)
