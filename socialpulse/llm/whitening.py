"""Whitening of embeddings with components from spectral divide and conquer.

Spark sums up the vectors and their covariance; only those sums, whose size is the square
of the dimension, reach the driver.  There the covariance is taken apart: the polar factor
of the matrix less a shift has eigenvalue 1 where the matrix lies above the shift and -1
where it lies below, which gives projectors on two invariant subspaces.  Each is split again
until single components are left.  Polar factors come from the dynamically weighted Halley
iteration in its QR form.  The components then go to the tasks, which project all vectors.

Entries are counted in whole steps of 1/64, so sums over any number of rows are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 64
OFFSET = 1_000_000
#: Entries beyond this count as this much, so that their steps can be summed.
LARGEST = 2.0**30
COMPONENTS = 32
_EPS = float(np.finfo(float).eps)
_ROWS = 4096


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix's polar decomposition."""
    n = len(matrix)
    x = matrix / np.linalg.norm(matrix)
    low = _EPS  # a lower bound of the least singular value, raised by every step
    for _ in range(12):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        a = np.sqrt(1 + d) + 0.5 * np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d)))
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(n)]))
        after = b / c * x + (a - b / c) / np.sqrt(c) * q[:n] @ q[n:].T
        after = (after + after.T) / 2
        moved, x = np.linalg.norm(after - x), after
        low = min(low * (a + b * low**2) / (1 + c * low**2), 1.0)
        if moved < np.cbrt(_EPS) and 1 - low < 8 * _EPS:
            break
    return x


def _split(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the invariant subspaces above and below a shift; None for a multiple of the identity."""
    n, centre = len(matrix), np.trace(matrix) / len(matrix)
    spread = np.linalg.norm(matrix - centre * np.eye(n))
    if spread <= 4 * n * _EPS * np.linalg.norm(matrix):
        return None
    # The mean of the eigenvalues has some on either side.  Should it hit one of them, a shift beside it serves.
    best = None
    for step in (0.0, 0.01, -0.01, 0.003, -0.003, 0.001, -0.001):
        projector = (polar_factor(matrix - (centre + step * spread / n) * np.eye(n)) + np.eye(n)) / 2
        rank = round(float(np.trace(projector)))
        if not 0 < rank < n:
            continue
        # The projector's largest columns, and then the projector applied to their basis, span its range.
        order = np.argsort(-np.diag(projector), kind="stable")
        q, _ = np.linalg.qr(projector[:, order])
        q, _ = np.linalg.qr(np.hstack([projector @ q[:, :rank], q[:, rank:] - projector @ q[:, rank:]]))
        above, below = q[:, :rank], q[:, rank:]
        left = np.linalg.norm(below.T @ matrix @ above)
        if best is None or left < best[0]:
            best = (left, above, below)
        if left <= 16 * n * _EPS * np.linalg.norm(matrix):
            break
    return None if best is None else best[1:]


def spectral_components(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its unit eigenvectors as columns."""
    done, open_parts = [], [np.eye(len(matrix))]
    while open_parts:
        basis = open_parts.pop()
        part = basis.T @ matrix @ basis
        halves = _split((part + part.T) / 2) if len(part) > 1 else None
        if halves is None:
            done.append(basis)
        else:
            open_parts += [basis @ half for half in halves]
    vectors = np.hstack(done) if done else np.zeros((0, 0))
    vectors /= np.linalg.norm(vectors, axis=0)
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Whitening:
    """What tasks need to whiten vectors: exact sums over the rows it was fitted on, and the components."""

    rows: int
    sums: list[int]
    widest: int
    values: np.ndarray
    vectors: np.ndarray
    trace: float

    @cached_property
    def _sums(self) -> np.ndarray:
        # Whole numbers of any size where 64 bits could overflow.
        fits = self.rows * self.widest < 2**62
        return np.array(self.sums, dtype=np.int64 if fits else object)

    def scaled_offsets(self, steps: np.ndarray) -> np.ndarray:
        """Distances from the mean times the number of rows, exactly."""
        return steps.astype(self._sums.dtype) * self.rows - self._sums

    def centred(self, steps: np.ndarray) -> np.ndarray:
        return self.scaled_offsets(steps).astype(float) / self.rows

    def whitened(self, steps: np.ndarray) -> np.ndarray:
        return self.centred(steps) @ (self.vectors / np.sqrt(self.values))

    def deviations(self, steps: np.ndarray) -> list[int | None]:
        """Summed squares of ``scaled_offsets``; None where 64 bits cannot hold them."""
        offsets = self.scaled_offsets(steps)
        if len(offsets) and float(np.abs(offsets).max()) ** 2 * offsets.shape[1] >= 2.0**62:
            offsets = offsets.astype(object)
        return [int(d) if d < 2**63 else None for d in (offsets * offsets).sum(axis=1)]


def _steps(batch: pa.RecordBatch, dimension: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for start in range(0, batch.num_rows, _ROWS):
        part = batch.slice(start, _ROWS)
        entries = part.column(part.num_columns - 1).flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)
        yield part, np.floor(STEPS * np.clip(entries, -LARGEST, LARGEST)).astype(np.int64) + OFFSET


def _covariance(vectors: DataFrame, dimension: int, centred: Callable[[np.ndarray], np.ndarray], rows: int) -> np.ndarray:
    """Covariance of what ``centred`` makes of the vectors; tasks send one sum per pair of dimensions."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for _, steps in _steps(batch, dimension):
                x = centred(steps)
                total = x.T @ x if total is None else total + x.T @ x
        if total is not None:
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], names=["i", "j", "product"])

    summed = vectors.select("vector").mapInArrow(products, "i long, j long, product double").groupBy("i", "j").agg(F.sum("product").alias("product"))
    found = summed.toPandas()
    size = int(found["i"].max()) + 1
    covariance = np.zeros((size, size))
    covariance[found["i"], found["j"]] = covariance[found["j"], found["i"]] = found["product"] / rows
    return covariance


def finite_vectors(rows: DataFrame, key: str, vector: str) -> tuple[DataFrame, int]:
    """``key, vector`` of the usable rows, and their dimension.

    Left out are vectors that are null, hold null or non-finite entries, or have another
    length than most (of equally common lengths the largest counts).
    """
    usable = rows.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    usable = usable.where("vector IS NOT NULL AND forall(vector, c -> c IS NOT NULL AND NOT isnan(c) AND abs(c) < double('Infinity'))")
    lengths = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    dimension = lengths["length"] if lengths else 0
    return usable.where(F.size("vector") == dimension), dimension


def fit_whitening(vectors: DataFrame, dimension: int, components: int = COMPONENTS) -> Whitening | None:
    """Fit on all ``vectors`` from ``finite_vectors``; None when no direction varies."""

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, steps in _steps(batch, dimension):
                columns = [np.arange(dimension), np.full(dimension, len(steps)), steps.sum(axis=0), np.abs(steps).max(axis=0)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["i", "n", "total", "widest"])

    if not dimension:
        return None
    sums = vectors.select("vector").mapInArrow(totals, "i long, n long, total long, widest long").groupBy("i")
    sums = sums.agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.max("widest").alias("widest")).orderBy("i").collect()
    start = Whitening(sums[0]["n"], [int(r["total"]) for r in sums], max(r["widest"] for r in sums), np.ones(0), np.ones((0, 0)), 0.0)
    covariance = _covariance(vectors, dimension, start.centred, start.rows)
    values, found = spectral_components(covariance)
    varying = int((values > dimension * _EPS * max(values[0], 0)).sum())
    if not varying:
        return None
    kept = min(components, varying)
    return Whitening(start.rows, start.sums, start.widest, values[:kept], found[:, :kept], float(np.trace(covariance)))


def whiten(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """``key, component, n, deviation, whitened, explained, identity_error`` per usable row and component.

    Components are numbered from 1 by falling variance, ``components`` at most; directions in
    which no vector differs from another are none.  ``n`` is the number of usable rows,
    ``deviation`` the squared distance from the mean, times ``n`` squared and in steps of
    1/64, null where 64 bits cannot hold it.  ``explained`` is the component's share of all
    variance, and ``identity_error`` how far the covariance of the whitened rows is from the
    identity.  See ``finite_vectors`` for rows that are left out; equal rows count each.
    """
    vectors, dimension = finite_vectors(rows, key, vector)
    kind = vectors.schema["key"].dataType.simpleString()
    schema = "key " + kind + ", component int, n long, deviation long, whitened double, explained double, identity_error double"
    model = fit_whitening(vectors, dimension, components)
    if model is None:
        return rows.sparkSession.createDataFrame([], schema).withColumnRenamed("key", key)
    count = len(model.values)
    error = float(np.abs(_covariance(vectors, dimension, model.whitened, model.rows) - np.eye(count)).max())
    explained = model.values / model.trace

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, steps in _steps(batch, dimension):
                size, each = len(steps), np.repeat(np.arange(len(steps)), count)
                columns = [
                    part.column(0).take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), size)),
                    pa.array(np.full(size * count, model.rows)),
                    pa.array(model.deviations(steps), pa.int64()).take(pa.array(each)),
                    pa.array(model.whitened(steps).ravel()),
                    pa.array(np.tile(explained, size)),
                    pa.array(np.full(size * count, error)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(project, schema).withColumnRenamed("key", key)
