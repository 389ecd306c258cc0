"""Embedding whitening by spectral divide and conquer.

Spark sums the vectors and then the products of their centred values.  The
covariance, one small matrix, is decomposed on the Spark driver: the polar factor of
``covariance - shift`` tells the subspace of eigenvalues above the shift from
the one below, both are split again, and what is left are the components.  The
polar factor comes from the dynamically weighted Halley iteration with QR
factorizations (QDWH), which needs about six steps for any matrix.  The components go
out to all tasks, which project the vectors.

Values are put on an integer grid first, so sums and deviations are exact.

Defined cases: vectors that are null, hold null or non-finite entries, or have
another length than most take no part; rows without an id and repeated rows are
kept; a component without variance has no whitened value (null); an empty table
gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.llm.common import table

EPS = np.finfo(float).eps


@dataclass(frozen=True)
class Grid:
    """Where entries lie: ``floor(scale * entry) + offset``."""

    scale: int = 64
    offset: int = 1_000_000


@dataclass(frozen=True)
class Whitening:
    """Mean and covariance of ``n`` vectors, and their strongest components (columns)."""

    n: int
    sums: np.ndarray
    covariance: np.ndarray
    values: np.ndarray
    components: np.ndarray

    @property
    def scales(self) -> np.ndarray:
        """1 / standard deviation by component, and NaN without variance."""
        least = len(self.covariance) * EPS * max(self.values, default=0.0)
        return np.where(self.values > least, 1 / np.sqrt(np.maximum(self.values, np.finfo(float).tiny)), np.nan)

    @property
    def identity_error(self) -> float:
        """Largest entry of the whitened covariance minus the identity."""
        kept = np.isfinite(self.scales)
        w = self.components[:, kept] * self.scales[kept]
        return float(np.abs(w.T @ self.covariance @ w - np.eye(w.shape[1])).max(initial=0.0))


def polar(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by QDWH.

    ``low`` bounds the singular values from below; the weights of each step are
    the ones that raise that bound most."""
    x = a / np.linalg.norm(a)
    eye, low = np.eye(len(a)), EPS
    for _ in range(30):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        wa = np.sqrt(1 + d) + 0.5 * np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d)))
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(wc) * x, eye]))
        step = wb / wc * x + (wa - wb / wc) / np.sqrt(wc) * q[:len(a)] @ q[len(a):].T
        moved, x = np.linalg.norm(step - x), (step + step.T) / 2
        low = min(1.0, low * (wa + wb * low**2) / (1 + wc * low**2))
        if moved < np.cbrt(EPS) * 1e-2 and 1 - low < 1e-8:
            break
    return x


def split(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the subspaces of larger and smaller eigenvalues, or
    None when all are equal to working precision."""
    size, centre = len(a), np.trace(a) / len(a)
    spread = np.linalg.norm(a - centre * np.eye(size))
    if spread <= size * EPS * np.linalg.norm(a):
        return None
    # The mean eigenvalue lies between the extremes.  Should it be one itself, the next shift is not.
    for nudge in (0.0, 0.01, -0.01, 0.003, -0.003):
        projector = (polar(a - (centre + nudge * spread / size) * np.eye(size)) + np.eye(size)) / 2
        rank = round(np.trace(projector))
        if 0 < rank < size and np.linalg.norm(projector @ projector - projector) < 1e-10 * size:
            break
    # The longest columns span the range roughly; projecting them once more makes it exact.
    lead = np.argsort(-np.diag(projector), kind="stable")
    basis = np.linalg.qr(projector[:, lead[:rank]])[0]
    rest = np.linalg.qr(np.hstack([basis, np.eye(size)[:, lead[::-1][:size - rank]]]))[0][:, rank:]
    for _ in range(2):
        basis = np.linalg.qr(projector @ basis)[0]
        rest = np.linalg.qr(rest - projector @ rest)[0]
    return basis, rest


def spectrum(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, largest first, and their unit eigenvectors as columns."""
    todo, found = [np.eye(len(a))], []
    while todo:
        space = todo.pop()
        inner = space.T @ a @ space
        halves = split((inner + inner.T) / 2) if len(inner) > 1 else None
        if halves is None:
            found.append(space)
        else:
            todo += [space @ half for half in halves]
    vectors = np.linalg.qr(np.hstack(found))[0] if found else np.zeros((0, 0))
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> tuple[DataFrame, int]:
    """``(id, vector)`` of the rows that take part, and their vectors' length."""
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(2.0**40))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).filter(
        F.col("vector").isNotNull() & F.forall("vector", fine))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = sizes["size"] if sizes else 0
    return rows.filter(F.size("vector") == size), size


def grid_values(batch: pa.RecordBatch, size: int, grid: Grid) -> np.ndarray:
    """The batch's vectors as rows of whole numbers."""
    flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, size)
    return np.floor(grid.scale * flat).astype(np.int64) + grid.offset


def totals(rows: DataFrame, size: int, grid: Grid, measure, kind: str) -> np.ndarray:
    """Sum over all vectors of ``measure(values)``, an array with ``size`` rows.
    Each task adds up its own vectors; Spark adds up the tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = measure(grid_values(batch, size, grid))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"at": np.arange(total.size, dtype=np.int64), "value": total.ravel()})

    summed = rows.select("vector").mapInArrow(run, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    return summed.orderBy("at").toPandas()["value"].to_numpy()


def fit(rows: DataFrame, size: int, grid: Grid = Grid(), components: int = 32) -> Whitening:
    """Covariance and components of ``rows(id, vector)``; what reaches the Spark
    driver is one number for each pair of dimensions."""
    n = rows.count()
    sums = totals(rows, size, grid, lambda x: x.sum(axis=0), "long").astype(np.int64)
    whole, part = sums // n, (sums % n) / n

    def products(x: np.ndarray) -> np.ndarray:
        centred = (x - whole) - part
        return centred.T @ centred

    covariance = totals(rows, size, grid, products, "double").reshape(size, size) / n
    covariance = (covariance + covariance.T) / 2
    values, vectors = spectrum(covariance)
    return Whitening(n, sums, covariance, values[:components], vectors[:, :components])


def squared_deviation(x: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Exact sum of ``(n * x - sums)**2`` by row; null where a bigint can't hold it."""
    gaps = np.abs(x - sums // n).max(initial=0) + 1
    if float(gaps) ** 2 * float(n) ** 2 * x.shape[1] < 2.0**62:
        return pa.array(((n * x - sums) ** 2).sum(axis=1))
    big = ((n * x.astype(object) - sums.astype(object)) ** 2).sum(axis=1)
    return pa.array([int(v) if v < 2**63 else None for v in big], pa.int64())


def whiten(rows: DataFrame, model: Whitening, grid: Grid = Grid()) -> DataFrame:
    """One row for each of ``rows(id, vector)`` and component, from 1 on."""
    size, count = model.components.shape
    scales = model.scales
    whole, part = model.sums // model.n, (model.sums % model.n) / model.n
    trace, error = float(np.trace(model.covariance)), model.identity_error
    share = [float(v) / trace if trace > 0 else None for v in model.values]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = grid_values(batch, size, grid)
            white = ((x - whole) - part) @ model.components * scales
            row = np.repeat(np.arange(len(x)), count)
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id").take(pa.array(row)),
                "component": np.tile(np.arange(1, count + 1, dtype=np.int32), len(x)),
                "n": np.full(len(row), model.n), "deviation": squared_deviation(x, model.n, model.sums).take(pa.array(row)),
                "whitened": pa.array(white.ravel(), from_pandas=True), "explained": pa.array(share * len(x), pa.float64()),
                "identity_error": np.full(len(row), error)})

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings, whitened on their 32 strongest components."""
    rows, size = usable(table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    if not size:
        model = Whitening(1, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), np.zeros((0, 0)))
    else:
        model = fit(rows, size)
    return whiten(rows, model).withColumnRenamed("id", "vec_id")
