"""Whitening of embeddings by shifted CholeskyQR.

Whitened vectors have uncorrelated components of variance one, which makes distances
comparable across directions.  The centred vectors form a tall matrix of which no machine
needs more than one block:

1. A pass over the data sums the products of all pairs of dimensions (the Gram matrix).  Its
   Cholesky factor R, with a small shift that keeps it positive definite, orthogonalises the rows
   by a triangular solve.
2. The next passes do the same with the rows solved so far, which removes the error that the
   shift and a poor condition leave.
3. The product of the factors has the singular values and right singular vectors of the whole
   matrix.  These are the standard deviations and the directions of the whitening components.

Components are placed on the integer grid floor(scale * component) first, so equal vectors are
recognised and counted once in the fit, and sums are exact.  Rows without a vector, with null or
non-finite components, with components too large for the grid (2^53) or with another length than
most vectors take no part.  Repeated rows are each returned.  Directions without any variance
have no whitened component; when all vectors are equal, or there are none, the result is empty.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pennant.session import remove_scratch, scratch_dir

GRID = 256
COMPONENTS = 4
# Passes that orthogonalise; the first removes most of the condition, the others the rest.
PASSES = 3
# Directions whose standard deviation is below this share of the largest are rounding noise.
NOISE = 1e-12


@dataclass
class Whitening:
    """Fitted directions: ``n`` vectors with sums ``sums``, unit ``directions`` (columns) and their eigenvalues."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    eigenvalues: np.ndarray
    trace: float

    def transform(self, points: np.ndarray) -> np.ndarray:
        return ((points - self.sums / self.n) @ self.directions) / np.sqrt(self.eigenvalues)


def grid_points(rows: DataFrame, vector: str, scale: int = GRID) -> DataFrame:
    """The rows that take part, with their vector on the integer grid as ``grid point``."""
    usable = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double") * scale) < F.lit(2.0**53)))
    points = rows.where(F.col(vector).isNotNull() & usable).withColumn(
        "grid point", F.transform(vector, lambda c: F.floor(c.cast("double") * scale)))
    width = points.groupBy(F.size("grid point").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return points.where(F.size("grid point") == (width["width"] if width else 0))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def total(points: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all vectors of what ``measure`` returns for a block of them.

    Each task adds up its own blocks and sends one number per cell.
    """
    def of_task(batches):
        cells = None
        for batch in batches:
            if batch.num_rows:
                part = measure(_matrix(batch.column(0))).ravel()
                cells = part if cells is None else cells + part
        if cells is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], ["cell", "value"])

    sums = points.mapInArrow(of_task, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sums.orderBy("cell").collect()])


def triangular_solve(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangular factor, column by column."""
    solved = np.empty_like(rows)
    for j in range(factor.shape[1]):
        solved[:, j] = (rows[:, j] - solved[:, :j] @ factor[:j, j]) / factor[j, j]
    return solved


def shifted_factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """Upper Cholesky factor of ``gram`` with the smallest of the growing shifts that makes it positive definite."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift *= 10


def fit(points: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on a DataFrame of one integer vector column; None when there is no variance."""
    tallied = total(points, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    if not len(tallied) or tallied[-1] == 0:
        return None
    sums, n = tallied[:-1], int(tallied[-1])
    mean, width = sums / n, len(sums)
    factors: list[np.ndarray] = []

    def gram(x: np.ndarray) -> np.ndarray:
        rows = x - mean
        for factor in factors:
            rows = triangular_solve(rows, factor)
        return rows.T @ rows

    for _ in range(PASSES):
        g = total(points, gram, "double").reshape(width, width)
        if not factors and not g.any():
            return None
        # The first shift covers the rounding errors of a sum over all rows, later ones only those of unit rows.
        rounding = np.finfo(float).eps * np.trace(g)
        factors.append(shifted_factor(g, 11 * (n + width) * rounding if not factors else rounding))
    combined = np.linalg.multi_dot(factors[::-1])
    _, deviations, directions = np.linalg.svd(combined)
    live = deviations > NOISE * deviations[0]
    eigenvalues = deviations**2 / n
    return Whitening(n, sums, directions[live][:components].T, eigenvalues[live][:components], float(eigenvalues.sum()))


def identity_error(points: DataFrame, model: Whitening) -> float:
    """Largest absolute difference between the whitened vectors' covariance and the identity matrix."""
    k = len(model.eigenvalues)

    def products(x: np.ndarray) -> np.ndarray:
        rows = model.transform(x)
        return rows.T @ rows

    return float(np.abs(total(points, products, "double").reshape(k, k) / model.n - np.eye(k)).max())


def squared_deviation(points: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Exact sum of (n * component - sum)^2 per vector; None where it exceeds a 64-bit integer."""
    largest = np.abs(points.astype(float) * n - sums).max(initial=0)
    if points.shape[1] * largest**2 < 2.0**62 and np.abs(points).max(initial=0) * float(n) < 2.0**62:
        return ((points * n - sums) ** 2).sum(axis=1).tolist()
    exact = ((points.astype(object) * n - sums.astype(object)) ** 2).sum(axis=1)
    return [v if v < 2**63 else None for v in exact]


def whiten(rows: DataFrame, row_id: str, vector: str, components: int = COMPONENTS, scale: int = GRID) -> DataFrame:
    """One row per vector and component: ``row_id``, ``component`` (from 1), the fit's ``n``, the vector's exact
    squared ``deviation`` from the mean (times n^2), the ``whitened`` value, the share of variance ``explained``
    by the component, and the fit's ``identity_error``."""
    spark = rows.sparkSession
    points = grid_points(rows.select(F.col(row_id).alias("row id"), F.col(vector).alias("vector")), "vector", scale)
    path = scratch_dir(spark, "whitening")
    points.select("grid point").distinct().write.parquet(path)
    stored = spark.read.schema("`grid point` array<long>").parquet(path)
    model = fit(stored, components)
    error = identity_error(stored, model) if model else 0.0
    remove_scratch(spark, path)

    id_type = rows.schema[row_id].dataType.simpleString()
    schema = (f"`{row_id}` {id_type}, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    if model is None:
        return spark.createDataFrame([], schema)
    k, explained = len(model.eigenvalues), model.eigenvalues / model.trace

    def project(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column(1))
            each = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(each)),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), model.n)),
                pa.array(squared_deviation(x, model.n, model.sums), pa.int64()).take(pa.array(each)),
                pa.array(model.transform(x).ravel()),
                pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(each), error)),
            ], [row_id, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return points.select("row id", "grid point").mapInArrow(project, schema)


def whiten_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first whitened components of every embedding."""
    return whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), "vec_id", "embedding")
