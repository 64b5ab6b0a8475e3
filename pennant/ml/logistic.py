"""Logistic regression by Newton's method, with a ridge or a lasso penalty.

Every step is one pass over the rows: tasks send the loss, its gradient and its curvature, a few numbers for each pair
of features.  Rows that fit into memory stay there between the steps; others are read again, so none go to disk.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_STEPS = 100
TOLERANCE = 1e-12


@dataclass
class Logistic:
    """A fitted regression on feature columns."""

    features: list[str]
    intercept: float
    coefficients: list[float]

    def prob(self) -> Column:
        """Class-1 probability of a row that holds the feature columns."""
        terms = [f"double('{c!r}') * `{f}`" for c, f in zip(self.coefficients, self.features)]
        return sigmoid(F.expr(" + ".join([f"double('{self.intercept!r}')", *terms])))


def sigmoid(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))


def _matrices(rows: DataFrame, width: int) -> RDD:
    """The rows' numbers as matrices of ``width`` columns."""
    def pack(batches):
        for batch in batches:
            values = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            yield pa.RecordBatch.from_pydict({"x": [values.tobytes()]})

    packed = rows.mapInArrow(pack, "x binary").rdd
    return packed.map(lambda r: np.frombuffer(r["x"]).reshape(-1, width)).persist(StorageLevel.MEMORY_ONLY)


def _derivatives(matrices: RDD, beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Weighted mean loss, gradient and curvature at ``beta``; the last two columns are the label and the weight."""
    width = len(beta)

    def sums(part):
        total = np.zeros(2 + width + width * width)
        for rows in part:
            x, y, w = np.column_stack([np.ones(len(rows)), rows[:, :-2]]), rows[:, -2], rows[:, -1]
            z = x @ beta
            p = 1 / (1 + np.exp(np.clip(-z, -700, 700)))
            total += np.concatenate([[w.sum(), w @ np.logaddexp(0, (1 - 2 * y) * z)], (w * (p - y)) @ x,
                                     (x.T @ (x * (w * p * (1 - p))[:, None])).ravel()])
        yield total

    total = sum(matrices.mapPartitions(sums).collect())
    mean = total[1:] / total[0]
    return mean[0], mean[1:width + 1], mean[width + 1:].reshape(width, width)


def _lasso_step(h: np.ndarray, c: np.ndarray, penalty: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Minimise b'hb / 2 - c'b + penalty'|b|, one set of signs after another."""
    def value(v):
        return v @ h @ v / 2 - c @ v + penalty @ np.abs(v)

    tolerance = 1e-10 * max(np.abs(c).max(), 1e-300)
    b = b.copy()
    for _ in range(100 * len(b)):
        slope, sign = h @ b - c, np.sign(b)
        active = (b != 0) | (penalty == 0)
        if not active.any() or np.abs(slope + penalty * sign)[active].max() <= tolerance:
            excess = np.where(active, 0, np.abs(slope) - penalty)
            new = excess.argmax()
            if excess[new] <= tolerance:
                break
            active[new], sign[new] = True, -np.sign(slope[new])
        goal = np.zeros(len(b))
        goal[active] = np.linalg.solve(h[np.ix_(active, active)], (c - penalty * sign)[active])
        # On the way there, coefficients may cross zero, where their penalty turns.
        crossing = (b * goal < 0) & (penalty > 0)
        stops = [goal]
        for i in np.flatnonzero(crossing):
            stop = b + b[i] / (b[i] - goal[i]) * (goal - b)
            stop[i] = 0
            stops.append(stop)
        best = min(stops, key=value)
        if value(best) >= value(b):
            break
        b = best
    return b


def fit_logistic(rows: DataFrame, features: list[str], label: str, weight: str | None = None, ridge: float = 0.0,
                 lasso: float = 0.0) -> Logistic:
    """Minimise the weighted mean log loss + ridge / 2 * sum of squares + lasso * sum of absolute coefficients.

    The intercept has no penalty.  With one label only, every probability is that label.
    """
    rows = rows.select(*[F.col(f).cast("double") for f in features], F.col(label).cast("double").alias("_y"),
                       (F.col(weight).cast("double") if weight else F.lit(1.0)).alias("_w"))
    matrices = _matrices(rows, len(features) + 2)
    try:
        beta = _minimum(matrices, len(features) + 1, ridge, lasso)
    finally:
        matrices.unpersist()
    return Logistic(features, float(beta[0]), [float(c) for c in beta[1:]])


def _minimum(matrices: RDD, width: int, ridge: float, lasso: float) -> np.ndarray:
    free = np.array([0.0] + [1.0] * (width - 1))

    def at(beta):
        loss, slope, curve = _derivatives(matrices, beta)
        return (loss + ridge / 2 * free @ beta**2 + lasso * free @ np.abs(beta), slope + ridge * free * beta,
                curve + np.diag(ridge * free + 1e-12 * max(np.trace(curve) / width, 1e-300)))

    beta = np.zeros(width)
    value, slope, curve = at(beta)
    if abs(abs(slope[0]) - 0.5) < 1e-15:
        beta[0] = -np.sign(slope[0]) * np.inf
        return beta
    for _ in range(MAX_STEPS):
        goal = (_lasso_step(curve, curve @ beta - slope, lasso * free, beta) if lasso
                else beta - np.linalg.solve(curve, slope))
        step = goal - beta
        new = at(goal)
        while not new[0] <= value and np.abs(step).max() > 1e-12 * (1 + np.abs(beta).max()):
            step = step / 2
            new = at(beta + step)
        if not new[0] <= value:
            break
        gained, beta = value - new[0], beta + step
        value, slope, curve = new
        if gained <= TOLERANCE * value:
            break
    return beta
