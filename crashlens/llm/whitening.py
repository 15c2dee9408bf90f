"""Whitening: vectors turned into uncorrelated components of equal spread, by shifted Cholesky QR.

The rows, centred, are the tall matrix A. Each pass sums up the small matrix Q'Q over all
tasks, with Q = A at first, and its Cholesky factor R makes Q more nearly orthogonal: the
next pass solves for Q R^-1, row by row. A shift of the diagonal lets the first
factorisation succeed however correlated the columns are; the passes after it remove
the shift's effect. The product of the factors is the R of A = QR, so its singular
vectors are those of A, without A'A ever being the basis of the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crashlens.llm.vectors import add_up, matrix

#: Components with a smaller share of the largest one's deviation are rounding errors.
LEAST_SPREAD = 1e-9


class Whitening(NamedTuple):
    """What whitening needs: the number of rows, the sums of their vectors, and by component its direction and variance."""

    rows: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, values: np.ndarray) -> np.ndarray:
        return centred(values, self.rows, self.sums) @ self.directions / np.sqrt(self.variances)


def centred(values: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``values`` less their mean. With integers, only the division is rounded."""
    return (n * values - sums) / n


def solve_triangular(rows: np.ndarray, r: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of the upper triangular ``r``, column by column."""
    out = np.empty_like(rows)
    for j in range(len(r)):
        out[:, j] = (rows[:, j] - out[:, :j] @ r[:j, j]) / r[j, j]
    return out


def cholesky(gram: np.ndarray, shifted: bool) -> np.ndarray:
    """The upper triangular factor of ``gram``; with a shifted diagonal if asked for or if there is none without."""
    d = len(gram)
    if not shifted:
        try:
            return np.linalg.cholesky(gram).T
        except np.linalg.LinAlgError:  # columns that depend on each other
            pass
    shift = 11 * d * (d + 1) * np.finfo(float).eps * np.trace(gram)
    return np.linalg.cholesky(gram + shift * np.eye(d)).T


def fit_whitening(rows: DataFrame, width: int, components: int = 32, passes: int = 3) -> Whitening:
    """The ``components`` directions of largest variance of the vectors ``v``, found from all rows.

    Variances have the number of rows as divisor. Directions in which the vectors
    don't vary are left out, so equal vectors, or none, have no components.
    """
    n = rows.count()
    sums = add_up(rows, lambda values: values.sum(axis=0), width, (width,))
    factors: list[np.ndarray] = []

    def gram(values: np.ndarray) -> np.ndarray:
        q = centred(values, max(n, 1), sums)
        for r in factors:
            q = solve_triangular(q, r)
        return q.T @ q

    whole = np.eye(width)
    for number in range(passes):
        found = add_up(rows, gram, width, (width, width))
        if not found.any():  # no rows, or all are equal
            return Whitening(n, sums, np.zeros((width, 0)), np.zeros(0), 0.0)
        factors.append(cholesky(found, shifted=number == 0))
        whole = factors[-1] @ whole
    _, spread, directions = np.linalg.svd(whole)
    taken = min(components, int((spread > LEAST_SPREAD * spread[0]).sum()))
    return Whitening(n, sums, directions[:taken].T, spread[:taken] ** 2 / n, float((spread**2).sum() / n))


def identity_error(rows: DataFrame, width: int, model: Whitening) -> float:
    """The largest difference between the whitened vectors' covariance and the identity matrix; 0 without components."""
    k = len(model.variances)
    if not k:
        return 0.0

    def products(values: np.ndarray) -> np.ndarray:
        white = model.apply(values)
        return white.T @ white

    return float(np.abs(add_up(rows, products, width, (k, k)) / model.rows - np.eye(k)).max())


def whiten(rows: DataFrame, width: int, model: Whitening) -> DataFrame:
    """``rows`` with the array ``whitened``: one value per component, largest variance first."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            white = model.apply(matrix(batch["v"], width))
            ends = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, white.ravel())], [*batch.schema.names, "whitened"])

    types = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
    return rows.mapInArrow(apply, f"{types}, whitened array<double>")
