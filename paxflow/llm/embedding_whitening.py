"""Whitening of embeddings by shifted CholeskyQR.

Whitened vectors have uncorrelated components of variance one. The components are
the directions in which the vectors vary most. They follow from the triangular
factor R of the centred rows, which is found without ever gathering the rows: a
pass over them adds up their Gram matrix, its Cholesky factor turns the rows into
nearly orthonormal ones, and the next pass does the same with those. A small
shift keeps each Cholesky factor defined, however strongly the dimensions depend on
each other. The singular values of the composed factors are then accurate to
double precision, which those of one Gram matrix are not.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxflow.llm.vectors import as_matrix, blocks, summed, usable_vectors

STEPS = 1024
GRAM_PASSES = 3
NO_VARIANCE = 1e-12  # singular values below this share of the greatest are rounding errors


@dataclass
class Whitening:
    """What :func:`fit_whitening` learned: ``n`` vectors with the column ``sums`` (in steps),
    one column of ``weights`` and one share of the variance in ``explained`` per component, and
    ``identity_error``, the largest entry of the whitened covariance minus the identity."""

    n: int
    sums: np.ndarray
    weights: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, block: np.ndarray) -> np.ndarray:
        """Distances from the mean, from whole numbers, so that nothing is lost to cancellation."""
        return (self.n * block - self.sums) / self.n


def cholesky_factor(gram: np.ndarray, n: int) -> np.ndarray:
    """Upper triangular R with R'R = ``gram`` plus a shift just above its rounding errors."""
    d = len(gram)
    shift = 11 * (n * d + d * (d + 1)) * np.finfo(float).eps / 2 * np.trace(gram)
    return np.linalg.cholesky(gram + shift * np.eye(d)).T


def fit_whitening(vectors: DataFrame, n_components: int = 8, steps: int = STEPS) -> Whitening | None:
    """Learn the whitening of all rows of ``vectors`` (see :func:`usable_vectors`).

    There are fewer than ``n_components`` components if the vectors vary in fewer directions,
    and none if all are equal. Returns None without vectors. A pass moves one matrix of
    the squared vector length per task.
    """
    sums = summed(vectors, steps, lambda x: np.vstack([x.sum(0), np.full(x.shape[1], len(x))]), "long")
    if sums is None:
        return None
    n = int(sums[1, 0])
    fit = Whitening(n, sums[0], np.zeros((sums.shape[1], 0)), np.zeros(0))
    factors: list[np.ndarray] = []

    def gram(block: np.ndarray) -> np.ndarray:
        rows = fit.centred(block).T
        for r in factors:
            rows = np.linalg.solve(r.T, rows)
        return rows @ rows.T

    for _ in range(GRAM_PASSES - 1):
        found = summed(vectors, steps, gram, "double")
        if not np.trace(found):
            return fit
        factors.append(cholesky_factor(found, n))
    # The last Gram matrix is nearly the identity. Its root takes back what the shifts added.
    size, turn = np.linalg.eigh(summed(vectors, steps, gram, "double"))
    composed = (turn * np.sqrt(np.maximum(size, 0))) @ turn.T
    for r in reversed(factors):
        composed = composed @ r
    _, spread, axes = np.linalg.svd(composed)
    kept = min(n_components, int((spread > NO_VARIANCE * spread[0]).sum()))
    axes = axes[:kept] * np.sign(axes[np.arange(kept), np.abs(axes[:kept]).argmax(1)])[:, None]
    fit.weights = axes.T / (spread[:kept] / np.sqrt(n))
    fit.explained = spread[:kept] ** 2 / (spread ** 2).sum()

    def moments(block: np.ndarray) -> np.ndarray:
        rows = np.hstack([fit.centred(block) @ fit.weights, np.ones((len(block), 1))])
        return rows.T @ rows
    m = summed(vectors, steps, moments, "double") / n
    fit.identity_error = float(np.abs(m[:-1, :-1] - np.outer(m[-1, :-1], m[-1, :-1]) - np.eye(kept)).max())
    return fit


def deviations(far: np.ndarray) -> list[int | None]:
    """The exact sum of squares of each row; None where it exceeds 64 bits."""
    if far.shape[1] * float(np.abs(far).max(initial=0)) ** 2 < 2.0 ** 62:
        return (far * far).sum(1).tolist()
    exact = [sum(x * x for x in row) for row in far.tolist()]
    return [x if x < 2 ** 63 else None for x in exact]


def whiten(vectors: DataFrame, fit: Whitening, steps: int = STEPS) -> DataFrame:
    """``vec_id``, ``deviation`` and ``whitened`` (one entry per component) of every row.

    ``deviation`` is the squared distance from the mean in steps, times ``n`` squared.
    Equal vectors get equal results.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            x = as_matrix(block.column("vector"), steps)
            yield pa.RecordBatch.from_arrays(
                [block.column("vec_id"), pa.array(deviations(fit.n * x - fit.sums), pa.int64()),
                 pa.array(list(fit.centred(x) @ fit.weights), pa.list_(pa.float64()))],
                ["vec_id", "deviation", "whitened"])

    return vectors.select(F.col("vec_id").cast("long"), "vector").mapInArrow(
        run, "vec_id long, deviation long, whitened array<double>")


def whitened_components(rows: DataFrame, n_components: int = 8) -> DataFrame:
    """One row per usable embedding of ``rows`` and component, numbered from 1 by falling variance.

    Columns: ``vec_id``, ``component``, ``n`` (embeddings learned from), ``deviation``,
    ``whitened``, ``explained`` (share of all variance) and ``identity_error``. See
    :func:`usable_vectors` for rows left out. An empty table gives no rows, and neither
    do embeddings that are all alike, since nothing varies. Repeated rows stay.
    """
    vectors = usable_vectors(rows)
    fit = fit_whitening(vectors, n_components)
    if fit is None:
        fit = Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0))
        vectors = vectors.limit(0)
    each = whiten(vectors, fit).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    explained = F.array(*map(F.lit, fit.explained.tolist())).cast("array<double>")
    return each.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation",
                       "whitened", F.get(explained, F.col("at")).alias("explained"),
                       F.lit(fit.identity_error).alias("identity_error"))
