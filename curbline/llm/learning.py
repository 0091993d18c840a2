"""Bounded training samples, and the logistic regression that both classifiers fit on them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is in the third that no model learns from. One without an id has no label to hold out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def sample_by_hash(
    rows: DataFrame, hashed: Column, max_rows: int, total: int | None = None
) -> DataFrame:
    """A sample that does not depend on partitioning: at most ``max_rows`` rows, those of the lowest 64-bit hash.

    A threshold comes first, or every partition would send that many rows to the one task that picks among them. It
    follows from the ``total`` number of rows, which is counted unless given.
    """
    share = (2 * max_rows + 100) / max(total or rows.count(), 1)
    return (
        rows.filter(hashed <= min(int(share * 2**64), 2**64 - 1) - 2**63)
        .orderBy(hashed)
        .limit(max_rows)
    )


def labelled_rows(
    docs: DataFrame,
    labels: DataFrame,
    names: list[str],
    columns: dict[str, Column],
    max_ids: int,
) -> DataFrame:
    """``columns`` for the documents of at most ``max_ids`` labelled ids, and a pseudo-random ``place`` for each.

    The columns may use ``doc_id``, ``text`` and the labels ``names``. A document needs all those labels; where its
    labels are repeated and disagree, the highest counts. Identical rows count once.
    """
    highest = (F.max(F.col(name).cast("int")).alias(name) for name in names)
    labelled = labels.select("doc_id", *names).dropna().groupBy("doc_id").agg(*highest)
    chosen = sample_by_hash(labelled, F.xxhash64("doc_id"), max_ids)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    described = rows.select(
        F.struct(
            F.xxhash64("doc_id").alias("id"), F.xxhash64("text").alias("text")
        ).alias("place"),
        *(column.alias(name) for name, column in columns.items()),
    )
    return described.dropDuplicates(["place"])


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    names: list[str],
    columns: dict[str, Column],
    max_rows: int,
) -> pa.Table:
    """The first ``max_rows`` of the :func:`labelled_rows` in the order of their places, on the driver."""
    rows = labelled_rows(docs, labels, names, columns, max_rows)
    return rows.orderBy("place").limit(max_rows).drop("place").toArrow()


@dataclass(frozen=True)
class SparseMatrix:
    """A matrix given by its non-zero cells, with the two operations that the solver needs."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transpose(self) -> SparseMatrix:
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])

    def __abs__(self) -> SparseMatrix:
        return SparseMatrix(self.rows, self.columns, np.abs(self.values), self.shape)


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """The probability that belongs to log odds."""
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def probability(margin: Column) -> Column:
    """:func:`sigmoid` as a column."""
    return 0.5 + 0.5 * F.tanh(0.5 * margin)


def fit_logistic(
    matrix: np.ndarray | SparseMatrix,
    positives: np.ndarray,
    totals: np.ndarray,
    lasso: float = 0.0,
    ridge: float = 0.0,
    steps: int = 600,
) -> tuple[float, np.ndarray]:
    """The intercept and weights of a penalised logistic regression, by accelerated proximal gradient descent.

    Row i stands for ``totals[i]`` examples, of which ``positives[i]`` have the label. The penalties weigh against the
    summed loss. Half an imagined example of each class keeps the intercept finite when a class is missing.
    """
    transposed = matrix.transpose()
    spread = totals * (abs(matrix) @ np.ones(matrix.shape[1]) + 1) / 4
    curvature = np.append(abs(transposed) @ spread + ridge + 1e-9, spread.sum() + 0.25)
    shrink = np.append(lasso / curvature[:-1], 0.0)
    weights = np.zeros(matrix.shape[1] + 1)
    weights[-1] = np.log(
        (positives.sum() + 0.5) / (totals.sum() - positives.sum() + 0.5)
    )
    ahead = weights
    for step in range(steps):
        errors = totals * sigmoid(matrix @ ahead[:-1] + ahead[-1]) - positives
        slope = np.append(
            transposed @ errors + ridge * ahead[:-1],
            errors.sum() + sigmoid(ahead[-1]) - 0.5,
        )
        moved = ahead - slope / curvature
        moved = np.sign(moved) * np.maximum(np.abs(moved) - shrink, 0.0)
        ahead = moved + step / (step + 3) * (moved - weights)
        weights = moved
    return float(weights[-1]), weights[:-1]
