"""PCA whitening of embeddings: uncorrelated, unit-variance coordinates along the principal components.

Executors aggregate the centred scatter matrix, and only that matrix is collected to the driver. A pivoted Cholesky
factorisation reveals its rank, and one-sided Jacobi rotations orthogonalise the factor's columns. Their squared norms
are then the eigenvalues, and their directions the components. Unlike tridiagonal reduction, this keeps the small
eigenvalues accurate when dimensions differ widely in scale, which matters because whitening divides by them.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.llm import vectors
from curbline.llm.runtime import prepare
from curbline.session import get_shuffle_partitions
from curbline.sources import files

# Larger entries are treated as infinite, since the sum of their squares could overflow.
MAX_MAGNITUDE = 1e120

_EPSILON = np.finfo(float).eps
_RANK_TOLERANCE = 1e-11
_MAX_SWEEPS = 60


def _sum_over_batches(
    df: DataFrame, batch_func: Callable[[pa.Array], np.ndarray]
) -> np.ndarray:
    """Sum ``batch_func`` over the Arrow batches of a single-column DataFrame, zero-padding shorter results.

    Each task emits one partial sum. These are aggregated by element, so no task has to collect the others' matrices.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0)
        for batch in batches:
            shorter, total = sorted((total, batch_func(batch[0])), key=len)
            total[: len(shorter)] += shorter
        yield pa.record_batch({"cell": np.arange(len(total)), "value": total})

    spark = df.sparkSession
    prepare(spark)
    num_partitions = max(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    partials = df.coalesce(num_partitions).mapInArrow(
        sum_partition, "cell long, value double"
    )
    return (
        partials.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")["value"]
        .to_numpy()
    )


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for a fit: the ``count``, ``mean`` and centred ``scatter`` matrix of a set of vectors.

    Adding the moments of two tables gives the moments of their union, so a growing corpus can update them
    incrementally and read each new batch only once.
    """

    count: int
    mean: np.ndarray
    scatter: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        shorter, longer = sorted((self, other), key=lambda moments: len(moments.mean))
        count = self.count + other.count
        padding = (0, len(longer.mean) - len(shorter.mean))
        delta = np.pad(shorter.mean, padding) - longer.mean
        weight = shorter.count / max(count, 1)
        between = longer.count * weight * np.outer(delta, delta)
        return Moments(
            count,
            longer.mean + weight * delta,
            longer.scatter + np.pad(shorter.scatter, padding) + between,
        )

    def whitener(self, max_components: int | None = None) -> Whitener:
        """Build a whitener from the top principal components, using population variances."""
        eigvals, components = compute_eigenpairs(
            self.scatter, noise=self.count * (_EPSILON * self.mean) ** 2
        )
        divisor = max(self.count, 1)
        top_k = slice(max_components)
        total_variance = float(self.scatter.trace()) / divisor
        return Whitener(
            self.count,
            self.mean,
            components[:, top_k],
            eigvals[top_k] / divisor,
            total_variance,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the moments to a new JSON file at full precision, so another job can reproduce the whitening."""
        content = {
            "count": self.count,
            "mean": self.mean.tolist(),
            "scatter": self.scatter.tolist(),
        }
        files.write_metadata_file(spark, path, json.dumps(content))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Moments:
        """Load moments written by :meth:`save`."""
        content = json.loads(files.read_metadata_file(spark, path))
        mean = np.array(content["mean"], float)
        return cls(
            content["count"],
            mean,
            np.array(content["scatter"], float).reshape(len(mean), len(mean)),
        )


def compute_moments(embeddings: DataFrame, column: str = "embedding") -> Moments:
    """Compute the moments of all finite vectors in two passes.

    The second pass centres the vectors before multiplying, and corrects the rounding error in the first-pass mean.
    """

    def to_finite_matrix(batch: pa.Array, dimension: int | None = None) -> np.ndarray:
        matrix = vectors.to_matrix(batch.drop_null(), dimension)
        return matrix[(np.abs(matrix) < MAX_MAGNITUDE).all(axis=1)]

    df = embeddings.select(column)
    sums = _sum_over_batches(
        df, lambda batch: np.insert(to_finite_matrix(batch), 0, 1, axis=1).sum(axis=0)
    )
    if not sums[:1].any():
        return Moments(0, np.zeros(0), np.zeros((0, 0)))
    count = int(sums[0])
    approx_mean = sums[1:] / sums[0]

    def compute_centred_sums(batch: pa.Array) -> np.ndarray:
        centred = to_finite_matrix(batch, len(approx_mean)) - approx_mean
        return np.append(
            centred.sum(axis=0),
            (centred.T @ centred)[np.tri(len(approx_mean), dtype=bool)],
        )

    residual, lower_triangle = np.split(
        _sum_over_batches(df, compute_centred_sums), [len(approx_mean)]
    )
    scatter = np.zeros((len(approx_mean),) * 2)
    scatter[np.tri(len(approx_mean), dtype=bool)] = lower_triangle
    scatter += np.tril(scatter, -1).T
    return Moments(
        count,
        approx_mean + residual / count,
        scatter - np.outer(residual, residual) / count,
    )


def pivoted_cholesky(
    scatter: np.ndarray, noise: np.ndarray | float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Return a lower triangular ``factor`` and a permutation under which ``scatter`` equals ``factor @ factor.T``.

    Each step pivots on the dimension with the largest residual. A dimension whose residual is within ``noise`` or
    rounding error is linearly dependent on earlier ones and gets no column, so the column count equals the rank.
    """
    residual = scatter.diagonal().copy()
    columns = np.zeros_like(scatter)
    pivots = []
    tolerance = _RANK_TOLERANCE * np.abs(residual) + noise
    while (is_independent := residual > tolerance).any():
        rank = len(pivots)
        pivot = int(np.where(is_independent, residual, 0).argmax())
        columns[rank] = (
            scatter[pivot] - columns[:rank, pivot] @ columns[:rank]
        ) / np.sqrt(residual[pivot])
        columns[rank, ~is_independent] = 0
        residual -= columns[rank] ** 2
        residual[pivot] = 0
        pivots.append(pivot)
    permutation = np.concatenate(
        [pivots, np.setdiff1d(np.arange(len(residual)), pivots)]
    ).astype(int)
    return columns[: len(pivots), permutation].T, permutation


def _iter_round_robin_pairs(count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield round-robin rounds of disjoint pairs, covering every pair of ``count`` indices exactly once."""
    indices = np.arange(count + count % 2)
    for _ in range(len(indices) - 1):
        first = indices[: len(indices) // 2]
        second = indices[: len(indices) // 2 - 1 : -1]
        in_bounds = np.maximum(first, second) < count
        yield first[in_bounds], second[in_bounds]
        indices[1:] = np.roll(indices[1:], 1)


def orthogonalise(factor: np.ndarray) -> np.ndarray:
    """Orthogonalise the columns to working precision with Jacobi rotations, preserving ``factor @ factor.T``."""
    columns = factor.T.copy()
    tolerance = max(len(factor), 4) * _EPSILON
    for _ in range(_MAX_SWEEPS):
        converged = True
        for first, second in _iter_round_robin_pairs(len(columns)):
            u, v = columns[first], columns[second]
            uu, vv, uv = (
                np.einsum("ij,ij->i", *pair) for pair in ((u, u), (v, v), (u, v))
            )
            if (
                needs_rotation := np.abs(uv) > tolerance * np.sqrt(uu) * np.sqrt(vv)
            ).any():
                converged, u, v = False, u[needs_rotation], v[needs_rotation]
                cotangent = ((vv - uu)[needs_rotation] / (2 * uv[needs_rotation]))[
                    :, None
                ]
                tangent = np.copysign(1, cotangent) / (
                    np.abs(cotangent) + np.hypot(1, cotangent)
                )
                cosine = 1 / np.hypot(1, tangent)
                columns[first[needs_rotation]] = cosine * (u - tangent * v)
                columns[second[needs_rotation]] = cosine * (v + tangent * u)
        if converged:
            return columns.T
    raise ArithmeticError(f"the columns are not orthogonal after {_MAX_SWEEPS} sweeps")


def compute_eigenpairs(
    scatter: np.ndarray, noise: np.ndarray | float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positive eigenvalues in descending order, and their unit eigenvectors as columns.

    Signs are chosen so that each eigenvector's largest-magnitude entry is positive.
    """
    factor, permutation = pivoted_cholesky(scatter, noise)
    rotated = orthogonalise(factor)[np.argsort(permutation)]
    rotated = rotated[:, np.argsort(-np.linalg.norm(rotated, axis=0), kind="stable")]
    norms = np.linalg.norm(rotated, axis=0)
    signs = np.where(
        rotated.max(axis=0, initial=0) >= -rotated.min(axis=0, initial=0), 1, -1
    )
    return norms**2, rotated * signs / norms


@dataclass(frozen=True)
class Whitener:
    """A model fitted to ``count`` vectors: their ``mean``, principal ``components`` (as columns) and ``variances``."""

    count: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def transform(self, embeddings: DataFrame, column: str = "embedding") -> DataFrame:
        """Filter to rows with a finite vector and add a ``whitened`` column, replacing any existing one.

        Requires no shuffle. Entries beyond the fitted dimensions are not part of any component and are ignored.
        """
        mean = self.mean
        projection = self.components / np.sqrt(self.variances)

        def whiten(batch: pa.Array) -> pa.Array:
            return vectors.from_matrix(
                (vectors.to_matrix(batch, len(mean)) - mean) @ projection
            )

        prepare(embeddings.sparkSession)
        whitened = F.arrow_udf(whiten, "array<double>")(F.slice(column, 1, len(mean)))
        return embeddings.filter(vectors.is_finite(column, MAX_MAGNITUDE)).withColumn(
            "whitened", whitened
        )


def fit(
    embeddings: DataFrame, max_components: int | None = None, column: str = "embedding"
) -> Whitener:
    """Fit a whitener on all vectors, keeping the top principal components and using population variances.

    Null vectors and vectors with null or non-finite entries are excluded. Zero vectors and duplicate rows are included,
    and shorter vectors are zero-padded. Zero-variance directions cannot be whitened and are dropped, so an empty table
    or a table of identical vectors yields no components.
    """
    return compute_moments(embeddings, column).whitener(max_components)


def identity_error(whitened: DataFrame, column: str = "whitened") -> float:
    """Return the maximum absolute difference between the covariance and identity matrices, or zero for empty input."""
    moments = compute_moments(whitened, column)
    return float(
        np.abs(moments.scatter / max(moments.count, 1) - np.eye(len(moments.mean))).max(
            initial=0
        )
    )
