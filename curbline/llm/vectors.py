"""Validates embedding columns and converts them to and from matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from curbline.llm import arrays


def is_finite(column: str = "embedding", limit: float = float("inf")) -> Column:
    """Check that a vector is not null and all its components are numbers with an absolute value below ``limit``."""
    is_bounded = F.forall(
        column, lambda component: F.coalesce(F.abs(component) < limit, F.lit(False))
    )
    return F.coalesce(is_bounded, F.lit(False))


def is_normalisable(column: str = "embedding") -> Column:
    """Check that a vector can be normalised: it is not null, empty or zero, and all its components are finite."""
    return is_finite(column) & F.exists(column, lambda component: component != 0)


def to_matrix(
    column: pa.Array | pa.ChunkedArray, dimension: int | None = None
) -> np.ndarray:
    """Convert finite vectors to the rows of a float64 matrix. Shorter vectors are zero-padded."""
    lengths = pc.list_value_length(column).to_numpy()
    matrix = np.zeros(
        (len(lengths), lengths.max(initial=0) if dimension is None else dimension)
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        column
    ).to_numpy(zero_copy_only=False)
    return matrix


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to Arrow lists."""
    return arrays.to_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_unit_vectors(
    column: pa.Array | pa.ChunkedArray, dimension: int | None = None
) -> np.ndarray:
    """L2-normalise vectors into a float64 matrix. Vectors must be normalisable, and shorter ones are zero-padded."""
    matrix = to_matrix(column, dimension)
    # Scaling by a power of two adds no rounding error, and prevents overflow or underflow when squaring.
    matrix = np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))[1]
    )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
