"""Helpers for validating embedding columns and converting them to NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Return whether the vector is non-null and contains no null, NaN or infinite values."""
    # Spark sorts NaN above infinity.
    return F.forall(
        vector, lambda x: F.abs(x.cast("double")) < float("inf")
    ).eqNullSafe(True)


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int, dtype: type) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to ``dim`` columns."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), dim), dtype)
    matrix[np.arange(dim) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix
