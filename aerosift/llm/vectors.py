"""Embeddings as Spark columns and as NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exists, forall, mode, size


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Drop rows whose ``vector`` is null, all zeros, or has a null or non-finite component.

    The embedding dimension is inferred as the most common length among the remaining vectors,
    preferring the larger on a tie. Vectors of any other length are also dropped.
    """
    valid_df = df.filter(
        forall("vector", _is_finite) & exists("vector", lambda x: x != 0)
    )
    dimension = valid_df.agg(-mode(-size("vector"), deterministic=True)).first()[0] or 1
    return valid_df.filter(size("vector") == dimension)


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(vectors).to_numpy().astype(dtype).reshape(len(vectors), -1)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows, rescaling them first to avoid overflow and underflow."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _is_finite(component: Column) -> Column:
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    return F.abs(component) < float("inf")
