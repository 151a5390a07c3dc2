"""Vector validation, deduplication, matrix conversion and normalization."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarline.llm.arrays import get_lengths


def is_finite(vector: Column | str) -> Column:
    """Return whether a vector is non-null and has only finite components."""
    all_finite = F.forall(
        vector, lambda value: F.abs(value.cast("double")) < float("inf")
    )
    return F.coalesce(all_finite, F.lit(False))


def deduplicate_vectors_by_id(
    df: DataFrame, id_col: str, vector_col: str, condition: Column
) -> DataFrame:
    """Return the minimum finite ``vector`` that satisfies ``condition`` per non-null ``id``."""
    valid_df = df.filter(F.col(id_col).isNotNull() & is_finite(vector_col) & condition)
    vectors = valid_df.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
    )
    return vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def as_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padding the shorter ones."""
    lengths = get_lengths(vectors)
    values = vectors.flatten().to_numpy()
    column_indices = np.arange(width or lengths.max(initial=1))
    matrix = np.zeros((len(vectors), len(column_indices)), values.dtype)
    matrix[column_indices < lengths[:, None]] = values
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize rows in double precision without overflow. Rows must be nonzero."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True).astype(np.float64)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
