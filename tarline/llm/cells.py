"""Spherical k-means for clustering vectors into cells by cosine similarity."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarline.llm.arrays import as_lists
from tarline.llm.columns import with_arrow_columns
from tarline.llm.vectors import as_matrix, normalize_rows
from tarline.runtime import materialize

SAMPLE_PER_CELL = 40
ITERATIONS = 3
MAX_PRODUCTS_PER_BLOCK = 2**21


def _row_blocks(num_rows: int, num_columns: int) -> list[slice]:
    step = max(MAX_PRODUCTS_PER_BLOCK // num_columns, 1)
    return [slice(start, start + step) for start in range(0, max(num_rows, 1), step)]


def _find_nearest_centroids(
    unit_vectors: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each row's ``k`` nearest centroids, sorted by index."""
    nearest = np.empty((len(unit_vectors), k), np.int32)
    for block in _row_blocks(len(unit_vectors), len(centroids)):
        nearest[block] = np.argpartition(unit_vectors[block] @ centroids.T, -k, axis=1)[
            :, -k:
        ]
    return np.sort(nearest, axis=1)


def _deduplicate_centroids(centroids: np.ndarray, max_cosine: float) -> np.ndarray:
    """Drop centroids whose cosine similarity to an earlier centroid exceeds ``max_cosine``."""
    duplicate_masks = [
        np.tril(
            centroids[block] @ centroids[: block.stop].T > max_cosine, block.start - 1
        ).any(1)
        for block in _row_blocks(len(centroids), len(centroids))
    ]
    return centroids[~np.concatenate(duplicate_masks)]


def _update_centroids(sample: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Update each centroid to the mean direction of its assigned vectors."""
    dim = centroids.shape[1]

    def assign_batch(vectors: pa.Array) -> pa.StructArray:
        unit_vectors = normalize_rows(as_matrix(vectors, dim))
        unit_lists = as_lists(unit_vectors.ravel(), np.full(len(unit_vectors), dim))
        cells = _find_nearest_centroids(unit_vectors, centroids, 1).ravel()
        return pa.StructArray.from_arrays([cells, unit_lists], ["cell", "unit"])

    assigned = with_arrow_columns(
        sample, assign_batch, "cell int, unit array<double>", F.col("vector")
    )
    components = assigned.select(
        "cell", F.posexplode_outer("unit").alias("axis", "value")
    )
    sums = (
        components.groupBy("cell", "axis")
        .agg(F.sum(F.floor(F.col("value") * 2**30)))
        .toArrow()
    )
    # Integer sums are order-independent, which keeps the clustering deterministic.
    cells, axes, totals = (column.to_numpy() for column in sums.columns)
    updated = np.zeros_like(centroids)
    updated[cells, axes] = totals
    return normalize_rows(
        np.where(updated.any(axis=1, keepdims=True), updated, centroids)
    )


def fit_centroids(
    vectors: DataFrame,
    num_rows: int,
    dim: int,
    num_cells: int,
    max_cosine: float,
    seed: int,
) -> np.ndarray:
    """Fit up to ``num_cells`` centroids to ``num_rows`` non-zero vectors (id, vector).

    Uses a seeded sample of about ``SAMPLE_PER_CELL`` vectors per cell. No two centroids have a
    cosine similarity above ``max_cosine``; otherwise a dense cluster would attract many centroids
    and be split across their cells.
    """
    if num_cells == 1:
        return np.eye(1, dim)
    sample_key = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(num_rows))
    sample = materialize(
        vectors.filter(sample_key < SAMPLE_PER_CELL * num_cells).select("id", "vector")
    )
    initial_vectors = (
        sample.orderBy(sample_key, "id")
        .limit(num_cells)
        .toArrow()["vector"]
        .combine_chunks()
    )
    centroids = _deduplicate_centroids(
        normalize_rows(as_matrix(initial_vectors, dim)), max_cosine
    )
    for _ in range(ITERATIONS):
        centroids = _deduplicate_centroids(
            _update_centroids(sample, centroids), max_cosine
        )
    return centroids


def assign_cells(vectors: DataFrame, centroids: np.ndarray, probes: int) -> DataFrame:
    """Add a ``cells`` column of each vector's ``probes`` nearest centroid indices, sorted by index."""
    k = min(probes, len(centroids))

    def assign_batch(batch: pa.Array) -> pa.StructArray:
        nearest = _find_nearest_centroids(
            normalize_rows(as_matrix(batch, centroids.shape[1])), centroids, k
        )
        cells = as_lists(nearest.ravel(), np.full(len(nearest), k))
        return pa.StructArray.from_arrays([cells], ["cells"])

    return with_arrow_columns(
        vectors, assign_batch, "cells array<int>", F.col("vector")
    )
