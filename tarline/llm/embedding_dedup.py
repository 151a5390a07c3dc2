"""Detect near-duplicate embeddings within k-means cells (Abbas et al., 2023, "SemDeDup").

Exact duplicates are first collapsed into one weighted vector. Each vector is then assigned to its
nearest few cells, so pairs near a cell boundary are still compared. Each cell is split into blocks,
and each pair of blocks is compared with one matrix product in its own task. Tasks return a link
count and a local component root per vector instead of the pairs, so their output is never larger
than their input.

Exact duplicates are detected by fingerprint rather than by comparing vectors. Vectors are shuffled
in single precision if the cast is lossless for all of them; cosine similarity is always computed in
double precision.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarline.graph.components import find_component_roots
from tarline.llm.cells import fit_centroids, assign_cells
from tarline.llm.linking import with_component_id
from tarline.llm.vectors import as_matrix, is_finite, normalize_rows
from tarline.runtime import materialize

THRESHOLD = 0.95
PROBES = 4
BLOCK_ROWS = 1500
MAX_CELLS = 2**17
MAX_CENTROID_BYTES = 64 * 2**20


def _compare_tile(threshold: float, tile: pa.Table) -> pa.Table:
    """Find links between two blocks of a cell, counting each pair only in its first shared cell."""
    tile = tile.sort_by("id")
    cell, left_block, right_block = (
        tile[name][0].as_py() for name in ("cell", "first", "second")
    )
    ids, weights, blocks = (tile[name].to_numpy() for name in ("id", "weight", "block"))
    unit_vectors = normalize_rows(as_matrix(tile["vector"].combine_chunks()))
    cells = as_matrix(tile["cells"].combine_chunks())[:, :-1]
    left = np.flatnonzero(blocks == left_block)
    right = np.flatnonzero(blocks == right_block)

    adjacency = unit_vectors[left] @ unit_vectors[right].T >= threshold
    if left_block == right_block:
        adjacency = np.triu(adjacency, 1)
    rows = adjacency.any(axis=1)
    columns = adjacency.any(axis=0)
    left = left[rows]
    right = right[columns]
    adjacency = adjacency[np.ix_(rows, columns)]
    for earlier_cells in np.where(cells < cell, cells, -1)[left].T:
        for right_cells in cells[right].T:
            adjacency &= earlier_cells[:, None] != right_cells

    rows, columns = adjacency.nonzero()
    src = left[rows]
    dst = right[columns]
    link_counts = np.zeros(len(ids), np.int64)
    np.add.at(link_counts, src, weights[dst])
    np.add.at(link_counts, dst, weights[src])
    roots = ids[find_component_roots(len(ids), src, dst)]
    return pa.table({"id": ids, "other": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _compare_within_cells(
    assigned: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    members = assigned.withColumn("cell", F.explode("cells"))
    # Safe to broadcast: one row per cell, so at most MAX_CELLS rows.
    block_counts = members.groupBy("cell").agg(
        F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    replicated = members.join(F.broadcast(block_counts), "cell").select(
        *members.columns,
        F.pmod(F.xxhash64("id"), "blocks").alias("block"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("partner"),
    )
    block_pair = {
        "first": F.least("block", "partner"),
        "second": F.greatest("block", "partner"),
    }
    tiles = (
        replicated.withColumns(block_pair).drop("partner").groupBy("cell", *block_pair)
    )
    return tiles.applyInArrow(
        lambda tile: _compare_tile(threshold, tile), "id long, other long, links long"
    )


def _select_comparable_vectors(
    embeddings: DataFrame, key: str, vector: str
) -> DataFrame:
    """Select the ``id``, ``vector`` and ``content`` fingerprint of rows valid for comparison."""
    vectors = embeddings.select(
        F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")
    )
    is_valid = (
        F.isnotnull("id")
        & is_finite("vector")
        & F.exists("vector", lambda value: value != 0)
    )
    fingerprint = F.struct(F.xxhash64("vector"), F.xxhash64(F.reverse("vector")))
    return vectors.filter(is_valid).withColumn("content", fingerprint)


def _summarize_contents(vectors: DataFrame) -> DataFrame:
    """Return one ``content`` per ``id``, its ``width``, and whether a float32 cast is lossless."""
    fits_float32 = F.col("vector").cast("array<float>") == F.col("vector").cast(
        "array<double>"
    )
    metadata = F.struct(
        "content", F.size("vector").alias("width"), fits_float32.alias("is_single")
    )
    by_id = vectors.select("id", metadata.alias("facts")).groupBy("id")
    return by_id.agg(F.min("facts").alias("facts")).select("id", "facts.*")


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    threshold: float = THRESHOLD,
    probes: int = PROBES,
    max_cells: int = MAX_CELLS,
    block_rows: int = BLOCK_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Flag near-duplicates, returning ``key``, ``n_links``, ``component_id`` and ``kept`` per row.

    Two vectors are linked if they share a cell and their cosine similarity is at least
    ``threshold``; ``n_links`` counts a vector's links. The smallest ID in each connected component
    is its ``component_id`` and is the one kept. For n vectors, about sqrt(n) cells are used, capped
    by ``max_cells`` and ``MAX_CENTROID_BYTES``. Increasing ``probes`` improves recall, and
    ``max_cells=1`` gives an exhaustive search.

    Vectors that are null, empty or zero, or contain null or non-finite values, have no links.
    Shorter vectors are zero-padded. Rows with the same ID are deduplicated to the vector with the
    smallest hash, and all receive its result. Rows with a null ID have no links, get a null
    component and are kept. Other input columns are dropped.
    """
    valid_vectors = _select_comparable_vectors(embeddings, key, vector)
    fingerprints = materialize(_summarize_contents(valid_vectors))
    exact_groups = materialize(
        fingerprints.groupBy("content", "width", "is_single").agg(
            F.min("id").alias("id"), F.count("*").alias("weight")
        )
    )
    max_dim = F.nvl(F.max("width"), F.lit(1))
    num_rows, dim, fits_float32 = exact_groups.agg(
        F.count("*"), max_dim, F.bool_and("is_single")
    ).first()
    if fits_float32:
        valid_vectors = valid_vectors.withColumn(
            "vector", F.col("vector").cast("array<float>")
        )
    join_keys = ["id", "content"]
    unique_vectors = (
        valid_vectors.dropDuplicates(join_keys)
        .join(exact_groups, join_keys)
        .select("id", "weight", "vector")
    )

    num_cells = max(
        min(
            math.isqrt(num_rows), max_cells, MAX_CELLS, MAX_CENTROID_BYTES // (8 * dim)
        ),
        1,
    )
    centroids = fit_centroids(
        unique_vectors, num_rows, dim, num_cells, threshold**2, seed
    )
    assigned = materialize(assign_cells(unique_vectors, centroids, probes))
    matches = materialize(_compare_within_cells(assigned, threshold, block_rows))

    representatives = exact_groups.select(
        "content", F.col("id").alias("other"), "weight"
    )
    link_totals = matches.groupBy(F.col("id").alias("other")).agg(
        F.sum("links").alias("links")
    )
    n_links = (F.col("weight") - 1 + F.nvl("links", F.lit(0))).alias("n_links")
    group_links = representatives.join(link_totals, "other", "left").select(
        "content", "other", n_links
    )
    duplicates = materialize(
        fingerprints.select("id", "content")
        .join(group_links.filter("n_links > 0"), "content")
        .drop("content")
    )

    all_ids = embeddings.select(F.col(key).cast("long").alias("id"))
    link_counts = all_ids.join(duplicates.drop("other"), "id", "left")
    components = with_component_id(
        link_counts, matches.drop("links").unionByName(duplicates.drop("n_links"))
    )
    return components.select(
        F.col("id").alias(key),
        F.nvl("n_links", F.lit(0)).alias("n_links"),
        "component_id",
        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
    )
