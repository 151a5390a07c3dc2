"""Exact top-k inner-product search by no-random-access aggregation (Fagin, Lotem and Naor, 2001).

Candidates are hash-partitioned into shards and queries into blocks, and each (block, shard) tile is
searched independently. The shard is indexed as one list per dimension, sorted by descending
magnitude, and all lists are scanned in lockstep. No unread entry is larger in magnitude than the
last one read, which gives a lower and an upper bound on every score. A query stops early once no
candidate outside its top k has an upper bound reaching the k-th lower bound. Exact scores are then
computed for its top k, and the results from all shards are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarline.llm.vectors import as_matrix, is_finite, deduplicate_vectors_by_id
from tarline.operators.scale import top_per_group
from tarline.runtime import materialize, run_concurrently, ship_package

SHARD_ROWS = 8192
BLOCK_ROWS = 8192
QUERY_BATCH_SIZE = 64
# Scan depths, as fractions of the list length, at which the stopping condition is checked.
EARLY_STOP_FRACTIONS = (1 / 16, 1 / 2, 3 / 4, 7 / 8, 15 / 16, 31 / 32, 1)


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component x to floor(scale * x). Return null unless all are finite."""
    quantized = F.transform(vector, lambda value: F.floor(value.cast("double") * scale))
    return F.when(is_finite(vector), quantized)


class SortedLists:
    """Per-dimension lists of a shard's candidates, scanned in order of descending magnitude."""

    def __init__(self, candidates: np.ndarray) -> None:
        self._owners = np.argsort(-np.abs(candidates), axis=0)
        self._values = np.take_along_axis(candidates, self._owners, axis=0)
        self.depth = 0
        self.seen = np.zeros_like(candidates)
        self.unseen = np.ones_like(candidates)

    def read_to(self, depth: int) -> None:
        """Advance the scan of every list to ``depth``."""
        candidate_rows = self._owners[self.depth : depth]
        np.put_along_axis(
            self.seen, candidate_rows, self._values[self.depth : depth], axis=0
        )
        np.put_along_axis(self.unseen, candidate_rows, 0, axis=0)
        self.depth = depth

    def bounds(
        self, queries: np.ndarray, candidate_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the current lower and upper score bounds for the given candidates."""
        partial_scores = queries @ self.seen[candidate_rows].T
        slack = (
            np.abs(queries * self._values[self.depth - 1])
            @ self.unseen[candidate_rows].T
        )
        return partial_scores - slack, partial_scores + slack


def aggregate_top_k(
    lists: SortedLists, queries: np.ndarray, self_rows: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of queries and their top-k candidates as each query finishes.

    ``self_rows`` holds the candidate to exclude as each query's self-match, or -1. A tie for k-th
    place forces a full scan, after which the first k tied candidates are returned.
    """
    num_candidates = len(lists.seen)
    batch_starts = range(QUERY_BATCH_SIZE, len(queries), QUERY_BATCH_SIZE)
    pending = [
        (query_rows, np.arange(num_candidates))
        for query_rows in np.split(np.arange(len(queries)), batch_starts)
    ]
    for depth in sorted(
        {math.ceil(num_candidates * fraction) for fraction in EARLY_STOP_FRACTIONS}
    ):
        if not pending:
            return
        lists.read_to(depth)
        batches, pending = pending, []
        for query_rows, candidate_rows in batches:
            lower, upper = lists.bounds(queries[query_rows], candidate_rows)
            is_self = self_rows[query_rows, None] == candidate_rows
            lower[is_self] = -np.inf
            kth_index = max(len(candidate_rows) - k, 0)
            threshold = np.partition(lower, kth_index, axis=1)[:, kth_index, None]
            eligible = (upper >= threshold) & ~is_self
            if depth == num_candidates:
                eligible &= (lower > threshold) | (
                    np.cumsum(lower == threshold, axis=1) <= k
                )
            done = (eligible.sum(axis=1) <= k) | (depth == num_candidates)
            done_indices, top_indices = eligible[done].nonzero()
            yield query_rows[done][done_indices], candidate_rows[top_indices]
            if not done.all():
                pending.append(
                    (query_rows[~done], candidate_rows[eligible[~done].any(axis=0)])
                )


def _select_exact_dtype(matrix: np.ndarray) -> type:
    """Return the fastest dtype in which all inner products of these integer vectors are exact."""
    score_bound = (np.abs(matrix.astype(np.float64)).max(axis=0) ** 2).sum()
    return (
        np.float32
        if score_bound < 2**24
        else np.float64 if score_bound < 2**52 else object
    )


def _search_tile(k: int, tile: pa.Table) -> pa.Table:
    tile = tile.sort_by([("is_query", "ascending"), ("id", "ascending")])
    num_candidates = len(tile) - pc.sum(tile["is_query"]).as_py()
    ids = tile["id"].to_numpy()
    matrix = as_matrix(tile["vector"].combine_chunks())
    query_rows = top_rows = np.empty(0, np.int64)
    if 0 < num_candidates < len(tile):
        self_rows = (
            pc.index_in(ids[num_candidates:], pa.array(ids[:num_candidates]))
            .fill_null(-1)
            .to_numpy()
        )
        vectors = matrix.astype(_select_exact_dtype(matrix))
        matches = aggregate_top_k(
            SortedLists(vectors[:num_candidates]),
            vectors[num_candidates:],
            self_rows,
            k,
        )
        query_rows, top_rows = map(np.concatenate, zip(*matches))
    scores = np.einsum(
        "ij,ij->i", matrix[num_candidates + query_rows], matrix[top_rows]
    )
    return pa.table(
        {
            "query_id": ids[num_candidates + query_rows],
            "vec_id": ids[top_rows],
            "score": scores,
        }
    )


def _materialize_vectors(
    frame: DataFrame, key: str, vector: str, rows: int
) -> tuple[DataFrame, int]:
    """Materialize the valid, deduplicated vectors and count the partitions of size ``rows``."""
    squared_norm = F.aggregate(
        vector, F.lit(0.0), lambda acc, value: acc + F.pow(value, 2)
    )
    valid_vectors = deduplicate_vectors_by_id(
        frame, key, vector, squared_norm < 2.0**62
    )
    materialized = materialize(
        valid_vectors.withColumn("vector", F.col("vector").cast("array<long>"))
    )
    return materialized, max(math.ceil(materialized.count() / rows), 1)


def _partition_and_replicate(
    vectors: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    partitioned = vectors.withColumn(
        partition_col, F.pmod(F.hash("id"), F.lit(num_partitions))
    )
    return partitioned.withColumn(
        replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the ``k`` candidates with the highest inner product for each query.

    The result contains only ``query_id``, ``rank``, ``vec_id`` and ``score``. The candidate with
    the query's own id is excluded; if fewer than ``k`` remain, all are returned. Ties are broken by
    ascending id.

    Vectors must contain integers; see ``quantize``. Rows are dropped if their id, vector or any
    component is null, or if the vector's L2 norm is at least 2^31, where scores would overflow.
    Rows are deduplicated by id, keeping the minimum vector. Shorter vectors are zero-padded.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    spark = queries.sparkSession
    ship_package(spark)
    (query_df, num_blocks), (candidate_df, num_shards) = run_concurrently(
        spark,
        partial(_materialize_vectors, queries, key, vector, block_rows),
        partial(_materialize_vectors, candidates, key, vector, shard_rows),
    )
    query_df = _partition_and_replicate(
        query_df, "block", num_blocks, "shard", num_shards
    ).withColumn("is_query", F.lit(True))
    candidate_df = _partition_and_replicate(
        candidate_df, "shard", num_shards, "block", num_blocks
    ).withColumn("is_query", F.lit(False))

    # Tiles are compute-heavy for their size, so fix the partition count to prevent AQE coalescing.
    num_partitions = min(
        num_blocks * num_shards, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    tiles = query_df.unionByName(candidate_df).repartition(
        num_partitions, "block", "shard"
    )
    local_top_k = tiles.groupBy("block", "shard").applyInArrow(
        lambda tile: _search_tile(k, tile), "query_id long, vec_id long, score long"
    )
    global_top_k = top_per_group(
        local_top_k, ["query_id"], [F.desc("score"), "vec_id"], k
    )
    return global_top_k.select(
        "query_id", F.col("place").alias("rank"), "vec_id", "score"
    )
