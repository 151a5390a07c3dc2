"""Tests comparing exact top-k search with a brute-force reference."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tarline.llm.queries import NEAREST_VECTORS_SQL, nearest_vectors
from tarline.llm.top_k import SortedLists, aggregate_top_k, quantize, top_k
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import make_dataframe, records

VECTORS_SCHEMA = "vec_id long, embedding array<long>"


def brute_force_top_k(queries: dict, candidates: dict, k: int) -> list[tuple]:
    rows = []
    for query_id, query_vector in queries.items():
        scores = {
            candidate_id: sum(a * b for a, b in zip(query_vector, candidate_vector))
            for candidate_id, candidate_vector in candidates.items()
            if candidate_id != query_id
        }
        neighbors = sorted(scores.items(), key=lambda item: (-item[1], item[0]))[:k]
        rows += [(query_id, rank, *item) for rank, item in enumerate(neighbors, 1)]
    return rows


@settings(max_examples=150, deadline=None)
@given(st.integers(0, 10**6), st.integers(1, 90), st.integers(1, 7), st.integers(1, 40))
def test_aggregation_retains_all_top_k_neighbors(seed, num_vectors, k, max_abs_value):
    matrix = np.random.default_rng(seed).integers(
        -max_abs_value, max_abs_value + 1, (num_vectors, 5)
    )
    float_matrix = matrix.astype(np.float32)
    vectors = dict(enumerate(matrix.tolist()))
    batches = aggregate_top_k(
        SortedLists(float_matrix), float_matrix, np.arange(num_vectors), k
    )
    pairs = [
        pair
        for query_indices, candidate_indices in batches
        for pair in zip(query_indices, candidate_indices)
    ]
    assert {
        (query_id, candidate_id)
        for query_id, _, candidate_id, _ in brute_force_top_k(vectors, vectors, k)
    } <= set(pairs)
    assert len(set(pairs)) == len(pairs) <= 2 * k * num_vectors


def test_scan_stops_early_when_unseen_candidates_cannot_reach_top_k():
    matrix = np.random.default_rng(0).integers(-3, 4, (1600, 8)).astype(np.float32)
    matrix[[5, 700]] = 100
    sorted_lists = SortedLists(matrix)
    ((_, candidate_indices),) = aggregate_top_k(
        sorted_lists, np.ones((1, 8), np.float32), np.array([-1]), 2
    )
    assert candidate_indices.tolist() == [5, 700] and sorted_lists.depth == 100


def test_multiple_tiles_with_ties_and_edge_case_rows(spark):
    vectors = dict(
        enumerate(np.random.default_rng(1).integers(-2, 3, (200, 4)).tolist())
    )
    vectors |= dict.fromkeys(range(200, 300), [2, 2, 2, 2])
    vectors |= {
        -1: [],
        300: [1],
        301: [1, 0, 0, 0, 9],
        302: [2**30 + 1, -(2**30), 1, 0],
    }
    vectors |= {303: [2**30, -(2**30) + 1, 0, 1], 304: [50_001, 0, 3, 0]}
    invalid_rows = [
        (None, [9] * 4),
        (400, None),
        (401, [9, None]),
        (402, [2**40]),
        (0, [9] * 4),
    ]
    vectors_df = make_dataframe(
        spark, [*vectors.items(), (7, vectors[7]), *invalid_rows], VECTORS_SCHEMA
    )
    result_df = top_k(vectors_df, vectors_df, 3, shard_rows=70, block_rows=150)
    assert_rows_equal(result_df, brute_force_top_k(vectors, vectors, 3))


def test_fewer_than_k_candidates_and_empty_inputs(spark):
    vectors_df = make_dataframe(spark, [(1, [1, 2]), (2, [-3, 1])], VECTORS_SCHEMA)
    empty_df = make_dataframe(spark, [], VECTORS_SCHEMA)
    assert_rows_equal(top_k(vectors_df, vectors_df, 5), [(1, 1, 2, -1), (2, 1, 1, -1)])
    assert_rows_equal(top_k(vectors_df, empty_df, 5), [])
    assert_rows_equal(top_k(empty_df, vectors_df, 5), [])


def test_quantize_floors_scaled_values_and_returns_null_for_invalid_vectors(spark):
    embeddings = [
        [0.5, -0.001, 0.999],
        [float("nan")],
        [float("-inf"), 1.0],
        [None],
        None,
    ]
    embeddings_df = make_dataframe(
        spark, [(embedding,) for embedding in embeddings], "embedding array<float>"
    )
    actual = records(embeddings_df.select(quantize("embedding", 256).alias("steps")))
    assert [row["steps"] for row in actual] == [[128, -1, 255], None, None, None, None]


def test_sample_tables_match_reference_sql(spark, sample_tables):
    result_df = nearest_vectors(spark, sample_tables)
    assert_matches_sql(result_df, NEAREST_VECTORS_SQL, sample_tables)


def test_k_must_be_positive(spark):
    with pytest.raises(ValueError):
        top_k(
            make_dataframe(spark, [], VECTORS_SCHEMA),
            make_dataframe(spark, [], VECTORS_SCHEMA),
            0,
        )
