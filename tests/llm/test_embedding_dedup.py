"""Tests for near-duplicate embedding detection against a brute-force reference."""

from __future__ import annotations

import numpy as np

from tarline.llm.embedding_dedup import find_near_duplicate_vectors
from tarline.llm.linking import with_component_id
from tarline.llm.vectors import normalize_rows
from tests.comparing import assert_rows_equal
from tests.llm.corpus import make_dataframe, min_id_by_component, records

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def rotate_vectors(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(matrix: np.ndarray) -> tuple[np.ndarray, dict[int, int]]:
    adjacency = normalize_rows(matrix) @ normalize_rows(matrix).T >= 0.95
    return adjacency.sum(axis=1) - 1, min_id_by_component(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )


def test_recall_of_pairs_near_threshold(spark):
    rng = np.random.default_rng(0)
    originals = normalize_rows(rng.normal(size=(2500, 64)))
    above = rotate_vectors(originals[:1000], 0.951, rng)
    below = rotate_vectors(originals[-500:], 0.949, rng)
    matrix = np.concatenate([originals, above, below])
    degrees, components = brute_force_dedup(matrix)
    actual = records(
        find_near_duplicate_vectors(
            make_dataframe(spark, enumerate(matrix.tolist()), VECTORS_SCHEMA)
        )
    )
    assert all(row["n_links"] <= degrees[row["vec_id"]] for row in actual)
    assert sum(row["n_links"] for row in actual) >= 0.97 * degrees.sum()
    assert all(
        row["component_id"] == components[row["vec_id"]]
        for row in actual
        if row["n_links"]
    )


def test_dense_cluster_split_into_blocks_counts_each_edge_once(spark):
    rng = np.random.default_rng(1)
    base_vectors = normalize_rows(rng.normal(size=(300, 16)))
    cluster = rotate_vectors(np.tile(base_vectors[0], (200, 1)), 0.995, rng)
    chain = [base_vectors[1:2]]
    for _ in range(6):
        chain.append(rotate_vectors(chain[-1], 0.97, rng))
    duplicates = [*[cluster[:2]] * 40, 3 * cluster[:3]]
    matrix = rng.permutation(
        np.concatenate([base_vectors, cluster, *chain, *duplicates])
    )
    degrees, components = brute_force_dedup(matrix)
    vectors_df = make_dataframe(spark, enumerate(matrix.tolist()), VECTORS_SCHEMA)
    expected = [
        (n, int(degrees[n]), min_id, n == min_id) for n, min_id in components.items()
    ]
    assert_rows_equal(find_near_duplicate_vectors(vectors_df, block_rows=64), expected)


def test_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [-0.0, 0.0],
        [1.0, None],
        [np.nan, 1.0],
        [np.inf, 1.0],
    ]
    valid_rows = [
        (20, [1.0]),
        (20, [1.0]),
        (21, [1e300, 0.0]),
        (22, [1e-300, 0.0, 1e-302]),
    ]
    vectors_df = make_dataframe(
        spark,
        [*enumerate(invalid_vectors * 2), *valid_rows, (23, [-1.0]), (None, [1.0])],
        VECTORS_SCHEMA,
    )
    singletons = [(n, 0, n, True) for n in [*range(14), 23, None]]
    duplicates = [
        (20, 2, 20, True),
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 2, 20, False),
    ]
    assert_rows_equal(find_near_duplicate_vectors(vectors_df), singletons + duplicates)


def test_threshold_comparison_uses_double_precision(spark):
    above, below = 0.95 + 1e-12, 0.95 - 1e-12
    vectors = [
        [1.0, 0.0],
        [above, (1 - above**2) ** 0.5],
        [below, -((1 - below**2) ** 0.5)],
    ]
    result_df = find_near_duplicate_vectors(
        make_dataframe(spark, enumerate(vectors), VECTORS_SCHEMA)
    )
    assert_rows_equal(result_df, [(0, 1, 0, True), (1, 1, 0, False), (2, 0, 2, True)])


def test_duplicate_id_matches_on_only_one_vector(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [2.0, 0.0]), (3, [0.0, 2.0])]
    actual = records(
        find_near_duplicate_vectors(make_dataframe(spark, rows, VECTORS_SCHEMA))
    )
    first, second = (row for row in actual if row["vec_id"] == 3)
    assert first == second and first["n_links"] == 1
    assert {row["vec_id"] for row in actual if row["n_links"]} == {
        3,
        first["component_id"],
    }


def test_empty_table(spark):
    assert_rows_equal(
        find_near_duplicate_vectors(make_dataframe(spark, [], VECTORS_SCHEMA)), []
    )


def test_connected_components_span_multiple_edge_blocks(spark):
    ids = np.random.default_rng(2).permutation(300).tolist()
    edges = list(zip(ids[:99], ids[1:100])) + [
        (node, ids[100]) for node in ids[100:250]
    ]
    nodes_df = make_dataframe(spark, [(n,) for n in ids], "id long")
    result_df = with_component_id(
        nodes_df.select("id"), make_dataframe(spark, edges, "id long, other long"), 60
    )
    assert_rows_equal(result_df, min_id_by_component(ids, edges).items())
