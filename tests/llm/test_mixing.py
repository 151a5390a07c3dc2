"""Tests for source mixing: per-source targets, subset-sum budget fitting and seeded sampling."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tarline.llm.columns import word_count
from tarline.llm.knapsack import fit_budget
from tarline.llm.mixing import cyclic_weights, mix_sources, replicate_rows
from tarline.llm.queries import source_mix
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    generate_text,
    records,
    split_words,
)

SIZED = "doc_id long, source string, size long"
WEIGHTS = "source string, weight double"
HISTOGRAMS = st.dictionaries(
    st.integers(1, 3000), st.integers(1, 4), min_size=1, max_size=4
)


def count_sampled_by_source(rows: list[dict]) -> Counter:
    sampled_sizes = Counter()
    for row in rows:
        sampled_sizes[row["source"]] += (row["size"] or 0) * row["copies"]
    return sampled_sizes


@settings(max_examples=200, deadline=None)
@given(HISTOGRAMS, st.floats(0, 1))
def test_fit_budget_finds_optimal_subset(histogram, budget_fraction):
    sizes, counts = np.array(sorted(histogram.items(), reverse=True)).T
    budget = int(budget_fraction * (sizes @ counts))
    selected_counts = fit_budget(sizes, counts, budget)
    min_error = min(
        abs(sizes @ candidate - budget)
        for candidate in product(*(range(n + 1) for n in counts))
    )
    assert (
        abs(sizes @ selected_counts - budget) == min_error
        and ((0 <= selected_counts) & (selected_counts <= counts)).all()
    )


def test_large_source_meets_budget_exactly_and_preserves_length_distribution():
    sizes = np.arange(20_000, 10, -1)
    counts = 10**12 // sizes**2 + 1000
    budget = int(sizes @ counts) // 3
    selected_counts = fit_budget(sizes, counts, budget)
    assert sizes @ selected_counts == budget and np.allclose(
        selected_counts / counts, 1 / 3, atol=0.01
    )


def test_redistributes_excess_budget_from_capped_sources(spark):
    sizes = {"a": 2, "b": 20, "c": 278, None: 100}
    rows = [(n, source, 1) for source, size in sizes.items() for n in range(size)]
    documents_df = make_dataframe(spark, rows, SIZED)
    weights_df = make_dataframe(
        spark, [("a", 6.0), ("b", 1.0), ("c", 1.0), (None, 2.0)], WEIGHTS
    )
    mixed_rows = records(mix_sources(documents_df, weights_df))
    targets = {row["source"]: row["target"] for row in mixed_rows}
    assert targets == pytest.approx({"a": 6, "b": 60, "c": 334 / 3, None: 668 / 3})
    assert count_sampled_by_source(mixed_rows) == {"a": 6, "b": 60, "c": 111, None: 223}


def test_edge_cases(spark):
    rows = [(1, "a", 5)] * 6 + [(None, "a", 5)] * 2 + [(2, "a", None), (3, "a", -4)]
    rows += [(4, "unweighted", 15), (5, "wordless", 0)]
    weight_rows = [
        ("a", 1.0),
        ("a", 1.0),
        ("wordless", 9.0),
        ("absent", 1.0),
        ("unweighted", np.nan),
    ]
    mixed_df = mix_sources(
        make_dataframe(spark, rows, SIZED), make_dataframe(spark, weight_rows, WEIGHTS)
    )
    assert mixed_df.count() == len(rows)
    sampled_df = replicate_rows(mixed_df).select("source", "size", "cell", "copy")
    assert_rows_equal(sampled_df, [("a", 5, "extra", "extra")] * 11)


def test_sampling_cutoff_is_exact_with_many_duplicate_rows(spark):
    rows = [(7, None, 2)] * 3000 + [(n, None, 2) for n in range(10, 40)]
    rows += [(n, "b", 1) for n in range(100, 6160)]
    weights_df = make_dataframe(spark, [(None, 1.0), ("b", 3.0)], WEIGHTS)
    mixed_rows = records(
        mix_sources(make_dataframe(spark, rows, SIZED).repartition(5), weights_df)
    )
    assert len(mixed_rows) == len(rows)
    assert count_sampled_by_source(mixed_rows) == {None: 3030, "b": 9090}


def test_documents_are_not_shuffled(spark, capsys):
    documents_df = make_dataframe(
        spark, [(n, "ab"[n % 2], 1 + n % 7) for n in range(200)], SIZED
    )
    replicate_rows(
        mix_sources(documents_df, cyclic_weights(documents_df, (1, 2)))
    ).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_sampling_depends_on_seed_not_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (n, rng.choice(["b", "B", "é", None]), rng.randint(1, 9)) for n in range(600)
    ]
    documents_df = make_dataframe(spark, rows, SIZED)
    weights_df = cyclic_weights(documents_df, (1, 2, 3))
    assert_rows_equal(weights_df, [("B", 1.0), ("b", 2.0), ("é", 3.0), (None, 1.0)])

    def get_copy_counts(df, seed):
        mixed_rows = records(mix_sources(df, weights_df, seed=seed))
        return {row["doc_id"]: row["copies"] for row in mixed_rows}

    assert (
        get_copy_counts(documents_df, 1)
        != get_copy_counts(documents_df, 0)
        == get_copy_counts(documents_df.repartition(7), 0)
    )


def test_empty_table(spark):
    empty_df = make_dataframe(spark, [], SIZED)
    assert_rows_equal(mix_sources(empty_df, cyclic_weights(empty_df, (1, 2))), [])


def test_word_counts(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(50_000, 0)]
    counts_df = make_dataframe(
        spark, [(text,) for text in texts], "text string"
    ).select(word_count("text"))
    assert_rows_equal(counts_df, [(len(split_words(text)),) for text in texts])


def test_sample_sources_meet_word_count_targets_exactly(spark, sample_tables):
    mixed_rows = records(source_mix(spark, sample_tables))
    targets = {row["source"]: row["target"] for row in mixed_rows}
    assert sum(targets.values()) == pytest.approx(
        sum(row["size"] for row in mixed_rows)
    )
    assert count_sampled_by_source(mixed_rows) == {
        source: round(target) for source, target in targets.items()
    }
    assert all(row["taken"] <= 3 * row["size"] for row in mixed_rows)
