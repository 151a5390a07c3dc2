"""Tests for the grouped prefix-filter Jaccard join against a brute-force reference."""

from __future__ import annotations

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tarline.llm.jaccard_join import cluster_near_duplicates
from tarline.llm.prefix_filter import PrefixFilter, grouped_join
from tarline.llm.queries import SHINGLE_GROUPS_SQL, shingle_groups
from tarline.llm.words import Bags
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    edited,
    make_dataframe,
    min_id_by_component,
    generate_text,
    split_words,
)

DOCUMENTS_SCHEMA = "doc_id long, text string"


def shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def is_similar(left: set, right: set, threshold: Fraction) -> bool:
    overlap = len(left & right)
    return bool(overlap) and overlap >= threshold * (len(left) + len(right) - overlap)


def brute_force_jaccard_join(
    rows: list[tuple], width: int, threshold: Fraction
) -> list[tuple]:
    docs = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    docs_with_id = [doc for doc in docs if doc[0] is not None]
    pairs = combinations(docs_with_id, 2)
    edges = [
        (a, b) for (a, left), (b, right) in pairs if is_similar(left, right, threshold)
    ]
    components = min_id_by_component((doc_id for doc_id, _ in docs_with_id), edges)

    def count_neighbours(doc_id: int | None, shingle_set: set) -> int:
        num_matches = sum(
            is_similar(shingle_set, other, threshold) for _, other in docs_with_id
        )
        return num_matches - 1 if shingle_set and doc_id is not None else 0

    return [
        (
            doc_id,
            len(shingle_set),
            components.get(doc_id),
            count_neighbours(doc_id, shingle_set),
        )
        for doc_id, shingle_set in docs
    ]


@settings(max_examples=150, deadline=None)
@given(st.integers(0, 10**6), st.integers(1, 80), st.integers(1, 10))
def test_filters_have_no_false_negatives(seed, size, threshold_tenths):
    rng = random.Random(seed)
    threshold = Fraction(threshold_tenths, 10)
    prefix_filter = PrefixFilter(threshold)
    base_tokens = rng.sample(range(200), size)
    sample_rates = [rng.uniform(threshold * 0.9, 1) for _ in range(12)]
    token_sets = [
        {n for n in base_tokens if rng.random() < rate} | {rng.randrange(200)}
        for rate in sample_rates
    ]
    tokens = np.array(
        [token for token_set in token_sets for token in sorted(token_set)], np.uint64
    )
    bags = Bags(tokens, np.array([len(token_set) for token_set in token_sets]))
    pairs = combinations(range(12), 2)
    expected = [
        (a, b) for a, b in pairs if is_similar(token_sets[a], token_sets[b], threshold)
    ]
    assert sorted(zip(*grouped_join(bags, prefix_filter))) == expected

    prefixes = prefix_filter.prefixes(bags)
    prefix_sets = [
        set(prefix) for prefix in np.split(prefixes.items, prefixes.lengths.cumsum())
    ]
    min_overlap = prefix_filter.least_shared(bags.lengths)
    assert all(
        len(prefix_sets[a] & prefix_sets[b]) >= max(min_overlap[a], min_overlap[b])
        for a, b in expected
    )


@pytest.mark.parametrize(
    ("width", "threshold", "count_links"),
    [(3, "0.9", False), (5, "0.8", False), (2, "0.9", True)],
)
def test_clusters_chains_and_edge_cases_with_small_blocks(
    spark, width, threshold, count_links
):
    rng = random.Random(width)
    long_text = generate_text(20_000, 1)
    texts = [
        edited(generate_text(150, 0), rng.randint(0, 5), seed) for seed in range(90)
    ]
    texts += [
        edited(generate_text(150, 2), rng.randint(1, 3), seed) for seed in range(40)
    ]
    texts += [
        f"{generate_text(60, 3)} {generate_text(rng.randint(1, 30), seed)}"
        for seed in range(10, 40)
    ]
    texts += [
        generate_text(size, 4) for size in (9, 10, 11, 12, 13, 14, 20, 22, 24, 29)
    ]
    texts += [*EDGE_CASE_TEXTS * 2, "TWO words", "É", "é", "la " * 50, "la " * 9]
    texts += [
        long_text,
        edited(long_text, 50, 0),
        generate_text(15_000, 1) + " " + generate_text(5000, 5),
        generate_text(100, 6),
    ]
    for seed in range(25):
        texts.append(edited(texts[-1], 1, seed))
    rng.shuffle(texts)
    rows = [
        *enumerate(texts, -5),
        (0, texts[5]),
        (1, generate_text(100, 6)),
        (None, generate_text(150, 0)),
    ]
    options = {
        "width": width,
        "threshold": float(threshold),
        "count_links": count_links,
    }
    result_df = cluster_near_duplicates(
        make_dataframe(spark, rows, DOCUMENTS_SCHEMA), block_rows=8, **options
    )
    expected = brute_force_jaccard_join(rows, width, Fraction(threshold))
    assert_rows_equal(
        result_df, expected if count_links else [row[:3] for row in expected]
    )


def test_empty_table(spark):
    assert_rows_equal(
        cluster_near_duplicates(make_dataframe(spark, [], DOCUMENTS_SCHEMA)), []
    )


def test_sample_tables_match_reference_sql(spark, sample_tables):
    assert_matches_sql(
        shingle_groups(spark, sample_tables), SHINGLE_GROUPS_SQL, sample_tables
    )
