"""Tests for language identification on synthetic languages and held-out sample documents."""

from __future__ import annotations

from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from tarline.llm.language import (
    forward_backward,
    identify_languages,
    train_language_model,
)
from tarline.llm.queries import document_languages
from tests.llm.corpus import EDGE_CASE_TEXTS, make_dataframe, generate_text, records

SYLLABLES_BY_LANGUAGE = {
    "north": ["sk", "rå", "en", "fj", "ok", "la"],
    "south": ["ña", "lo", "ez", "qui", "la"],
    "east": ["жа", "ко", "ли", "ст"],
}
EXAMPLES_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(60, n, syllables), lang)
        for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
        for n in range(20)
    ]
    edge_cases = [(None, "north"), ("", "ghost"), ("unlabelled words", None), rows[0]]
    return train_language_model(
        make_dataframe(spark, rows + edge_cases, EXAMPLES_SCHEMA)
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 5, 1, 5, 2])
    potentials = rng.random((lengths.sum(), 3))
    transitions = rng.random((3, 3))
    marginals = np.zeros_like(potentials)
    transition_counts = np.zeros_like(transitions)
    for indices in np.split(np.arange(lengths.sum()), lengths.cumsum()):
        weights = {
            path: potentials[indices, list(path)].prod()
            * np.prod([transitions[pair] for pair in pairwise(path)])
            for path in product(range(3), repeat=len(indices))
        }
        for path, weight in weights.items():
            marginals[indices, list(path)] += weight / sum(weights.values())
            for transition in pairwise(path):
                transition_counts[transition] += weight / sum(weights.values())
    actual = forward_backward(potentials, lengths, transitions)
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_code_switched_text_is_labelled_per_word(model):
    segments = [("north", 30), ("east", 4), ("south", 16)]
    text = " ".join(
        generate_text(num_words, 99, SYLLABLES_BY_LANGUAGE[lang])
        for lang, num_words in segments
    )
    (actual,) = model.identify(pa.array([text])).to_pylist()
    assert [
        (segment["lang"], segment["words"]) for segment in actual["segments"]
    ] == segments
    assert (actual["lang_pred"], round(actual["score"], 1)) == ("north", 0.6)


def test_ambiguous_word_is_labelled_from_context(model):
    actual = model.identify(
        pa.array(["skrå fjok la enrå", "ñalo quiez la ezña"])
    ).to_pylist()
    assert [row["segments"] for row in actual] == [
        [{"lang": "north", "words": 4}],
        [{"lang": "south", "words": 4}],
    ]


def test_handles_edge_cases_and_does_not_truncate_long_text(spark, model):
    long_text = (
        generate_text(8000, 1, SYLLABLES_BY_LANGUAGE["north"])
        + " "
        + generate_text(20_000, 1, SYLLABLES_BY_LANGUAGE["south"])
    )
    rows = [(text, None) for text in [*EDGE_CASE_TEXTS, long_text, long_text]]
    actual = records(
        identify_languages(make_dataframe(spark, rows, EXAMPLES_SCHEMA), model)
    )
    assert [
        (row["lang_pred"], row["score"], row["segments"]) for row in actual[:4]
    ] == [("und", 0, [])] * 4
    assert all(
        row["lang_pred"] in SYLLABLES_BY_LANGUAGE and 0 < row["score"] <= 1
        for row in actual[4:]
    )
    assert actual[-1]["lang_pred"] == actual[-2]["lang_pred"] == "south"


def test_predicts_undetermined_without_training_data(spark):
    empty_df = make_dataframe(spark, [], EXAMPLES_SCHEMA)
    model = train_language_model(empty_df)
    assert model.identify(pa.array(["some words"])).field("lang_pred").to_pylist() == [
        "und"
    ]
    assert records(identify_languages(empty_df, model)) == []


def test_held_out_accuracy(spark, sample_tables):
    documents_df = spark.read.parquet(f"{sample_tables}/documents.parquet").select(
        "doc_id", "lang"
    )
    held_out_df = (
        document_languages(spark, sample_tables)
        .filter("held_out")
        .join(documents_df, "doc_id")
    )
    assert (
        np.mean([row["lang"] == row["lang_pred"] for row in records(held_out_df)])
        >= 0.95
    )
