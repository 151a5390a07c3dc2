"""Tests for toxicity scoring, using made-up insults and held-out labels from the sample tables."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tarline.llm.queries import toxicity_scores
from tarline.llm.toxicity import (
    HASH_BITS,
    NGRAM_ORDERS,
    PADDING,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tarline.llm.training import stratified_sample, text_sampling_keys
from tarline.llm.words import build_subword_bags
from tests.llm.corpus import EDGE_CASE_TEXTS, make_dataframe, generate_text, records

INSULTS = ["zorchwump", "fyxquibble", "jhazzwick"]
DOCUMENTS = "doc_id long, text string"
LABELS = "doc_id long, toxic int"


def generate_toxic_text(num_words: int, seed: int, insults: list[str] = INSULTS) -> str:
    return " ".join(
        [
            generate_text(num_words, seed),
            *random.Random(seed).choices(insults, k=1 + num_words // 20),
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (n, generate_text(40, n) if n % 4 else generate_toxic_text(40, n))
        for n in range(200)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(200)]
    edge_case_texts = [
        (None, "no id"),
        (300, None),
        (301, ""),
        texts[0],
        (302, "both labels"),
    ]
    edge_case_labels = [
        (None, 1),
        (300, 1),
        (301, 1),
        (1, None),
        (2, 7),
        (302, 0),
        (302, 1),
        labels[0],
    ]
    return train_toxicity(
        make_dataframe(spark, texts + edge_case_texts, DOCUMENTS),
        make_dataframe(spark, labels + edge_case_labels, LABELS),
    )


def test_detects_unseen_misspellings(model):
    misspelled_insults = ["Zorchwummp!", "fyxquibbel", "jhazzw1ck"]
    toxic_texts = [
        generate_toxic_text(30, seed, misspelled_insults) + " zorchwumpp"
        for seed in range(500, 520)
    ]
    assert model.scores(pa.array(toxic_texts)).min() > 0.5
    assert (
        model.scores(
            pa.array([generate_text(30, seed) for seed in range(500, 520)])
        ).max()
        < 0.5
    )


def test_score_is_the_softmax_of_the_averaged_embeddings(model):
    bags = build_subword_bags(
        pa.array(["ba", "zorchwick", "ba"]), NGRAM_ORDERS, HASH_BITS
    )
    embeddings = dict(zip(model.subwords, model.embeddings))
    mean_embedding = sum(embeddings.get(subword, 0) for subword in bags.items) / (
        len(bags.items) + PADDING
    )
    exp_logits = np.exp(mean_embedding @ model.output + model.bias)
    assert model.scores(pa.array(["Ba, zorchwick ba."]))[0] == pytest.approx(
        exp_logits[1] / exp_logits.sum()
    )


def test_handles_edge_case_rows_and_detects_toxic_suffix_in_long_text(spark, model):
    long_toxic_text = generate_text(60_000, 1) + " zorchwump fyxquibble" * 3000
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "ba ke"),
        (100, long_toxic_text),
        (100, long_toxic_text),
    ]
    documents_df = make_dataframe(spark, rows, DOCUMENTS)
    scored_rows = records(score_toxicity(documents_df, model))
    assert [row["predicted"] for row in scored_rows] == [0] * (len(rows) - 2) + [1, 1]
    assert all(
        0 <= row["score"] <= 1 and row["computed"] == "extra" for row in scored_rows
    )
    assert len({row["score"] for row in scored_rows[:4]}) == 1
    assert records(drop_toxic(documents_df, model)) == records(documents_df)[:-2]


def test_empty_training_set_predicts_non_toxic(spark):
    empty_df = make_dataframe(spark, [], DOCUMENTS)
    model = train_toxicity(empty_df, make_dataframe(spark, [], LABELS))
    assert model.scores(pa.array([generate_toxic_text(5, 0), None])).max() < 0.5
    assert records(score_toxicity(empty_df, model)) == []


def test_stratified_sample_is_bounded_balanced_and_deduplicated(spark):
    rows = [(generate_text(20, n), int(n % 10 == 0)) for n in range(600)] + [
        ("a copy", 0)
    ] * 300
    texts_df = make_dataframe(spark, rows, "text string, label int")
    keys_df = texts_df.select(*text_sampling_keys("text", 0), "label")
    sample = stratified_sample(
        texts_df.select("text"), keys_df, 80, 8000, 0
    ).to_pydict()
    assert 7700 < sum(map(len, sample["text"])) <= 8000
    assert len(set(sample["text"])) == len(sample["text"])
    assert 0.3 < np.mean(sample["label"]) < 0.7


def test_held_out_recall_and_precision(spark, large_tables):
    labels_df = spark.read.parquet(f"{large_tables}/labels.parquet")
    scores_df = toxicity_scores(spark, large_tables)
    held_out_rows = records(scores_df.filter("held_out").join(labels_df, "doc_id"))
    true_positives = sum(row["toxic"] and row["predicted"] for row in held_out_rows)
    assert true_positives / sum(row["toxic"] for row in held_out_rows) >= 0.9
    assert true_positives / sum(row["predicted"] for row in held_out_rows) >= 0.9
