"""Tests for subword sampling: distribution, seed determinism and round-trip decoding."""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tarline.llm.piece_lattice import DEFAULT_MODEL, load_vocabulary
from tarline.llm.pieces import (
    _sample_batch,
    _decode_batch,
    decode_pieces,
    sample_pieces,
)
from tarline.llm.queries import sampled_pieces
from tests.llm.corpus import EDGE_CASE_TEXTS, make_dataframe, generate_text, records

DOCUMENTS_SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def processor():
    path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    return sentencepiece.SentencePieceProcessor(model_file=path)


def test_edge_case_texts_round_trip_and_match_sentencepiece(
    spark, vocabulary, processor
):
    texts = [
        *EDGE_CASE_TEXTS,
        "▁",
        " ",
        "<s></s><unk><0x41>",
        " " * 40 + "𓀀�",
        generate_text(50_000, 0),
    ]
    encoded_df = sample_pieces(
        make_dataframe(spark, enumerate(texts), DOCUMENTS_SCHEMA), vocabulary
    )
    actual = records(decode_pieces(encoded_df, vocabulary))
    assert [row["decoded"] for row in actual] == texts
    assert [row["piece_ids"] for row in actual[:2]] == [None, []]
    assert [processor.decode(row["piece_ids"]) for row in actual[2:]] == texts[2:]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.none() | st.text() | st.text("aé漢 ▁\n"), max_size=4))
@example(["éléments"])
def test_arbitrary_batches_round_trip(vocabulary, texts):
    seeds = pa.array(range(len(texts)), pa.int64())
    pieces = _sample_batch(vocabulary, 0.1, pa.array(texts, pa.string()), seeds).field(
        0
    )
    assert (
        _decode_batch(vocabulary, pieces).field(0).cast(pa.string()).to_pylist()
        == texts
    )


def test_samples_follow_the_exact_distribution(spark, vocabulary, processor):
    def iter_segmentations(text: str) -> Iterator[tuple[int, ...]]:
        if not text:
            yield ()
        for end in range(1, len(text) + 1):
            if piece_id := processor.piece_to_id(text[:end]):
                yield from (
                    (piece_id, *suffix_ids)
                    for suffix_ids in iter_segmentations(text[end:])
                )

    weights = {
        pieces: math.exp(0.1 * vocabulary.log_probabilities[list(pieces)].sum())
        for pieces in iter_segmentations("▁the▁thé")
    }
    documents_df = make_dataframe(
        spark, [(n, "the thé") for n in range(40_000)], DOCUMENTS_SCHEMA
    )
    samples = records(
        sample_pieces(documents_df, vocabulary, smoothing=0.1).select("piece_ids")
    )
    counts = Counter(tuple(row["piece_ids"]) for row in samples)
    total_weight = sum(weights.values())
    assert set(counts) == set(weights)
    assert (
        sum(
            abs(counts[pieces] / len(samples) - weights[pieces] / total_weight)
            for pieces in weights
        )
        < 0.04
    )


def test_sampling_is_deterministic_per_key_and_seed(spark, vocabulary):
    text = generate_text(300, 0)
    rows = [(1, text), (2, text), (None, text), (None, text), (1, text)]

    def sample_piece_ids(input_rows: list[tuple], seed: int = 0) -> list[list[int]]:
        encoded_df = sample_pieces(
            make_dataframe(spark, input_rows, DOCUMENTS_SCHEMA).coalesce(1),
            vocabulary,
            seed=seed,
        )
        return [row["piece_ids"] for row in records(encoded_df)]

    first, other_key, null_key, repeated_null_key, repeated_key = sample_piece_ids(rows)
    assert first == repeated_key != other_key and null_key == repeated_null_key
    assert (
        sample_piece_ids([(9, generate_text(77, 5)), (1, text)])[1]
        == first
        != sample_piece_ids(rows[:1], seed=1)[0]
    )


def test_decoding_skips_control_ids_and_replaces_invalid_ids(spark, vocabulary):
    rows = [([1, 2],), ([0, None, -5, 10**6],), ([int(vocabulary.byte_ids[0xFF])],)]
    actual = records(
        decode_pieces(make_dataframe(spark, rows, "piece_ids array<int>"), vocabulary)
    )
    assert [row["decoded"] for row in actual] == ["", "�" * 4, "�"]


def test_empty_table(spark, vocabulary):
    encoded_df = sample_pieces(make_dataframe(spark, [], DOCUMENTS_SCHEMA), vocabulary)
    assert records(decode_pieces(encoded_df, vocabulary)) == []


def test_all_sample_documents_round_trip(spark, sample_tables):
    actual = records(sampled_pieces(spark, sample_tables).select("lossless"))
    assert actual and all(row["lossless"] for row in actual)
