"""Word- and document-level language identification with a linear-chain conditional random field.

A word's emission score sums the weights of its character n-gram, affix and lexicon features.
Learned transition weights model adjacent labels, and the forward-backward algorithm computes each
word's marginal probabilities given the whole text (Lafferty et al., 2001; King and Abney, 2013).
Only document-level labels are needed: training splices texts into code-switched sequences.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarline.llm.arrays import (
    SLICE_ITEMS,
    as_lists,
    lengths_to_offsets,
    positions_in_runs,
    sum_runs,
)
from tarline.llm.columns import with_arrow_columns
from tarline.llm.training import Adam, stratified_sample, text_sampling_keys
from tarline.llm.words import (
    Bags,
    TokenizedTexts,
    hash_words,
    tokenize_alphabetic,
    build_subword_bags,
)

UNDETERMINED = "und"
NGRAM_ORDERS = (1, 2, 3)
AFFIXES = ((0, 3), (0, 4), (-3, None), (-4, None))
HASH_BITS = 16
LEXICON_WORDS = 200
MAX_LANGUAGES = 256
RUNS_PER_SEQUENCE = 3
LONGEST_RUN = 24

PREDICTION_SCHEMA = (
    "lang_pred string, score double, segments array<struct<lang: string, words: long>>"
)


def forward_backward(
    potentials: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's label marginals and the expected transition counts between labels.

    ``potentials`` has one row per word of sequences with the given ``lengths``. Sequences are
    batched by time step, longest first, so the active ones are always the first rows of a step.
    """
    rank = np.argsort(np.argsort(-lengths, kind="stable"))
    positions = positions_in_runs(lengths)
    step_offsets = lengths_to_offsets(np.bincount(positions))
    packed_indices = step_offsets[positions] + np.repeat(rank, lengths)
    marginals = np.empty_like(potentials)
    marginals[packed_indices] = potentials
    steps = [marginals[start:stop] for start, stop in pairwise(step_offsets.tolist())]

    ones = np.ones((len(transitions), 1))
    prev_step = None
    for step in steps:
        if prev_step is not None:
            step *= prev_step[: len(step)].dot(transitions)
        step /= step.dot(ones)
        prev_step = step

    pairwise_sums = np.zeros_like(transitions)
    for next_step, step in pairwise(reversed(steps)):
        active = step[: len(next_step)]
        posterior_ratio = next_step / active.dot(transitions)
        pairwise_sums += active.T.dot(posterior_ratio)
        active *= posterior_ratio.dot(transitions.T)
    return marginals.take(packed_indices, axis=0), pairwise_sums * transitions


def _extract_features(vocabulary: pa.Array, lexicons: list[pa.Array]) -> list[Bags]:
    """Return the n-gram, affix and lexicon features of each word."""
    affix_hashes = [
        hash_words(pc.utf8_slice_codeunits(vocabulary, start, stop))
        >> np.uint64(8 * affix_index)
        for affix_index, (start, stop) in enumerate(AFFIXES)
    ]
    buckets = (np.stack(affix_hashes, axis=1) % 2**HASH_BITS).astype(np.int32)
    in_lexicon = np.stack(
        [np.asarray(pc.is_in(vocabulary, lexicon)) for lexicon in lexicons], axis=1
    )
    return [
        build_subword_bags(vocabulary, NGRAM_ORDERS, HASH_BITS),
        Bags(buckets.ravel(), np.full(len(vocabulary), len(AFFIXES))),
        Bags(in_lexicon.nonzero()[1], in_lexicon.sum(axis=1)),
    ]


@dataclass(frozen=True)
class LanguageModel:
    """A CRF with a lexicon per language, a weight table per feature type, and transition weights."""

    languages: list[str]
    lexicons: list[pa.Array]
    weights: list[np.ndarray]
    transitions: np.ndarray

    def marginals(
        self, words: TokenizedTexts, features: list[Bags]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run ``forward_backward`` on tokenized texts, given the features of their vocabulary."""
        scores = sum(bags.sums(table) for bags, table in zip(features, self.weights))
        potentials = np.exp(
            scores - scores.max(axis=1, keepdims=True), dtype=np.float64
        )
        transitions = np.exp(self.transitions)
        return forward_backward(
            potentials.take(words.ids, axis=0), words.lengths, transitions
        )

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Predict the language of each text, returning structs that match ``PREDICTION_SCHEMA``."""
        words = tokenize_alphabetic(texts)
        languages = pa.array(self.languages)
        marginals, _ = self.marginals(
            words, _extract_features(words.vocabulary, self.lexicons)
        )
        shares = (
            sum_runs(marginals, words.lengths) / np.maximum(words.lengths, 1)[:, None]
        )
        predictions = pc.if_else(
            words.lengths > 0, languages.take(shares.argmax(axis=1)), UNDETERMINED
        )

        labels = marginals.argmax(axis=1)
        is_run_start = (np.diff(labels, prepend=-1) != 0) | (
            positions_in_runs(words.lengths) == 0
        )
        run_lengths = np.diff(np.flatnonzero(is_run_start), append=len(labels))
        runs = pa.StructArray.from_arrays(
            [languages.take(labels[is_run_start]), run_lengths], ["lang", "words"]
        )
        segments = as_lists(
            runs, sum_runs(is_run_start.astype(np.int64), words.lengths)
        )
        fields = [predictions, np.minimum(shares.max(axis=1), 1.0), segments]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "segments"])


def _build_lexicon(words: TokenizedTexts, in_language: np.ndarray) -> pa.Array:
    counts = np.bincount(words.ids[np.repeat(in_language, words.lengths)])
    top_ids = np.argsort(-counts, kind="stable")[:LEXICON_WORDS]
    return words.vocabulary.take(top_ids[counts[top_ids] > 1])


def _generate_code_switched(
    words: TokenizedTexts, labels: np.ndarray, num_sequences: int, seed: int
) -> tuple[TokenizedTexts, np.ndarray]:
    """Splice runs of words from random texts into sequences and return them with word labels."""
    rng = np.random.default_rng(seed)
    non_empty = np.flatnonzero(words.lengths)
    sample_weights = 1 / np.bincount(labels[non_empty])[labels[non_empty]]
    texts = rng.choice(
        non_empty,
        num_sequences * RUNS_PER_SEQUENCE,
        p=sample_weights / sample_weights.sum(),
    )
    run_lengths = np.minimum(
        rng.integers(1, LONGEST_RUN + 1, len(texts)), words.lengths[texts]
    )
    starts = lengths_to_offsets(words.lengths)[texts] + rng.integers(
        words.lengths[texts] - run_lengths + 1
    )
    sampled_ids = words.ids[
        np.repeat(starts, run_lengths) + positions_in_runs(run_lengths)
    ]
    unique_ids, remapped_ids = np.unique(sampled_ids, return_inverse=True)
    lengths = run_lengths.reshape(num_sequences, -1).sum(axis=1)
    return TokenizedTexts(
        words.vocabulary.take(unique_ids), remapped_ids, lengths
    ), np.repeat(labels[texts], run_lengths)


def fit(
    texts: pa.Array,
    text_languages: list[str],
    *,
    sequences: int = 2500,
    steps: int = 30,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on texts and their language labels by gradient ascent on the log-likelihood."""
    languages = sorted(set(text_languages)) or [UNDETERMINED]
    num_languages = len(languages)
    if num_languages > MAX_LANGUAGES:
        raise ValueError(
            f"The labels name {num_languages} languages; a model holds {MAX_LANGUAGES}."
        )
    words = tokenize_alphabetic(texts)
    labels = np.array([languages.index(lang) for lang in text_languages], np.int64)
    model = LanguageModel(
        languages,
        [_build_lexicon(words, labels == label) for label in range(num_languages)],
        [
            np.zeros((num_features, num_languages), np.float32)
            for num_features in (2**HASH_BITS, 2**HASH_BITS, num_languages)
        ],
        np.zeros((num_languages, num_languages)),
    )
    if not len(words.ids):
        return model

    spliced, word_labels = _generate_code_switched(words, labels, sequences, seed)
    features = _extract_features(spliced.vocabulary, model.lexicons)
    occurrences = Bags(spliced.ids, np.ones(len(word_labels), np.int64))
    non_initial = np.flatnonzero(positions_in_runs(spliced.lengths))
    observed_transitions = np.zeros((num_languages, num_languages))
    np.add.at(
        observed_transitions,
        (word_labels[non_initial - 1], word_labels[non_initial]),
        1,
    )

    optimizer = Adam([*model.weights, model.transitions], [0.02, 0.02, 0.05, 0.1])
    for _ in range(steps):
        errors, expected_transitions = model.marginals(spliced, features)
        errors[np.arange(len(word_labels)), word_labels] -= 1
        word_gradients = occurrences.credit(errors, len(spliced.vocabulary))
        # Adding the weights applies L2 regularization (a standard normal prior).
        gradients = [
            bags.credit(word_gradients, len(table)) + table
            for bags, table in zip(features, model.weights)
        ]
        optimizer.step([*gradients, expected_transitions - observed_transitions])
    return model


def train_language_model(
    examples: DataFrame,
    *,
    max_texts: int = 4000,
    max_bytes: int = 8 * 2**20,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns of ``examples``.

    Uses a seeded sample of at most ``max_texts`` whole texts and ``max_bytes`` bytes, stratified
    equally by language. Rows with a null language or a null or empty text are excluded, and
    duplicates count once. With no examples, the model predicts only ``und``.
    """
    keys = examples.select(
        *text_sampling_keys("text", seed), F.col("lang").alias("label")
    )
    sample = stratified_sample(
        examples.select("text"), keys, max_texts, max_bytes, seed
    )
    return fit(sample["text"].combine_chunks(), sample["label"].to_pylist(), seed=seed)


def identify_languages(
    documents: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add language prediction columns by labelling every word of each text, without truncation.

    ``segments`` lists the runs of same-language words, in order. ``lang_pred`` is the language
    with the largest expected share of the words, with ties broken by name, and ``score`` is that
    share. A text that is null or has no letters gets ``und``, 0 and no segments. Rows are labelled
    independently and without a shuffle, so duplicate rows get the same result.
    """
    slice_items = 4 * SLICE_ITEMS // max(len(model.languages), 4)
    return with_arrow_columns(
        documents,
        model.identify,
        PREDICTION_SCHEMA,
        F.make_valid_utf8(text),
        items=slice_items,
    )
