"""Toxicity scoring with a bag of subword embeddings and a linear softmax classifier.

A text is represented by the mean embedding of its words and their character n-grams (Joulin et al.,
2016, "Bag of Tricks for Efficient Text Classification"), so a misspelling unseen in training still
shares most features with the original word. The output layer is linear, so it is applied to each
embedding before averaging, which gives the same result at a fraction of the cost.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarline.llm.arrays import lengths_to_offsets, positions_in_runs
from tarline.llm.columns import with_arrow_columns
from tarline.llm.training import Adam, stratified_sample, text_sampling_keys
from tarline.llm.words import Bags, tokenize_alphabetic, build_subword_bags

NGRAM_ORDERS = (3, 4, 5, 6)
HASH_BITS = 22
THRESHOLD = 0.5
# Number of zero vectors added to each average, so one spurious n-gram cannot dominate a short text.
PADDING = 64
# A subword gets full weight in a text once its occurrences per word slightly exceed this rate.
MARKING_RATE = 0.01


@dataclass(frozen=True)
class _TextFeatures:
    """Bag-of-words features for each text, with a bag of subwords for each word."""

    words: Bags
    subwords: Bags
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _TextFeatures:
        tokens = tokenize_alphabetic(texts)
        words = Bags(tokens.ids, tokens.lengths)
        subwords = build_subword_bags(tokens.vocabulary, NGRAM_ORDERS, HASH_BITS)
        return cls(words, subwords, words.sums(subwords.lengths)[:, None] + PADDING)

    def averages(self, vectors: np.ndarray) -> np.ndarray:
        return self.words.sums(self.subwords.sums(vectors)) / self.sizes

    def credit(self, gradients: np.ndarray, num_subwords: int) -> np.ndarray:
        word_grads = self.words.credit(
            gradients / self.sizes, len(self.subwords.lengths)
        )
        return self.subwords.credit(word_grads, num_subwords)

    def text_counts(self, labels: np.ndarray) -> np.ndarray:
        """Return the weighted document frequency of each subword for each label.

        A subword that is rare in a text barely affects its average, so that text is down-weighted.
        """
        counts = np.zeros((2, 2**HASH_BITS), np.float32)
        starts = lengths_to_offsets(self.subwords.lengths)
        for label, word_ids in zip(
            labels, np.split(self.words.items, self.words.lengths.cumsum())
        ):
            lengths = self.subwords.lengths[word_ids]
            positions = np.repeat(starts[word_ids], lengths) + positions_in_runs(
                lengths
            )
            subword_ids, term_freqs = np.unique(
                self.subwords.items[positions], return_counts=True
            )
            counts[label, subword_ids] += np.minimum(
                term_freqs / (1.5 + MARKING_RATE * len(word_ids)), 1
            )
        return counts


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


def _index_subwords(subwords: np.ndarray) -> np.ndarray:
    index_by_hash = np.full(2**HASH_BITS, -1, np.min_scalar_type(-len(subwords) - 1))
    index_by_hash[subwords] = np.arange(len(subwords))
    return index_by_hash


@dataclass(frozen=True)
class ToxicityModel:
    """A softmax layer and ``embeddings`` for the hashed ``subwords``; all others embed to zero."""

    subwords: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @cached_property
    def _numbers(self) -> np.ndarray:
        return _index_subwords(self.subwords)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        features = _TextFeatures.of(texts)
        indexed_features = replace(
            features, subwords=features.subwords.renumbered(self._numbers)
        )
        return _softmax(
            indexed_features.averages(self.embeddings @ self.output) + self.bias
        )[:, 1]


def _compute_g_statistic(doc_freqs: np.ndarray, class_counts: np.ndarray) -> np.ndarray:
    """Compute each subword's G statistic against the label from per-class document frequencies.

    Subwords associated with non-toxic texts are down-weighted, because benign content does not
    offset toxic content.
    """
    marginal_rate = doc_freqs.sum(axis=0) / class_counts.sum()
    observed = np.concatenate([doc_freqs, class_counts[:, None] - doc_freqs])
    expected = np.concatenate(
        [
            np.outer(class_counts, marginal_rate),
            np.outer(class_counts, 1 - marginal_rate),
        ]
    )
    ratios = np.divide(
        observed, expected, out=np.ones(observed.shape), where=observed > 0
    )
    statistic = np.maximum(2 * (observed * np.log(ratios)).sum(axis=0), 0)
    return np.where(observed[1] > expected[1], statistic, statistic / 5)


def fit(
    texts: pa.Array,
    labels: np.ndarray,
    *,
    max_subwords: int = 8000,
    dimensions: int = 8,
    steps: int = 60,
    seed: int = 0,
) -> ToxicityModel:
    """Jointly train the embeddings and the softmax layer by gradient descent on cross-entropy.

    Toxic texts consist mostly of benign words, which an unconstrained model would overfit. Only the
    ``max_subwords`` subwords most associated with the label therefore get an embedding, and a
    stronger association gives a higher learning rate. If either class is missing, the model gives
    every text the same score.
    """
    class_counts = np.bincount(labels, minlength=2)
    output = np.random.default_rng(seed).normal(size=(dimensions, 2))
    if not class_counts.all():
        empty_subwords = np.empty(0, np.int64)
        return ToxicityModel(
            empty_subwords,
            np.empty((0, dimensions)),
            output,
            np.log(class_counts + [1, 0.5]),
        )

    features = _TextFeatures.of(texts)
    doc_freqs = features.text_counts(labels)
    subword_ids = np.flatnonzero(doc_freqs.any(axis=0))
    chunks = (
        doc_freqs[:, chunk_ids].astype(np.float64)
        for chunk_ids in np.array_split(subword_ids, 32)
    )
    g_scores = np.concatenate(
        [_compute_g_statistic(chunk, class_counts) for chunk in chunks]
    )
    selected = np.argsort(-g_scores, kind="stable")[:max_subwords]
    lr_scale = (g_scores[selected, None] / g_scores.max(initial=1e-9)) ** 1.5
    features = replace(
        features,
        subwords=features.subwords.renumbered(_index_subwords(subword_ids[selected])),
    )

    embeddings = np.zeros((len(selected), dimensions))
    bias = np.zeros(2)
    optimizer = Adam([embeddings, output, bias], [40 * lr_scale, 0.05, 0.1])
    targets = np.eye(2)[labels]
    sample_weights = class_counts[labels, None] ** -0.5
    for _ in range(steps):
        errors = (
            _softmax(features.averages(embeddings @ output) + bias) - targets
        ) * sample_weights
        subword_grads = features.credit(errors, len(selected))
        optimizer.step(
            [subword_grads @ output.T, embeddings.T @ subword_grads, errors.sum(axis=0)]
        )
    return ToxicityModel(subword_ids[selected], embeddings, output, bias)


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_texts: int = 5000,
    max_bytes: int = 12 * 2**20,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on ``documents`` (doc_id, text) and their ``labels`` (doc_id, toxic 0 or 1).

    Training uses a seeded sample of at most ``max_texts`` full texts and ``max_bytes`` bytes. Rows
    with a null id, a null or empty text, or an invalid label are excluded. Duplicate rows and texts
    count once, and a text with both labels counts in each class. If there are no toxic examples,
    the model predicts every text as non-toxic.
    """
    valid_labels = (
        labels.filter(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct()
    )
    keys = documents.select("doc_id", *text_sampling_keys("text", seed)).join(
        valid_labels, "doc_id"
    )
    keys = keys.withColumnRenamed("toxic", "label")
    sample = stratified_sample(
        documents.select("text"), keys, max_texts, max_bytes, seed
    )
    return fit(sample["text"].combine_chunks(), sample["label"].to_numpy(), seed=seed)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add each full text's ``score`` from 0 to 1, and ``predicted`` (1 if score >= 0.5, else 0).

    Rows are scored independently without a shuffle, so duplicate rows get the same score. A text
    that is null or contains no letters gets the model's bias-only score.
    """

    def score_batch(texts: pa.Array) -> pa.StructArray:
        return pa.StructArray.from_arrays([model.scores(texts)], ["score"])

    scored = with_arrow_columns(
        documents, score_batch, "score double", F.make_valid_utf8(text)
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Drop the rows predicted to be toxic and return the rest unchanged."""
    packed = documents.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    return score_toxicity(packed, model).filter(F.col("predicted") == 0).select("row.*")
