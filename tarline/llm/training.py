"""Size-limited sampling of labelled texts and an optimizer for training classifiers."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarline.operators.scale import prepare_lookup
from tarline.runtime import materialize


def text_sampling_keys(text: Column | str, seed: int) -> list[Column]:
    """Return the sampling key columns for a text: ``draw`` (seeded hash) and ``bytes`` (size)."""
    return [
        F.xxhash64(F.lit(seed), text).alias("draw"),
        F.octet_length(text).alias("bytes"),
    ]


def stratified_sample(
    texts: DataFrame,
    labelled_keys: DataFrame,
    max_texts: int,
    max_bytes: int,
    seed: int,
) -> pa.Table:
    """Return a seeded, class-balanced sample of untruncated texts with their ``label``.

    ``texts`` needs a ``text`` column; ``labelled_keys`` needs the ``text_sampling_keys`` columns
    and ``label``. Texts are deduplicated, and null labels and empty texts are excluded. Sampling
    uses only the keys, so at most ``max_texts`` texts and ``max_bytes`` bytes are collected.
    """
    is_valid = F.col("label").isNotNull() & F.col("bytes").between(1, max_bytes)
    keys = materialize(
        labelled_keys.filter(is_valid).select("draw", "bytes", "label").distinct()
    )
    # Approximate each text's rank within its label so that only a few rows need sorting.
    approx_rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("count")
    keys_with_counts = keys.join(prepare_lookup(keys.groupBy("label").count()), "label")
    candidates = keys_with_counts.filter(approx_rank <= 2 * max_texts)
    top_keys = (
        candidates.orderBy(approx_rank, "draw", "label").limit(max_texts).toArrow()
    )
    sampled_keys = top_keys.filter(top_keys["bytes"].to_numpy().cumsum() <= max_bytes)

    sampled_hashes = texts.sparkSession.createDataFrame(
        sampled_keys.select(["draw"]), "draw long"
    )
    keyed_texts = texts.select(
        F.make_valid_utf8("text").alias("text"),
        *text_sampling_keys(texts["text"], seed),
    )
    sampled_texts = (
        keyed_texts.join(F.broadcast(sampled_hashes), "draw", "left_semi")
        .select("draw", "text")
        .distinct()
    )
    sample = sampled_keys.join(sampled_texts.toArrow(), "draw", join_type="inner")
    return sample.sort_by([("draw", "ascending"), ("label", "ascending")]).select(
        ["text", "label"]
    )


class Adam:
    """The Adam optimizer, which updates its parameter arrays in place."""

    def __init__(
        self,
        parameters: Sequence[np.ndarray],
        learning_rates: Sequence[float | np.ndarray],
    ):
        self.parameters = parameters
        self.rates = learning_rates
        self.steps = 0
        self.means = [np.zeros_like(parameter) for parameter in parameters]
        self.squares = [np.zeros_like(parameter) for parameter in parameters]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one optimization step to all parameters."""
        self.steps += 1
        state = zip(self.parameters, self.rates, self.means, self.squares, gradients)
        for parameter, learning_rate, first_moment, second_moment, gradient in state:
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**self.steps)) + 1e-12
            parameter -= (
                learning_rate * first_moment / (1 - 0.9**self.steps) / denominator
            )
