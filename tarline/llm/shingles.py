"""Word shingle sets sorted in a global order, rarest first.

Prefix filtering is correct under any fixed order, and fast when rare shingles come first. The order
is derived from two hashed count tables aggregated over all documents. Shingles with unusually high
counts, such as boilerplate, sort last. The rest are too numerous to count individually, so they are
sorted by the frequency of their words, rarest first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tarline.llm.arrays import (
    as_lists,
    lengths_to_offsets,
    positions_in_runs,
    splitmix64,
    split_into_slices,
    sum_runs,
)
from tarline.llm.words import Bags, hash_words, tokenize_whitespace
from tarline.runtime import prepare_workers

SHINGLE_COUNTERS = 2**20
WORD_COUNTERS = 2**18
COUNTER_ROWS = 320
LEVELS, COMMONNESS_STEPS, HASH_BITS = 16, 64, 54


class _WordWindows:
    """Sliding windows of ``width`` words per text. A shorter text is zero-padded to one window."""

    def __init__(self, texts: pa.Array, width: int) -> None:
        words = tokenize_whitespace(texts)
        self.width = width
        self.word_hashes = hash_words(words.vocabulary)[words.ids]
        is_short = (words.lengths > 0) & (words.lengths < width)
        padding = np.where(is_short, width - words.lengths, 0)
        self.lengths = np.maximum(words.lengths + padding - width + 1, 0)
        self._gaps = np.repeat(words.lengths.cumsum(), padding)
        text_starts = lengths_to_offsets(words.lengths + padding)[:-1]
        self._starts = np.repeat(text_starts, self.lengths) + positions_in_runs(
            self.lengths
        )

    def combine(self, word_values: np.ndarray, base: int) -> np.ndarray:
        """Evaluate each window's values as the coefficients of a polynomial in ``base``."""
        padded = np.insert(word_values, self._gaps, 0)
        total = np.zeros(max(len(padded) - self.width + 1, 0), word_values.dtype)
        for offset in range(self.width):
            total *= word_values.dtype.type(base)
            total += padded[offset : offset + len(total)]
        return total[self._starts]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each window."""
        return splitmix64(self.combine(self.word_hashes, 0xD1342543DE82EF95))


def _hash_to_slots(hashes: np.ndarray, num_slots: int) -> np.ndarray:
    return (hashes & np.uint64(num_slots - 1)).view(np.int64)


@dataclass(frozen=True)
class ShingleOrder:
    """A global shingle order, from bucketed excess shingle counts and word frequencies per slot."""

    width: int
    levels: np.ndarray
    commonness: np.ndarray

    def sets(self, texts: pa.Array) -> Bags:
        """Return each text's sorted, distinct shingles, packed as a rank and then 54 hash bits."""
        windows = _WordWindows(texts, self.width)
        hashes = windows.hashes()
        word_freqs = self.commonness[
            _hash_to_slots(windows.word_hashes, WORD_COUNTERS)
        ].astype(np.uint32)
        levels = self.levels[_hash_to_slots(hashes, SHINGLE_COUNTERS)].astype(np.uint64)
        ranks = levels * COMMONNESS_STEPS + windows.combine(word_freqs, 1) // self.width
        tokens = ranks << HASH_BITS | hashes >> (64 - HASH_BITS)

        offsets = lengths_to_offsets(windows.lengths)
        for text_tokens in np.split(tokens, offsets[1:-1]):
            text_tokens.sort()
        is_new = np.ones(len(tokens) + 1, bool)
        is_new[1:-1] = tokens[1:] != tokens[:-1]
        is_new[offsets] = True
        return Bags(
            tokens[is_new[:-1]], sum_runs(is_new[:-1].astype(np.int64), windows.lengths)
        )


def _counter_rows(row_ids: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    count_lists = as_lists(
        counts.ravel(), np.full(len(row_ids), counts.size // len(row_ids))
    )
    return pa.record_batch({"row": row_ids.astype(np.int32), "counts": count_lists})


def _count_words_and_shingles(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(SHINGLE_COUNTERS + WORD_COUNTERS, np.int64)
    for batch in batches:
        for row_slice in split_into_slices(batch["text"]):
            windows = _WordWindows(batch["text"][row_slice], width)
            np.add.at(counts, _hash_to_slots(windows.hashes(), SHINGLE_COUNTERS), 1)
            np.add.at(
                counts[SHINGLE_COUNTERS:],
                _hash_to_slots(windows.word_hashes, WORD_COUNTERS),
                1,
            )
    if counts.any():
        yield _counter_rows(np.arange(COUNTER_ROWS), counts)


def _sum_counters(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    totals = np.zeros(SHINGLE_COUNTERS + WORD_COUNTERS, np.int64).reshape(
        COUNTER_ROWS, -1
    )
    for batch in batches:
        for row, counts in zip(batch["row"].to_pylist(), batch["counts"]):
            totals[row] += counts.values.to_numpy()
    return totals


def _merge_counter_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    totals = _sum_counters(batches)
    if len(nonzero_rows := np.flatnonzero(totals.any(axis=1))):
        yield _counter_rows(nonzero_rows, totals[nonzero_rows])


def compute_shingle_order(texts: DataFrame, width: int) -> ShingleOrder:
    """Compute the shingle order by counting words and shingles of ``text`` in fixed-size tables."""
    spark = texts.sparkSession
    schema = "row int, counts array<long>"
    prepare_workers(spark)
    cores = spark.sparkContext.defaultParallelism
    # Each task emits full count tables, so limit the number of tasks to keep the shuffle small.
    partial_counts = (
        texts.select("text")
        .coalesce(2 * cores)
        .mapInArrow(lambda b: _count_words_and_shingles(b, width), schema)
    )
    merged = partial_counts.repartitionById(min(cores, COUNTER_ROWS), "row").mapInArrow(
        _merge_counter_batches, schema
    )
    shingle_counts, word_counts = np.split(
        _sum_counters(merged.toArrow().to_batches()).ravel(), [SHINGLE_COUNTERS]
    )

    excess = np.maximum(shingle_counts - np.quantile(shingle_counts, 0.9), 0)
    levels = np.minimum(np.ceil(np.log2(1 + excess) / 2), LEVELS - 1)
    word_freqs = (
        np.log1p(word_counts) / np.log(2 + word_counts.max()) * COMMONNESS_STEPS
    )
    return ShingleOrder(width, levels.astype(np.uint8), word_freqs.astype(np.uint8))
