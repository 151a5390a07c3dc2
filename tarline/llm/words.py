"""Batch text tokenization and character n-gram feature hashing."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tarline.llm.arrays import (
    flatten_string_bytes,
    count_in_runs,
    get_lengths,
    positions_in_runs,
    splitmix64,
    split_into_slices,
    sum_runs,
)

# Hashing uses about 100 bytes of memory per character, so words are hashed in small batches.
HASHED_BYTES = 2**17


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts encoded as token ``ids`` into a ``vocabulary``, so each word is processed once."""

    vocabulary: pa.Array
    ids: np.ndarray
    lengths: np.ndarray

    def respelled(self, replacements: pa.Array) -> TokenizedTexts:
        """Return a copy with the vocabulary replaced, dropping tokens that become empty."""
        encoded = pc.if_else(
            pc.equal(replacements, ""), None, replacements
        ).dictionary_encode()
        ids = encoded.indices.fill_null(-1).to_numpy()[self.ids]
        is_valid = ids >= 0
        return TokenizedTexts(
            encoded.dictionary,
            ids[is_valid],
            sum_runs(is_valid.astype(np.int64), self.lengths),
        )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), get_lengths(tokens)
    )


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace and lowercase ASCII letters."""
    tokens = _tokenize(texts)
    return tokens.respelled(pc.ascii_lower(tokens.vocabulary))


def tokenize_alphabetic(texts: pa.Array) -> TokenizedTexts:
    """Split on ASCII whitespace, lowercase, trim surrounding non-letters and drop empty tokens."""
    tokens = _tokenize(texts)
    lowercased = pc.utf8_lower(tokens.vocabulary)
    has_non_alpha = pc.invert(pc.utf8_is_alpha(lowercased))
    trimmed = pc.replace_substring_regex(
        lowercased.filter(has_non_alpha), r"^\PL+|\PL+$", ""
    )
    return tokens.respelled(pc.replace_with_mask(lowercased, has_non_alpha, trimmed))


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    data, lengths = flatten_string_bytes(vocabulary)
    return sum_runs(splitmix64(positions_in_runs(lengths) * 256 + data), lengths)


@dataclass(frozen=True)
class Bags:
    """A sparse count matrix in which each bag (row) is a slice of column indices in ``items``."""

    items: np.ndarray
    lengths: np.ndarray

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """For each bag, sum the rows of ``weights`` indexed by its items."""
        return sum_runs(weights.take(self.items, axis=0), self.lengths)

    def credit(self, values: np.ndarray, num_items: int) -> np.ndarray:
        """Scatter-add each bag's row of ``values`` to its items, returning ``num_items`` rows."""
        columns = [
            np.bincount(self.items, np.repeat(column, self.lengths), num_items)
            for column in values.T
        ]
        return np.stack(columns, axis=1)

    def renumbered(self, index_map: np.ndarray) -> Bags:
        """Return a copy with items remapped by ``index_map``, dropping those mapped to -1."""
        items = index_map[self.items]
        valid_indices = np.flatnonzero(items >= 0)
        return Bags(items[valid_indices], count_in_runs(valid_indices, self.lengths))


def build_subword_bags(
    vocabulary: pa.Array, orders: Sequence[int], hash_bits: int
) -> Bags:
    """Hash each word and its character n-grams of the given orders to ``hash_bits`` bits.

    Words are padded with a space on both sides, so prefixes and suffixes are distinct features.
    """
    batches = list(split_into_slices(vocabulary, HASHED_BYTES)) or [slice(0, 0)]
    hashed_batches = [
        _hash_subwords(vocabulary[batch], orders, hash_bits) for batch in batches
    ]
    return Bags(*map(np.concatenate, zip(*hashed_batches)))


def _hash_subwords(
    vocabulary: pa.Array, orders: Sequence[int], hash_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    data, _ = flatten_string_bytes(
        pc.binary_join_element_wise(" ", vocabulary.cast(pa.string()), " ", "")
    )
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    lengths = pc.utf8_length(vocabulary).to_numpy().astype(np.int64) + 2
    positions = positions_in_runs(lengths)
    remaining_chars = np.repeat(lengths, lengths) - positions

    hashes = np.zeros((len(code_points), len(orders) + 1), np.uint32)
    is_valid = np.zeros(hashes.shape, bool)
    rolling_hash = np.zeros(len(code_points), np.uint32)
    for order in range(1, max(orders) + 1):
        rolling_hash ^= (rolling_hash >> 15) ^ np.roll(code_points, 1 - order)
        rolling_hash *= np.uint32(0x9E3779B1)
        if order in orders:
            hashes[:, orders.index(order)] = rolling_hash
            is_valid[:, orders.index(order)] = remaining_chars >= order
    is_valid[:, -1] = positions == 0
    hashes[positions == 0, -1] = hash_words(vocabulary).astype(np.uint32)
    counts = 1 + sum(np.maximum(lengths - order + 1, 0) for order in orders)
    return (hashes[is_valid] >> (32 - hash_bits)).view(np.int32), counts
