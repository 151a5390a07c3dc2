"""Prefix filtering bounds and a grouped set-similarity join that runs within a single task."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from tarline.llm.arrays import (
    lengths_to_offsets,
    positions_in_runs,
    splitmix64,
    sum_runs,
)
from tarline.llm.words import Bags

MAX_MATRIX_CELLS = 2**22
# Prefixes are extended by about 1 / PREFIX_EXTENSION of their minimum length.
PREFIX_EXTENSION = 4


@dataclass(frozen=True)
class PrefixFilter:
    """Overlap bounds and prefixes of ordered sets for a Jaccard ``threshold``.

    If a set of size n shares o shingles with another, its prefix of length p contains at least the
    first p - (n - o) of them. The shortest safe prefix therefore guarantees one shared shingle. A
    slightly longer prefix guarantees several, which prunes most pairs that overlap by chance.
    """

    threshold: Fraction

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap with any matching set, which is also its minimum size."""
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)

    def pair_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the overlap required to meet the threshold for each pair of set sizes."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return -(-np.add.outer(sizes, sizes) * numerator // (numerator + denominator))

    def _guaranteed(self, sizes: np.ndarray) -> np.ndarray:
        overlap = self.least_overlap(sizes)
        return np.minimum(1 + (sizes - overlap) // PREFIX_EXTENSION, overlap)

    def least_shared(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap between a set's prefix and that of any matching set."""
        return self._guaranteed(self.least_overlap(sizes))

    def prefixes(self, sets: Bags) -> Bags:
        """Return the prefix of each set."""
        lengths = (
            sets.lengths
            - self.least_overlap(sets.lengths)
            + self._guaranteed(sets.lengths)
        )
        return _take_prefixes(sets, np.arange(len(lengths)), lengths)


def _take_prefixes(sets: Bags, rows: np.ndarray, lengths: np.ndarray) -> Bags:
    """Return the first ``lengths`` shingles of the sets in ``rows``."""
    starts = lengths_to_offsets(sets.lengths)[rows]
    return Bags(
        sets.items[np.repeat(starts, lengths) + positions_in_runs(lengths)], lengths
    )


def compute_fingerprints(sets: Bags, sizes: np.ndarray) -> np.ndarray:
    """Return a 16-byte fingerprint of each (set, size) pair."""
    item_sums = sum_runs(sets.items, sets.lengths)
    hash_sums = sum_runs(splitmix64(sets.items), sets.lengths)
    return (
        np.stack([item_sums + sizes.astype(np.uint64), hash_sums], axis=1)
        .view("V16")
        .ravel()
    )


def intersection_sizes(sets: Bags) -> np.ndarray:
    """Compute pairwise intersection sizes by blockwise multiplication of the incidence matrix."""
    num_sets = len(sets.lengths)
    order = np.argsort(sets.items)
    tokens = sets.items[order]
    set_ids = np.repeat(np.arange(num_sets), sets.lengths)[order]
    is_boundary = np.ones(len(tokens) + 1, bool)
    is_boundary[1:-1] = tokens[1:] != tokens[:-1]
    is_shared = ~(is_boundary[:-1] & is_boundary[1:])
    set_ids = set_ids[is_shared]
    columns = is_boundary[:-1][is_shared].cumsum() - 1

    overlaps = np.zeros((num_sets, num_sets), np.int64)
    block_size = MAX_MATRIX_CELLS // num_sets
    for start in range(0, columns.max(initial=-1) + 1, block_size):
        block = slice(*np.searchsorted(columns, [start, start + block_size]))
        incidence = np.zeros((num_sets, columns[block][-1] - start + 1), np.float32)
        incidence[set_ids[block], columns[block] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(overlaps, sets.lengths)
    return overlaps


def grouped_join(sets: Bags, rule: PrefixFilter) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of all pairs that meet the threshold. Sets must be non-empty.

    Sets are grouped by prefix and size. A pair of groups is a candidate if it passes both the size
    filter and the prefix overlap filter. Only the members of candidate pairs are verified.
    """
    prefixes = rule.prefixes(sets)
    _, representatives, groups = np.unique(
        compute_fingerprints(prefixes, sets.lengths),
        return_index=True,
        return_inverse=True,
    )
    sizes = sets.lengths[representatives]
    prefix_lengths = prefixes.lengths[representatives]
    required_overlap = rule.pair_overlap(sizes)
    suffix_lengths = sizes - prefix_lengths
    prefix_overlap = intersection_sizes(
        _take_prefixes(prefixes, representatives, prefix_lengths)
    )
    max_overlap = prefix_overlap + np.maximum.outer(suffix_lengths, suffix_lengths)
    passes_filter = (
        np.minimum(max_overlap, np.minimum.outer(sizes, sizes)) >= required_overlap
    )

    is_candidate = np.triu(passes_filter[groups][:, groups], 1)
    members = np.flatnonzero(is_candidate.any(axis=0) | is_candidate.any(axis=1))
    if not len(members):
        return members, members
    sizes = sets.lengths[members]
    verified = intersection_sizes(
        _take_prefixes(sets, members, sizes)
    ) >= rule.pair_overlap(sizes)
    left, right = (is_candidate[members][:, members] & verified).nonzero()
    return members[left], members[right]
