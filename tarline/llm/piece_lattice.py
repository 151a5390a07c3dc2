"""A SentencePiece vocabulary and the lattice of all segmentations of texts into its pieces."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from tarline import storage
from tarline.llm.arrays import (
    flatten_string_bytes,
    lengths_to_offsets,
    positions_in_runs,
)

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"
REPLACEMENT = "�"
CERTAIN = 2**32


@dataclass(frozen=True)
class Vocabulary:
    """Pieces indexed by id and stored as the UTF-8 bytes they represent.

    ``branches`` is a trie: entry i is 256 * parent + byte for node i + 1, and node 0 is the root.
    ``joinable[256 * a + b]`` is true if a piece or a character can span adjacent bytes a and b.
    """

    spellings: pa.Array
    log_probabilities: np.ndarray
    is_character: np.ndarray
    byte_ids: np.ndarray
    unknown_id: int
    branches: np.ndarray
    piece_at_node: np.ndarray
    joinable: np.ndarray

    @cached_property
    def _trie(self) -> pd.Index:
        return pd.Index(self.branches)

    def matches(
        self, data: np.ndarray, remaining_bytes: np.ndarray
    ) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """Return (width, starts, ids) of matching pieces within ``remaining_bytes``, widest first.

        Characters without a piece of their own fall back to byte pieces.
        """
        results = []
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        char_indices = np.cumsum(data & 0xC0 != 0x80)
        has_piece = np.zeros(len(data) + 1, bool)
        for width in count(1):
            nodes = self._trie.get_indexer(nodes * 256 + data[starts + width - 1]) + 1
            piece_ids = self.piece_at_node[nodes]
            match_starts = starts[piece_ids >= 0]
            piece_ids = piece_ids[piece_ids >= 0]
            results.append((width, match_starts, piece_ids))
            has_piece[char_indices[match_starts[self.is_character[piece_ids]]]] = True
            can_extend = (nodes > 0) & (remaining_bytes[starts] > width)
            if not can_extend.any():
                break
            starts = starts[can_extend]
            nodes = nodes[can_extend]
        fallback_starts = np.flatnonzero(~has_piece[char_indices])
        return [
            *reversed(results),
            (1, fallback_starts, self.byte_ids[data[fallback_starts]]),
        ]


def _log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Return unigram scores unchanged; convert BPE merge ranks to log probabilities by Zipf's law."""
    if np.any(scores != np.round(scores)):
        return scores
    zipf_weights = 1 / np.arange(1, len(scores) + 1)
    return np.log(zipf_weights / zipf_weights.sum())


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a model file with byte fallback. Defaults to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
    path = path or storage.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    with storage.open_file(path) as stream:
        model = sentencepiece.SentencePieceProcessor(model_proto=stream.read())
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(map(model.is_byte, byte_ids)):
        raise ValueError(
            f"{path} has no byte fallback, so it cannot encode every text."
        )

    reserved_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    normal_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in reserved_checks)
    ]
    piece_bytes = [b""] * len(model)
    piece_bytes[model.unk_id()] = REPLACEMENT.encode()
    for byte, piece_id in enumerate(byte_ids):
        piece_bytes[piece_id] = bytes([byte])

    trie = {}
    node_to_piece = {}
    is_character = np.zeros(len(model), bool)
    joinable = np.tile(np.arange(256) & 0xC0 == 0x80, 256)
    for piece_id in normal_ids:
        text = model.id_to_piece(piece_id).replace(SPACE_MARK, " ")
        piece_bytes[piece_id], is_character[piece_id], node = (
            text.encode(),
            len(text) == 1,
            0,
        )
        for byte in piece_bytes[piece_id]:
            node = trie.setdefault(256 * node + byte, len(trie) + 1)
        node_to_piece[node] = piece_id
        for first, second in pairwise(piece_bytes[piece_id]):
            joinable[256 * first + second] = True

    weights = _log_probabilities(
        np.array([model.get_score(piece_id) for piece_id in normal_ids])
    )
    log_probabilities = np.full(len(model), weights.min())
    log_probabilities[normal_ids] = weights
    return Vocabulary(
        spellings=pa.array(piece_bytes, pa.large_binary()),
        log_probabilities=log_probabilities,
        is_character=is_character,
        byte_ids=np.array(byte_ids, np.int32),
        unknown_id=model.unk_id(),
        branches=np.array(list(trie)),
        piece_at_node=np.int32(
            [node_to_piece.get(node, -1) for node in range(len(trie) + 1)]
        ),
        joinable=joinable,
    )


class Lattice:
    """A segmentation lattice over a batch of strings, for forward-filtering backward-sampling.

    An edge is a piece, and a node is a position where a piece ends. Nodes are ordered by depth
    (byte offset in their string), so each forward step is vectorized across all strings. A node's
    incoming edges are contiguous from ``first_edge``; ``previous`` is -1 at the start of a string.
    """

    def __init__(
        self, strings: pa.Array, vocabulary: Vocabulary, smoothing: float
    ) -> None:
        data, lengths = flatten_string_bytes(strings)
        depths = positions_in_runs(lengths)
        matches = vocabulary.matches(data, np.repeat(lengths, lengths) - depths)
        ends_by_width = [starts + width - 1 for width, starts, _ in matches]
        in_degrees = np.bincount(np.concatenate(ends_by_width), minlength=len(data))

        ends = np.flatnonzero(in_degrees)
        end_depths = depths[ends].astype(np.min_scalar_type(lengths.max(initial=0)))
        ends = ends[np.argsort(end_depths, kind="stable")]
        node_after = np.zeros(len(data), np.int32)
        node_after[ends] = np.arange(len(ends))
        node_before = np.where(depths > 0, np.roll(node_after, 1), -1)
        self.last_node = node_after[lengths.cumsum() - 1]

        self.first_edge = lengths_to_offsets(in_degrees[ends])
        self.pieces, self.widths, self.previous = np.empty(
            (3, self.first_edge[-1]), np.int32
        )
        write_offsets = self.first_edge.copy()
        for (width, starts, piece_ids), match_ends in zip(matches, ends_by_width):
            nodes = node_after[match_ends]
            edges = write_offsets[nodes]
            self.pieces[edges], self.widths[edges] = piece_ids, width
            self.previous[edges] = node_before[starts]
            write_offsets[nodes] = edges + 1

        weights = smoothing * vocabulary.log_probabilities[self.pieces]
        self.limits = self._filter_forward(
            weights, np.unique(lengths_to_offsets(np.bincount(end_depths)))
        )

    def _filter_forward(
        self, edge_scores: np.ndarray, depth_offsets: np.ndarray
    ) -> np.ndarray:
        """Return cumulative probabilities over each node's incoming edges, scaled to ``CERTAIN``.

        Probabilities are fixed-point integers, so their sums do not depend on the rest of the batch.
        """
        forward_scores = np.zeros(len(self.first_edge))
        for start, stop in pairwise(depth_offsets.tolist()):
            edge_offsets = self.first_edge[start:stop]
            edges = slice(edge_offsets[0], self.first_edge[stop])
            edge_scores[edges] += forward_scores[self.previous[edges]]
            forward_scores[start:stop] = np.logaddexp.reduceat(
                edge_scores[edges], edge_offsets - edge_offsets[0]
            )

        in_degrees = np.diff(self.first_edge)
        scaled_probs = (
            np.exp(edge_scores - np.repeat(forward_scores[:-1], in_degrees)) * CERTAIN
        )
        prefix_sums = lengths_to_offsets(scaled_probs.astype(np.int64))
        cdf = prefix_sums[1:] - np.repeat(prefix_sums[self.first_edge[:-1]], in_degrees)
        cdf[self.first_edge[1:] - 1] = CERTAIN
        return cdf

    def choose(self, nodes: np.ndarray, draws: np.ndarray) -> np.ndarray:
        """Sample an incoming edge for each node, given random draws in [0, ``CERTAIN``)."""
        edges = self.first_edge[nodes]
        pending = np.flatnonzero(draws >= self.limits[edges])
        while len(pending):
            edges[pending] += 1
            pending = pending[draws[pending] >= self.limits[edges[pending]]]
        return edges
