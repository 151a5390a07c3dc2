"""Reproducible SentencePiece segmentation sampling and lossless decoding.

A segmentation is sampled from all those the vocabulary allows, in proportion to the product of its
piece probabilities raised to ``smoothing``, using forward filtering and backward sampling (Kudo,
2018, "Subword Regularization"). A text's lattice splits into independent chunks wherever no piece
can span two adjacent bytes, mostly at word boundaries. Forward filtering runs once per distinct
chunk, and each occurrence is sampled independently.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarline.llm.arrays import (
    as_binary,
    as_lists,
    flatten_string_bytes,
    get_lengths,
    lengths_to_offsets,
    splitmix64,
    split_into_slices,
)
from tarline.llm.columns import with_arrow_columns
from tarline.llm.piece_lattice import Lattice, Vocabulary

SMOOTHING = 0.5
# Building and sampling a lattice uses about 100 bytes of memory per byte of text.
SLICE_BYTES = 2**19


def _sample_backward(
    lattice: Lattice, nodes: np.ndarray, positions: np.ndarray, salts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sample backward from each chunk's last byte, yielding end positions and piece ids."""
    while len(nodes):
        edges = lattice.choose(
            nodes, (splitmix64(salts + positions) >> np.uint64(32)).view(np.int64)
        )
        yield positions, lattice.pieces[edges]
        nodes = lattice.previous[edges]
        active = np.flatnonzero(nodes >= 0)
        nodes, salts = nodes[active], salts[active]
        positions = positions[active] - lattice.widths[edges[active]]


def _sample_batch(
    vocabulary: Vocabulary, smoothing: float, texts: pa.Array, seeds: pa.Array
) -> pa.StructArray:
    data, lengths = flatten_string_bytes(texts.fill_null(""))
    data = np.insert(data, lengths_to_offsets(lengths)[:-1][lengths > 0], ord(" "))
    offsets = lengths_to_offsets(lengths + (lengths > 0))

    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joinable.take(
        data[:-1].astype(np.uint16) << 8 | data[1:]
    )
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    chunks = as_binary(data, bounds)
    last_bytes = bounds[1:] - 1

    # Each random draw depends only on the row's seed and the byte position within its text.
    salts = np.repeat(
        seeds.to_numpy() - offsets[:-1], np.diff(np.searchsorted(bounds, offsets))
    )
    piece_by_end = np.full(len(data), -1, np.int32)
    for batch in split_into_slices(chunks, SLICE_BYTES):
        distinct = chunks[batch].dictionary_encode()
        lattice = Lattice(distinct.dictionary, vocabulary, smoothing)
        nodes = lattice.last_node[distinct.indices.to_numpy()]
        for positions, pieces in _sample_backward(
            lattice, nodes, last_bytes[batch], salts[batch]
        ):
            piece_by_end[positions] = pieces

    ends = np.flatnonzero(piece_by_end >= 0)
    ids = as_lists(
        piece_by_end[ends], np.diff(np.searchsorted(ends, offsets)), texts.is_null()
    )
    return pa.StructArray.from_arrays([ids], ["piece_ids"])


def _decode_batch(vocabulary: Vocabulary, piece_ids: pa.Array) -> pa.StructArray:
    ids = piece_ids.flatten().fill_null(-1).to_numpy()
    in_vocab = (ids >= 0) & (ids < len(vocabulary.spellings))
    data, widths = flatten_string_bytes(
        vocabulary.spellings.take(np.where(in_vocab, ids, vocabulary.unknown_id))
    )
    decoded = as_binary(
        data, lengths_to_offsets(widths)[lengths_to_offsets(get_lengths(piece_ids))]
    )
    stripped = pc.binary_replace_slice(decoded, 0, 1, "")
    texts = pc.if_else(pc.starts_with(decoded, " "), stripped, decoded).cast(
        pa.binary()
    )
    return pa.StructArray.from_arrays(
        [pc.if_else(piece_ids.is_null(), None, texts)], ["decoded"]
    )


def sample_pieces(
    documents: DataFrame,
    vocabulary: Vocabulary,
    *,
    text: str = "text",
    key: str = "doc_id",
    smoothing: float = SMOOTHING,
    seed: int = 0,
) -> DataFrame:
    """Add ``piece_ids``, a sampled segmentation of each full text with the usual space prepended.

    Sampling is deterministic given the text, its ``key`` and the ``seed``; use a different seed for
    each epoch. Duplicate rows get the same pieces, and null is a valid key. A ``smoothing`` of 0
    samples segmentations uniformly, and a large value selects the most likely one.

    Encoding is lossless: texts are not normalized, and characters without a piece, including
    U+2581, use byte fallback. An empty text produces no pieces, and a null text produces null.
    """
    inputs = F.make_valid_utf8(text), F.xxhash64(F.lit(seed), key)
    sample = partial(_sample_batch, vocabulary, smoothing)
    return with_arrow_columns(
        documents, sample, "piece_ids array<int>", *inputs, items=SLICE_BYTES
    )


def decode_pieces(
    encoded: DataFrame, vocabulary: Vocabulary, piece_ids: str = "piece_ids"
) -> DataFrame:
    """Add ``decoded``, the text decoded from the piece ids with the leading space removed.

    Null input decodes to null, and control pieces decode to an empty string. Null ids, unknown ids
    and invalid UTF-8 bytes become U+FFFD.
    """
    decoded = with_arrow_columns(
        encoded,
        partial(_decode_batch, vocabulary),
        "decoded binary",
        F.col(piece_ids),
        items=2**20,
    )
    return decoded.withColumn(
        "decoded", F.make_valid_utf8(F.col("decoded").cast("string"))
    )
