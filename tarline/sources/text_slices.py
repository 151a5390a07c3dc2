"""Read a byte range of a GeoJSON or KML file, so that a large file can be split across tasks.

Each slice is rebuilt as a complete document: the file's header, the features that start in the
range, and a footer running from the file's last feature to its end. The regular decoder then
validates the whole document, so an invalid split is always detected.
"""

from __future__ import annotations

import io
import re
from collections.abc import Callable, Iterator
from dataclasses import replace
from itertools import pairwise
from typing import BinaryIO

from tarline.sources.road_file import Feature, RoadFile, UnreadableFileError

Decoder = Callable[[RoadFile], Iterator[Feature]]

_WINDOW_BYTES = 2**20
_OVERLAP_BYTES = 2**10


class _ChunkStream(io.RawIOBase):
    """A readable stream over byte chunks that keeps only the current chunk in memory."""

    def __init__(self, chunks: Iterator[bytes]) -> None:
        self.chunks = filter(None, chunks)
        self.rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        chunk = self.rest or memoryview(next(self.chunks, b""))
        size = min(len(buffer), len(chunk))
        buffer[:size], self.rest = chunk[:size], chunk[size:]
        return size


def _read_bytes_at(stream: BinaryIO, offset: int, size: int) -> bytes:
    stream.seek(offset)
    return stream.read(size)


def _find_next_feature_start(
    stream: BinaryIO, feature_pattern: re.Pattern, offset: int, limit: int
) -> int:
    for window_start in range(offset, limit, _WINDOW_BYTES):
        if match := feature_pattern.search(
            _read_bytes_at(stream, window_start, _WINDOW_BYTES + _OVERLAP_BYTES)
        ):
            return min(window_start + match.start(1), limit)
    return limit


def read_slice(
    file: RoadFile, decode: Decoder, feature_pattern: re.Pattern
) -> Iterator[Feature]:
    """Yield features starting in this slice's byte range. Raise if no safe split exists."""
    with file.open() as stream:
        size = stream.seek(0, io.SEEK_END)
        head = _read_bytes_at(stream, 0, _WINDOW_BYTES)
        tail = _read_bytes_at(stream, max(size - _WINDOW_BYTES, 0), _WINDOW_BYTES)
        first_match = feature_pattern.search(head)
        tail_matches = list(feature_pattern.finditer(tail))
        if first_match is None or not tail_matches:
            raise UnreadableFileError("no place to cut the file")
        header = head[: first_match.start(1)]
        footer = tail[tail_matches[-1].start(1) :]
        byte_range = file.share_of(size)
        footer_start = size - len(footer)
        start, stop = (
            _find_next_feature_start(stream, feature_pattern, offset, footer_start)
            for offset in (byte_range.start, byte_range.stop)
        )

    def iter_chunks() -> Iterator[bytes]:
        yield header
        with file.open() as body:
            for offset in range(start, stop, _WINDOW_BYTES):
                yield _read_bytes_at(body, offset, min(_WINDOW_BYTES, stop - offset))
        yield footer

    probe_file = replace(file, open=lambda: io.BytesIO(header + footer))
    if len(list(decode(probe_file))) != 1:
        raise UnreadableFileError("no place to cut the file")
    file.crs = probe_file.crs
    features = decode(
        replace(file, open=lambda: io.BufferedReader(_ChunkStream(iter_chunks())))
    )
    is_last_slice = file.part == file.parts - 1
    yield from (
        features if is_last_slice else (feature for feature, _ in pairwise(features))
    )
