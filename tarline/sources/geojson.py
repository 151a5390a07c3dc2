"""Streaming reader for GeoJSON FeatureCollections (RFC 7946).

Spark's JSON source would read a whole collection as one row.
"""

from __future__ import annotations

import io
import json
import re
from collections import defaultdict
from collections.abc import Iterator
from types import NoneType
from typing import Any, TextIO

from tarline.sources.road_file import (
    BOOLEAN,
    INTEGER,
    NO_SHAPE,
    OTHER_SHAPE,
    REAL,
    TEXT,
    Feature,
    RoadFile,
    Shape,
    UnreadableFileError,
    parse_line_shape,
)

# Matches the start of an object in an array, regardless of its first key.
FEATURE_START = re.compile(rb'[\[,]\s*(\{)\s*"')

_CHUNK_CHARS = 2**20
_LONGEST_LITERAL = 16
_TOKEN = re.compile(r"[^ \t\r\n]")
_DECODER = json.JSONDecoder()


class _JsonStreamReader:
    """Incremental JSON parser that buffers little more than the current value."""

    def __init__(self, stream: TextIO) -> None:
        self.stream, self.text, self.at = stream, "", 0

    def _read_on(self) -> bool:
        chunk = self.stream.read(max(_CHUNK_CHARS, len(self.text) - self.at))
        if chunk:
            self.text, self.at = self.text[self.at :] + chunk, 0
        return bool(chunk)

    def peek(self) -> str:
        while (token := _TOKEN.search(self.text, self.at)) is None:
            if not self._read_on():
                return ""
        self.at = token.start()
        return token[0]

    def take(self, *expected: str) -> str:
        if (token := self.peek()) not in expected:
            raise UnreadableFileError(f"expected {' or '.join(expected)}")
        self.at += 1
        return token

    def value(self) -> Any:
        self.peek()
        while True:
            try:
                value, end = _DECODER.raw_decode(self.text, self.at)
            except json.JSONDecodeError as error:
                maybe_truncated = (
                    error.pos > len(self.text) - _LONGEST_LITERAL
                    or "Unterminated" in error.msg
                )
                if not (maybe_truncated and self._read_on()):
                    raise
            else:
                if end <= len(self.text) - _LONGEST_LITERAL or not self._read_on():
                    self.at = end
                    return value

    def items(self, opening: str, closing: str) -> Iterator[None]:
        """Yield before each item of an object or array; the caller must consume the item."""
        self.take(opening)
        separator = self.take(closing) if self.peek() == closing else ","
        while separator == ",":
            yield
            separator = self.take(",", closing)


def _shape(geometry: Any) -> Shape:
    match geometry:
        case None:
            return NO_SHAPE
        case {"type": "LineString", "coordinates": list(points)}:
            return parse_line_shape([points], multi=False)
        case {"type": "MultiLineString", "coordinates": list(lines)}:
            return parse_line_shape(lines, multi=True)
    return OTHER_SHAPE


def _parse_crs(member: Any) -> str | None:
    match member:
        case {"properties": {"name": str(name)}} if "CRS84" not in name.upper():
            epsg_match = re.search(r"EPSG.*?([0-9]+)\Z", name, re.IGNORECASE)
            return epsg_match and f"EPSG:{epsg_match[1]}"
    return "EPSG:4326"


def _infer_types(observed_types: set[tuple[str, type]]) -> dict[str, str]:
    """Infer each property's type from its non-null values, since GeoJSON has no schema."""
    types_by_property = defaultdict(set)
    for name, value_type in observed_types:
        if value_type is not NoneType:
            types_by_property[name].add(value_type)
    candidates = ((INTEGER, {int}), (REAL, {int, float}), (BOOLEAN, {bool}))
    return {
        name: next(
            (data_type for data_type, allowed in candidates if value_types <= allowed),
            TEXT,
        )
        for name, value_types in types_by_property.items()
    }


def read(file: RoadFile) -> Iterator[Feature]:
    """Yield the collection's features in file order."""
    members, observed_types = {}, set()
    with io.TextIOWrapper(file.open(), "utf-8-sig", newline="") as stream:
        reader = _JsonStreamReader(stream)
        for _ in reader.items("{", "}"):
            name = str(reader.value())
            reader.take(":")
            if name != "features":
                members[name] = reader.value()
                continue
            members[name] = None
            for _ in reader.items("[", "]"):
                feature = reader.value()
                if not isinstance(feature, dict) or not isinstance(
                    feature.get("properties") or {}, dict
                ):
                    raise UnreadableFileError(
                        "an entry of the collection is not a feature"
                    )
                shape = (
                    _shape(feature.get("geometry")) if file.with_geometry else NO_SHAPE
                )
                properties = feature.get("properties") or {}
                observed_types.update(zip(properties, map(type, properties.values())))
                yield Feature(properties, shape)
        if (
            reader.peek()
            or members.get("type") != "FeatureCollection"
            or "features" not in members
        ):
            raise UnreadableFileError("not one FeatureCollection")
    file.crs = _parse_crs(members.get("crs"))
    file.types.update(_infer_types(observed_types))
