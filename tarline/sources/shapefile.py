"""Read a range of Shapefile records: geometries from .shp, attributes from .dbf."""

from __future__ import annotations

import codecs
import io
import re
import struct
from collections.abc import Iterator
from itertools import pairwise
from operator import methodcaller
from typing import BinaryIO, NamedTuple

import numpy as np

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
)

COMPANIONS = ("shx", "dbf", "prj", "cpg")

_FILE_CODE = 9994
_HEADER_BYTES = 100
_BLOCK_BYTES = 2**20
_POLYLINE, _POLYLINE_Z, _POLYLINE_M = 3, 13, 23
_OUTERMOST_AUTHORITY = re.compile(
    r'(?:AUTHORITY|ID)\[\s*"EPSG"\s*,\s*"?([0-9]+)"?\s*\]\s*\]\s*\Z', re.I
)


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    data = stream.read(max(size, 0))
    if len(data) != size:
        raise UnreadableFileError("the file is cut off")
    return data


def _read_companion_text(file: RoadFile, extension: str) -> str:
    with file.open_companion(extension) or io.BytesIO() as stream:
        return stream.read().decode("utf-8-sig", "replace").strip()


def _resolve_encoding(code_page: str) -> str:
    """Map a code page such as ``UTF-8``, ``88591``, ``1252`` or ``ANSI 1252`` to a codec name."""
    name = re.sub(r"\A8859-?", "iso-8859-", code_page)
    name = re.sub(r"\A(?:ANSI |OEM )?([0-9]+)\Z", r"cp\1", name)
    try:
        return codecs.lookup(name).name
    except (LookupError, ValueError):
        return "utf-8"


class _Field(NamedTuple):
    name: str
    span: slice
    is_text: bool
    value_type: str


def _parse_fields(descriptors: bytes, encoding: str) -> list[_Field]:
    fields, start = [], 1
    for offset in range(0, len(descriptors) - 31, 32):
        raw_name, type_code, width, decimals = struct.unpack_from(
            "11sc4xBB", descriptors, offset
        )
        if raw_name.startswith(b"\r"):
            break
        name = raw_name.split(b"\0")[0].decode(encoding, "replace")
        types = {b"N": REAL if decimals else INTEGER, b"F": REAL, b"L": BOOLEAN}
        span = slice(start, start + width)
        fields.append(_Field(name, span, type_code == b"C", types.get(type_code, TEXT)))
        start += width
    return fields


def _decode_column(rows: np.ndarray, field: _Field, encoding: str) -> np.ndarray:
    """Decode a column. Text is right-padded; numbers are left-padded and may use ``*`` for null."""
    block = np.ascontiguousarray(rows[:, field.span])
    if not block.size:
        return np.full(len(rows), None)
    cells = block.view(f"S{block.shape[1]}").ravel()
    stripped = (
        np.strings.rstrip(cells, b"\0 ")
        if field.is_text
        else np.strings.strip(cells, b"\0 *")
    )
    decoded = np.fromiter(
        map(methodcaller("decode", encoding, "replace"), stripped.tolist()), object
    )
    return np.where(stripped == b"", None, decoded)


def _read_records(
    dbf: BinaryIO, count: int, row_size: int, fields: list[_Field], encoding: str
) -> Iterator[dict | None]:
    """Yield the next ``count`` DBF rows, decoded column by column, with None for deleted rows."""
    names = [field.name for field in fields]
    rows_per_block = _BLOCK_BYTES // max(row_size, 1)
    for rows_read in range(0, count, rows_per_block):
        num_rows = min(rows_per_block, count - rows_read)
        rows = np.frombuffer(_read_exactly(dbf, num_rows * row_size), np.uint8).reshape(
            num_rows, -1
        )
        columns = [_decode_column(rows, field, encoding) for field in fields]
        for is_deleted, *values in zip(rows[:, 0] == ord("*"), *columns):
            yield None if is_deleted else dict(zip(names, values))


def _read_next_record(shp: BinaryIO) -> bytes:
    (length_words,) = struct.unpack(">4xi", _read_exactly(shp, 8))
    return _read_exactly(shp, 2 * length_words)


def _seek_to_record(file: RoadFile, shp: BinaryIO, record_index: int) -> None:
    with file.open_companion("shx") or io.BytesIO() as shx:
        is_indexed = shx.seek(0, io.SEEK_END) >= _HEADER_BYTES + 8 * (record_index + 1)
        if is_indexed:
            shx.seek(_HEADER_BYTES + 8 * record_index)
            shp.seek(2 * int.from_bytes(shx.read(4), "big"))
    for _ in range(0 if is_indexed else record_index):
        _read_next_record(shp)


def _shape(record: bytes) -> Shape:
    shape_type = int.from_bytes(record[:4], "little")
    if shape_type not in (_POLYLINE, _POLYLINE_Z, _POLYLINE_M):
        return OTHER_SHAPE if shape_type else NO_SHAPE
    num_parts, num_points = struct.unpack_from("<ii", record, 36)
    part_starts = struct.unpack_from(f"<{num_parts}i", record, 44)
    offset = 44 + 4 * num_parts
    points = np.frombuffer(record, "<f8", 2 * num_points, offset).reshape(num_points, 2)
    if shape_type == _POLYLINE_Z and num_points:
        points = np.column_stack(
            [
                points,
                np.frombuffer(record, "<f8", num_points, offset + 16 * num_points + 16),
            ]
        )
    lines = [
        points[start:stop].tolist()
        for start, stop in pairwise([*part_starts, num_points])
        if stop > start
    ]
    return ("MultiLineString" if len(lines) > 1 else "LineString"), lines


def read(file: RoadFile) -> Iterator[Feature | None]:
    """Yield features in file order, with None for each record marked as deleted."""
    dbf = file.open_companion("dbf")
    if dbf is None:
        raise UnreadableFileError("the .dbf file is missing")
    with dbf, file.open() as shp:
        encoding = _resolve_encoding(_read_companion_text(file, "cpg"))
        crs_definition = _read_companion_text(file, "prj")
        file.crs_definition = (
            None if crs_definition in ("", "undefined") else crs_definition
        )
        authority = _OUTERMOST_AUTHORITY.search(crs_definition)
        file.crs = authority and f"EPSG:{authority[1]}"

        file_code, length_words = struct.unpack(
            ">i20xI72x", _read_exactly(shp, _HEADER_BYTES)
        )
        if file_code != _FILE_CODE:
            raise UnreadableFileError("not a Shapefile")
        num_records, header_size, row_size = struct.unpack(
            "<4xIHH20x", _read_exactly(dbf, 32)
        )
        fields = _parse_fields(_read_exactly(dbf, header_size - 32), encoding)
        file.types = {field.name: field.value_type for field in fields}
        file.columns = dict.fromkeys(file.types)

        record_range = file.share_of(num_records)
        if record_range.start:
            dbf.seek(header_size + record_range.start * row_size)
            _seek_to_record(file, shp, record_range.start)
        for values in _read_records(dbf, len(record_range), row_size, fields, encoding):
            record = _read_next_record(shp)
            if values is None:
                yield None
            else:
                yield Feature(
                    values, _shape(record) if file.with_geometry else NO_SHAPE
                )
        if record_range.stop == num_records and shp.tell() != 2 * length_words:
            raise UnreadableFileError("shapes and attribute rows differ in number")
