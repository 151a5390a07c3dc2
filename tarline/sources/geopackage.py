"""Read a rowid range from a GeoPackage feature table (OGC 12-128)."""

from __future__ import annotations

import sqlite3
import struct
from collections.abc import Iterator
from contextlib import closing
from pathlib import Path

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

SIGNATURE = b"SQLite format 3\0"
MAX_UNMOUNTED_BYTES = 128 * 2**20
# Description that marks a CRS whose definition was derived from its code alone.
IMPLIED = "Standard definition of the code"

_ENVELOPE_BYTES = (0, 32, 48, 48, 64)
_WKB_TYPES = {2: "LineString", 5: "MultiLineString"}
# Numeric and boolean GeoPackage column types. Text, date/time and blob types default to TEXT.
_COLUMN_TYPES = {
    **dict.fromkeys(
        ["TINYINT", "SMALLINT", "MEDIUMINT", "INT", "INTEGER", "BIGINT"], INTEGER
    ),
    **dict.fromkeys(["FLOAT", "DOUBLE", "REAL"], REAL),
    "BOOLEAN": BOOLEAN,
}
_FEATURE_TABLE = """
    SELECT c.table_name, g.column_name, g.srs_id,
           CASE WHEN upper(s.organization) = 'EPSG' THEN 'EPSG:' || s.organization_coordsys_id END
    FROM gpkg_contents c
    JOIN gpkg_geometry_columns g ON g.table_name = c.table_name
    LEFT JOIN gpkg_spatial_ref_sys s ON s.srs_id = g.srs_id
    WHERE c.data_type = 'features'
    ORDER BY c.table_name
"""


def sql_name(name: str) -> str:
    """Quote a table or column name for SQLite."""
    return '"' + name.replace('"', '""') + '"'


def _connect(file: RoadFile) -> sqlite3.Connection:
    """Open a mounted file in place, or load an unmounted file into memory if it is small enough."""
    if file.mounted_path:
        path = Path(file.mounted_path)
        size = path.stat().st_size
        database = sqlite3.connect(f"{path.as_uri()}?mode=ro&immutable=1", uri=True)
    else:
        with file.open() as stream:
            buffer = bytearray()
            while len(buffer) <= MAX_UNMOUNTED_BYTES and (chunk := stream.read(2**20)):
                buffer += chunk
        if (size := len(buffer)) > MAX_UNMOUNTED_BYTES:
            raise OSError(
                f"{file.name} is too large to read from memory. Put it, or spark.checkpoint.dir,"
                " in a folder that all executors have mounted."
            )
        # Disable write-ahead logging in the header; in-memory databases do not support it.
        buffer[18:20] = b"\1\1"
        database = sqlite3.connect(":memory:")
        database.deserialize(buffer)
    if size % 512:
        database.close()
        raise UnreadableFileError("the file ends inside a page")
    return database


def _parse_wkb_header(blob: bytes, offset: int) -> tuple[str, int, bool, int, int]:
    """Parse an ISO or extended WKB header into (byte order, type, has Z, dimensions, count)."""
    byte_order = "<" if blob[offset] else ">"
    type_code, count = struct.unpack_from(byte_order + "II", blob, offset + 1)
    zm_flags, wkb_type = divmod(type_code & 0xFFFF, 1000)
    has_z = bool(zm_flags & 1 or type_code >> 31)
    has_m = bool(zm_flags & 2 or type_code >> 30 & 1)
    return byte_order, wkb_type, has_z, 2 + has_z + has_m, count


def _shape(blob: bytes | None) -> Shape:
    if blob is None:
        return NO_SHAPE
    try:
        offset = 8 + _ENVELOPE_BYTES[blob[3] >> 1 & 7]
        _, wkb_type, _, _, count = _parse_wkb_header(blob, offset)
        if blob[:2] != b"GP" or wkb_type not in _WKB_TYPES:
            return OTHER_SHAPE
        offset, line_count = (offset, 1) if wkb_type == 2 else (offset + 9, count)
        lines = []
        for _ in range(line_count):
            byte_order, _, has_z, dimensions, count = _parse_wkb_header(blob, offset)
            points = np.ndarray(
                (count, dimensions), byte_order + "f8", blob, offset + 9
            )
            offset += 9 + points.nbytes
            if count:
                lines.append(points[:, : 2 + has_z].tolist())
        return _WKB_TYPES[wkb_type], lines
    except (IndexError, TypeError, ValueError, struct.error):
        return OTHER_SHAPE


def _read_crs_definition(database: sqlite3.Connection, srs_id: int) -> str | None:
    cursor = database.execute(
        "SELECT * FROM gpkg_spatial_ref_sys WHERE srs_id = ?", [srs_id]
    )
    srs_row = dict(
        zip((name for name, *_ in cursor.description), cursor.fetchone() or ())
    )
    wkt = str(srs_row.get("definition") or "").strip()
    return (
        None
        if wkt in ("", "undefined") or srs_row.get("description") == IMPLIED
        else wkt
    )


def _read_features(database: sqlite3.Connection, file: RoadFile) -> Iterator[Feature]:
    table_metadata = database.execute(_FEATURE_TABLE).fetchone()
    if table_metadata is None:
        raise UnreadableFileError("no feature table is registered")
    table, geometry_column, srs_id, file.crs = table_metadata
    file.crs_definition = _read_crs_definition(database, srs_id)
    schema = database.execute(
        "SELECT name, upper(type), pk FROM pragma_table_info(?)", [table]
    )
    file.types = {
        name: _COLUMN_TYPES.get(sql_type, TEXT)
        for name, sql_type, is_pk in schema
        if not (is_pk and sql_type == "INTEGER")
        and name.lower() != geometry_column.lower()
    }
    columns, file.columns = list(file.types), dict.fromkeys(file.types)

    quoted_table = sql_name(table)
    bounds_query = f"SELECT (SELECT min(rowid) FROM {quoted_table}), (SELECT max(rowid) FROM {quoted_table})"
    min_rowid, max_rowid = database.execute(bounds_query).fetchone()
    if min_rowid is None:
        return
    offsets = file.share_of(max_rowid - min_rowid + 1)
    select_list = ", ".join(map(sql_name, [*columns, geometry_column]))
    query = f"SELECT {select_list} FROM {quoted_table} WHERE rowid BETWEEN ? AND ? ORDER BY rowid"
    for row in database.execute(
        query, [min_rowid + offsets.start, min_rowid + offsets.stop - 1]
    ):
        yield Feature(
            dict(zip(columns, row)), _shape(row[-1]) if file.with_geometry else NO_SHAPE
        )


def read(file: RoadFile) -> Iterator[Feature]:
    """Yield features in rowid order from the feature table whose name sorts first."""
    try:
        with closing(_connect(file)) as database:
            yield from _read_features(database, file)
    except sqlite3.Error as error:
        if getattr(error, "sqlite_errorname", "").startswith(
            ("SQLITE_IOERR", "SQLITE_CANTOPEN")
        ):
            raise OSError(f"Cannot reach {file.name}") from error
        raise UnreadableFileError(str(error)) from error
