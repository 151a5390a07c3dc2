"""Build a GeoPackage (OGC 12-128) with one feature table from separately encoded fragments."""

from __future__ import annotations

import sqlite3
import struct
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import closing
from functools import cache

import numpy as np
import pyarrow as pa

from tarline.functions.geometry import WGS84
from tarline.sources.geopackage import IMPLIED, sql_name
from tarline.sources.road_file import BOOLEAN, INTEGER, REAL, TEXT

UNDEFINED_SRS = -1
CUSTOM_SRS = 100_000

_ARROW_TYPES = {
    INTEGER: pa.int64(),
    REAL: pa.float64(),
    BOOLEAN: pa.bool_(),
    TEXT: pa.string(),
}
_TEXT_PARSERS = {INTEGER: int, REAL: float, BOOLEAN: ("false", "true").index}

# Definitions of WGS 84 and ETRS89, for sources that give only the EPSG code.
_SRS_DEFINITIONS = {
    4326: (
        'GEOGCS["WGS 84",DATUM["WGS_1984",SPHEROID["WGS 84",6378137,298.257223563]],'
        'PRIMEM["Greenwich",0],UNIT["degree",0.0174532925199433],AUTHORITY["EPSG","4326"]]'
    ),
    4258: (
        'GEOGCS["ETRS89",DATUM["European_Terrestrial_Reference_System_1989",'
        'SPHEROID["GRS 1980",6378137,298.257222101]],'
        'PRIMEM["Greenwich",0],UNIT["degree",0.0174532925199433],AUTHORITY["EPSG","4258"]]'
    ),
}

# The tables, SRS entries and file header fields that the standard requires in every GeoPackage.
_REQUIRED_TABLES_SQL = """
    BEGIN;
    PRAGMA application_id = 0x47504B47;
    PRAGMA user_version = 10200;
    CREATE TABLE gpkg_spatial_ref_sys (
        srs_name TEXT NOT NULL, srs_id INTEGER PRIMARY KEY, organization TEXT NOT NULL,
        organization_coordsys_id INTEGER NOT NULL, definition TEXT NOT NULL, description TEXT);
    CREATE TABLE gpkg_contents (
        table_name TEXT NOT NULL PRIMARY KEY, data_type TEXT NOT NULL, identifier TEXT UNIQUE,
        description TEXT DEFAULT '',
        last_change DATETIME NOT NULL DEFAULT (strftime('%Y-%m-%dT%H:%M:%fZ','now')),
        min_x DOUBLE, min_y DOUBLE, max_x DOUBLE, max_y DOUBLE,
        srs_id INTEGER REFERENCES gpkg_spatial_ref_sys (srs_id));
    CREATE TABLE gpkg_geometry_columns (
        table_name TEXT NOT NULL UNIQUE REFERENCES gpkg_contents (table_name),
        column_name TEXT NOT NULL, geometry_type_name TEXT NOT NULL,
        srs_id INTEGER NOT NULL REFERENCES gpkg_spatial_ref_sys (srs_id),
        z TINYINT NOT NULL, m TINYINT NOT NULL, PRIMARY KEY (table_name, column_name));
    INSERT INTO gpkg_spatial_ref_sys VALUES
        ('Undefined Cartesian SRS', -1, 'NONE', -1, 'undefined', NULL),
        ('Undefined geographic SRS', 0, 'NONE', 0, 'undefined', NULL);
    COMMIT;
"""


def _deduplicate_column_names(names: Sequence[str]) -> list[str]:
    """Suffix duplicate column names. SQLite ignores case, so ``Name`` collides with ``name``."""
    input_names = {name.lower() for name in names}
    used_names = {}
    for name in names:
        if name.lower() in used_names:
            while name.lower() in input_names or name.lower() in used_names:
                name += "_1"
        used_names[name.lower()] = name
    return list(used_names.values())


def _to_sql_type(dtype: pa.DataType) -> str:
    if pa.types.is_boolean(dtype):
        return "BOOLEAN"
    if pa.types.is_integer(dtype):
        return "INTEGER"
    return "REAL" if pa.types.is_floating(dtype) else "TEXT"


def _encode_geometries(batch: pa.RecordBatch, srs: int) -> Iterator[bytes | None]:
    """Yield each row's header and WKB, copying coordinates directly from the Arrow buffer."""
    lines = batch["lines"]
    line_offsets = lines.offsets.to_numpy().tolist()
    point_offsets = lines.values.offsets.to_numpy()
    coord_offsets = lines.values.values.offsets.to_numpy()
    coords = lines.values.values.values.to_numpy().astype("<f8", copy=False)
    for geom_type, first, stop in zip(
        batch["geometry_type"].to_pylist(), line_offsets, line_offsets[1:]
    ):
        if geom_type is None:
            yield None
            continue
        parts, z_code = [], 0
        for line in range(first, stop):
            start = point_offsets[line]
            end = point_offsets[line + 1]
            values = coords[coord_offsets[start] : coord_offsets[end]]
            z_code = 1000 if len(values) > 2 * (end - start) else 0
            parts += [struct.pack("<BII", 1, z_code + 2, end - start), values.tobytes()]
        if geom_type == "MultiLineString":
            parts.insert(0, struct.pack("<BII", 1, z_code + 5, stop - first))
        flags = 0b00001 if stop > first else 0b10001
        yield (
            struct.pack("<2sBBi", b"GP", 0, flags, srs)
            + (b"".join(parts) or struct.pack("<BII", 1, 2, 0))
        )


def _compute_bounds(lines: pa.Array) -> list[tuple[float, float]]:
    points = lines.flatten().flatten()
    if len(points) == 0:
        return []
    offsets = points.offsets.to_numpy()[:-1]
    coords = points.values.to_numpy()
    xs, ys = coords[offsets], coords[offsets + 1]
    return [(xs.min(), ys.min()), (xs.max(), ys.max())]


def _values(column: pa.Array) -> Sequence:
    return (
        column.to_numpy(zero_copy_only=False)
        if pa.types.is_string(column.type)
        else column.to_pylist()
    )


def _parse_extra_values(
    texts: pa.Array, column_types: Sequence[str]
) -> Iterator[Sequence]:
    """Yield the typed values of each extra column, parsed from a list of strings per road."""
    table = (
        texts.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(texts), len(column_types))
    )
    for column, column_type in zip(table.T.tolist(), column_types):
        parse = _TEXT_PARSERS.get(column_type)
        yield (
            [None if text is None else parse(text) for text in column]
            if parse
            else column
        )


def srs_id(crs: str | None, is_defined: bool) -> int:
    """Return the GeoPackage SRS ID: the EPSG code if any, else the custom or undefined ID."""
    return (
        int(crs.partition(":")[2])
        if crs
        else CUSTOM_SRS if is_defined else UNDEFINED_SRS
    )


def _register_srs(
    database: sqlite3.Connection, crs: str | None, definition: str | None
) -> int:
    srs = srs_id(crs, definition is not None)
    if crs or definition:
        wkt = definition or _SRS_DEFINITIONS.get(srs, "undefined")
        identifiers = (crs, srs, "EPSG") if crs else ("Custom SRS", srs, "NONE")
        database.execute(
            "INSERT OR REPLACE INTO gpkg_spatial_ref_sys VALUES (?, ?, ?, ?, ?, ?)",
            [*identifiers, srs, wkt, None if definition else IMPLIED],
        )
    return srs


def pack(roads: pa.RecordBatch, srs: int, extra_columns: Mapping[str, str]) -> bytes:
    """Serialize roads as a small SQLite database holding their feature rows and bounding box.

    ``roads`` has ``geometry_type``, ``lines``, optional fixed ``attributes``, and ``extra_values``:
    the string values of ``extra_columns``, which maps column names to types.
    """
    fields, columns = [], []
    if "attributes" in roads.schema.names:
        fields, columns = roads["attributes"].type.names, roads["attributes"].flatten()
    extra_types = list(extra_columns.values())
    types = [column.type for column in columns] + [
        _ARROW_TYPES[dtype] for dtype in extra_types
    ]
    extras = (
        _parse_extra_values(roads["extra_values"], extra_types) if extra_types else ()
    )
    *names, row_id, geometry = _deduplicate_column_names(
        [*fields, *extra_columns, "fid", "geom"]
    )
    column_defs = [
        f"{sql_name(row_id)} INTEGER PRIMARY KEY NOT NULL",
        f"{sql_name(geometry)} GEOMETRY",
        *(
            f"{sql_name(name)} {_to_sql_type(dtype)}"
            for name, dtype in zip(names, types)
        ),
    ]
    rows = zip(_encode_geometries(roads, srs), *map(_values, columns), *extras)
    with closing(sqlite3.connect(":memory:")) as database:
        database.execute(f"CREATE TABLE features ({', '.join(column_defs)})")
        database.execute("CREATE TABLE corners (x, y)")
        database.executemany(
            f"INSERT INTO features VALUES (NULL, ?{', ?' * len(names)})", rows
        )
        database.executemany(
            "INSERT INTO corners VALUES (?, ?)", _compute_bounds(roads["lines"])
        )
        database.commit()
        return database.serialize()


def _copy_fragments(
    database: sqlite3.Connection, fragments: Iterable[bytes], name: str
) -> tuple[str, list]:
    """Copy fragments into the feature table in SQLite; return its geometry column and extent."""
    database.execute("ATTACH ':memory:' AS fragment")
    table = f"main.{sql_name(name)}"
    columns = []
    corners = []
    for fragment in fragments:
        database.deserialize(fragment, name="fragment")
        if not columns:
            schema = dict(
                database.execute("SELECT name, sql FROM fragment.sqlite_master")
            )
            database.execute(schema["features"].replace("features", table, 1))
            table_info = database.execute("PRAGMA fragment.table_info(features)")
            columns = [
                column for _, column, *_, is_row_id in table_info if not is_row_id
            ]
        select_list = ", ".join(map(sql_name, columns))
        database.execute(
            f"INSERT INTO {table} SELECT NULL, {select_list} FROM fragment.features"
        )
        corners += database.execute("SELECT x, y FROM fragment.corners")
    extent = (
        [*np.min(corners, axis=0), *np.max(corners, axis=0)] if corners else [None] * 4
    )
    return columns[0], extent


@cache
def _build_template() -> bytes:
    """Serialize an empty GeoPackage with the required tables and SRS entries."""
    with closing(sqlite3.connect(":memory:", autocommit=True)) as database:
        database.executescript(_REQUIRED_TABLES_SQL)
        _register_srs(database, WGS84, None)
        return database.serialize()


def _populate_database(
    database: sqlite3.Connection,
    fragments: Iterable[bytes],
    name: str,
    crs: str | None,
    crs_definition: str | None,
) -> None:
    database.executescript("PRAGMA journal_mode = OFF; PRAGMA synchronous = OFF")
    srs = _register_srs(database, crs, crs_definition)
    geometry, extent = _copy_fragments(database, fragments, name)
    database.execute(
        "INSERT INTO gpkg_contents"
        " (table_name, data_type, identifier, min_x, min_y, max_x, max_y, srs_id)"
        " VALUES (?, 'features', ?, ?, ?, ?, ?, ?)",
        [name, name, *extent, srs],
    )
    database.execute(
        "INSERT INTO gpkg_geometry_columns VALUES (?, ?, 'GEOMETRY', ?, 2, 0)",
        [name, geometry, srs],
    )


def write_geopackage(
    fragments: Iterable[bytes],
    path: str,
    name: str,
    crs: str | None,
    crs_definition: str | None,
) -> None:
    """Write one or more fragments to a new GeoPackage. ``path`` must be on a mounted filesystem."""
    with open(path, "xb") as stream:
        stream.write(_build_template())
    with closing(sqlite3.connect(path, autocommit=True)) as database:
        _populate_database(database, fragments, name, crs, crs_definition)


def build_in_memory(
    fragment: bytes, name: str, crs: str | None, crs_definition: str | None
) -> bytes:
    """Build a GeoPackage from a single fragment in memory, without a temporary file."""
    with closing(sqlite3.connect(":memory:", autocommit=True)) as database:
        database.deserialize(_build_template())
        _populate_database(database, [fragment], name, crs, crs_definition)
        return database.serialize()
