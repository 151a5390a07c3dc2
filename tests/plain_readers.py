"""Pure-Python, whole-file reference readers used to validate the distributed readers.

Each format reader returns the CRS, the columns and a list of (position, attributes, lines), or
raises if the file is malformed.
"""

from __future__ import annotations

import io
import json
import re
import sqlite3
import struct
import zipfile
from contextlib import closing
from itertools import batched
from xml.etree import ElementTree

DECODE_ERRORS = (
    ValueError,
    KeyError,
    TypeError,
    AssertionError,
    struct.error,
    sqlite3.Error,
    ElementTree.ParseError,
    zipfile.BadZipFile,
)


def unzip(content: bytes | None) -> dict[str, bytes] | None:
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as archive:
            return {
                entry.filename: archive.read(entry)
                for entry in archive.infolist()
                if not entry.is_dir()
            }
    except zipfile.BadZipFile:
        return None


def _read_geojson(content: bytes) -> tuple:
    collection = json.loads(content)
    features = []
    for position, feature in enumerate(collection["features"]):
        geometry = feature["geometry"] or {}
        lines_by_type = {
            "LineString": [geometry.get("coordinates")],
            "MultiLineString": geometry.get("coordinates"),
        }
        features.append(
            (
                position,
                feature["properties"] or {},
                lines_by_type.get(geometry.get("type"), []),
            )
        )
    crs_code = (
        collection.get("crs", {})
        .get("properties", {})
        .get("name", "CRS84")
        .split(":")[-1]
    )
    return (
        "EPSG:" + crs_code.replace("CRS84", "4326"),
        {name for _, attributes, _ in features for name in attributes},
        features,
    )


def _read_wkb_lines(stream: io.BytesIO) -> list:
    byte_order = "<" if stream.read(1) == b"\1" else ">"
    geometry_type, count = struct.unpack(byte_order + "2I", stream.read(8))
    if geometry_type % 1000 == 5:
        return [points for _ in range(count) for points in _read_wkb_lines(stream)]
    dimensions = 3 if geometry_type > 1000 else 2
    return (
        [
            [
                struct.unpack(f"{byte_order}{dimensions}d", stream.read(8 * dimensions))
                for _ in range(count)
            ]
        ]
        if geometry_type % 1000 == 2
        else []
    )


def _read_geopackage(content: bytes) -> tuple:
    assert content
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.deserialize(content)
        assert connection.execute("PRAGMA integrity_check").fetchone() == ("ok",)
        first_table_sql = """SELECT min(table_name), column_name, organization, organization_coordsys_id
            FROM gpkg_geometry_columns JOIN gpkg_spatial_ref_sys USING (srs_id)"""
        table, geometry_column, organization, crs_code = connection.execute(
            first_table_sql
        ).fetchone()
        cursor = connection.execute(f'SELECT * FROM "{table}" ORDER BY 1')
        column_names = [entry[0] for entry in cursor.description][1:]
        features = []
        for position, row in enumerate(cursor):
            attributes = dict(zip(column_names, row[1:]))
            blob = attributes.pop(geometry_column)
            wkb_offset = blob and {0: 8, 1: 40, 2: 56}[blob[3] // 2 % 8]
            features.append(
                (
                    position,
                    attributes,
                    _read_wkb_lines(io.BytesIO(blob[wkb_offset:])) if blob else [],
                )
            )
    return (
        f"EPSG:{crs_code}" if organization.upper() == "EPSG" else None,
        [name for name in column_names if name != geometry_column],
        features,
    )


def _read_kml(content: bytes) -> tuple:
    features = []
    for position, placemark in enumerate(
        ElementTree.fromstring(content).findall(".//{*}Placemark")
    ):
        attributes = {"name": name.text or "" for name in placemark.findall("{*}name")}
        attributes |= {
            data.attrib["name"]: data.text or ""
            for data in placemark.findall(".//{*}SimpleData")
        }
        coordinate_strings = [
            entry.text or ""
            for entry in placemark.findall(".//{*}LineString/{*}coordinates")
        ]
        features.append(
            (
                position,
                attributes,
                [
                    [point.split(",") for point in text.split()]
                    for text in coordinate_strings
                ],
            )
        )
    return "EPSG:4326", [], features


def _read_shapefile(components: dict[str, bytes]) -> tuple:
    shp, dbf = components["shp"], components["dbf"]
    record_count, header_size, record_size = struct.unpack("<IHH", dbf[4:12])
    assert (
        len(shp) == 2 * int.from_bytes(shp[24:28])
        and len(dbf) >= header_size + record_count * record_size
    )
    fields = [
        (
            dbf[offset : offset + 11].rstrip(b"\0").decode(),
            dbf[offset + 11],
            dbf[offset + 16],
        )
        for offset in range(32, header_size - 1, 32)
    ]
    shp_stream, features = io.BytesIO(shp[100:]), []
    for position in range(record_count):
        shp_record, dbf_record = (
            shp_stream.read(2 * int.from_bytes(shp_stream.read(8)[4:])),
            io.BytesIO(dbf[header_size + position * record_size :][:record_size]),
        )
        if dbf_record.read(1) == b"*":
            continue
        attributes, lines = {}, []
        for name, field_type, field_size in fields:
            text = dbf_record.read(field_size).decode(
                components.get("cpg", b"utf-8").decode()
            )
            attributes[name] = (
                text.rstrip(" ") if field_type == ord("C") else text.strip()
            ) or None
        if shp_record[0] in (3, 13):
            line_count, point_count = struct.unpack("<2i", shp_record[36:44])
            part_offsets = [
                *struct.unpack_from(f"<{line_count}i", shp_record, 44),
                point_count,
            ]
            coordinates = [
                value
                for (value,) in struct.iter_unpack(
                    "<d", shp_record[44 + 4 * line_count :]
                )
            ]
            vertices = list(batched(coordinates[: 2 * point_count], 2))
            if shp_record[0] == 13:
                vertices = [
                    (*xy, z)
                    for xy, z in zip(vertices, coordinates[2 * point_count + 2 :])
                ]
            lines = [
                vertices[start:end]
                for start, end in zip(part_offsets, part_offsets[1:])
            ]
        features.append((position, attributes, lines))
    epsg_codes = re.findall(
        rb'AUTHORITY\["EPSG","(\d+)"\]\]$', components.get("prj", b"")
    )
    return (
        f"EPSG:{epsg_codes[0].decode()}" if epsg_codes else None,
        [name for name, _, _ in fields],
        features,
    )


def read(file_name: str, files: dict[str, bytes]) -> tuple | None:
    """Read ``file_name`` from ``files``, dropping empty lines and casting coordinates to float.

    Return None if the file is malformed.
    """
    stem, _, extension = file_name.rpartition(".")
    try:
        if extension == "zip":
            (member,) = members = unzip(files[file_name])
            return read(member, members)
        if extension.lower() == "shp":
            crs, columns, features = _read_shapefile(
                {
                    name[-3:].lower(): data
                    for name, data in files.items()
                    if name[:-4] == stem
                }
            )
        else:
            crs, columns, features = {
                "geojson": _read_geojson,
                "gpkg": _read_geopackage,
                "kml": _read_kml,
            }[extension.lower()](files[file_name])
    except DECODE_ERRORS:
        return None
    return (
        crs,
        columns,
        [
            (
                position,
                attributes,
                [
                    [tuple(map(float, point)) for point in points]
                    for points in lines
                    if points
                ],
            )
            for position, attributes, lines in features
        ],
    )


def parse_wkt_lines(wkt: str | None) -> list:
    """Parse WKT into a list of coordinate tuples per line. Assumes well-formed input."""
    return [
        [tuple(map(float, point.split())) for point in part.split(",")]
        for part in re.findall(r"\(([^()]+)\)", wkt or "")
    ]
