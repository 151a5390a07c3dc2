"""Build sample road files directly from the format specifications, independently of the library.

A feature is an (attributes, lines) tuple. ``lines`` may also be None for a null geometry or
``POINT`` for a point geometry.
"""

from __future__ import annotations

import io
import json
import sqlite3
import struct
import warnings
import zipfile
from collections.abc import Iterable
from contextlib import closing
from itertools import accumulate
from xml.sax.saxutils import escape

POINT = "point"
WGS84_PRJ = b'GEOGCS["WGS 84",DATUM["WGS_1984",AUTHORITY["EPSG","6326"]],AUTHORITY["EPSG","4326"]]'


def zipped(members: dict[str, bytes] | Iterable[tuple[str, bytes]]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive, warnings.catch_warnings(
        action="ignore"
    ):
        for name, data in members.items() if isinstance(members, dict) else members:
            archive.writestr(name, data)
    return buffer.getvalue()


def geojson(features: list[tuple], indent: int | None = None, **members) -> bytes:
    def build_geometry(lines):
        if lines is None:
            return None
        if lines == POINT:
            return {"type": "Point", "coordinates": [1, 2]}
        if len(lines) > 1:
            return {"type": "MultiLineString", "coordinates": lines}
        return {"type": "LineString", "coordinates": lines[0] if lines else []}

    entries = [
        {"type": "Feature", "properties": attributes, "geometry": build_geometry(lines)}
        for attributes, lines in features
    ]
    collection = {"type": "FeatureCollection", "features": entries, **members}
    return json.dumps(collection, indent=indent, ensure_ascii=False).encode()


def placemark(attributes: dict, lines) -> str:
    escaped = {
        key: escape(str(value))
        for key, value in attributes.items()
        if value is not None
    }
    name = f"<name>{escaped.pop('name')}</name>" if "name" in escaped else ""
    data = "".join(
        f'<SimpleData name="{key}">{text}</SimpleData>' for key, text in escaped.items()
    )
    if lines == POINT:
        geometry = "<Point><coordinates>1,2</coordinates></Point>"
    else:
        coordinate_strings = [
            " ".join(",".join(map(str, point)) for point in points)
            for points in ([[]] if lines == [] else lines or [])
        ]
        geometry = "".join(
            f"<LineString><coordinates>{text}</coordinates></LineString>"
            for text in coordinate_strings
        )
        geometry = (
            f"<MultiGeometry>{geometry}</MultiGeometry>"
            if len(coordinate_strings) > 1
            else geometry
        )
    return (
        f"<Placemark>{name}<ExtendedData><SchemaData>{data}</SchemaData></ExtendedData>"
        + geometry
        + "</Placemark>\n"
    )


def kml(features: list[tuple]) -> bytes:
    body = "".join(placemark(*feature) for feature in features)
    return (
        f'<kml xmlns="urn:example:kml"><Document><Folder><name>all</name>{body}'.encode()
        + b"</Folder></Document></kml>"
    )


def _geopackage_blob(lines, order: str) -> bytes | None:
    if lines is None:
        return None
    little_endian = int(order == "<")
    header = (
        b"GP\0"
        + bytes([2 + little_endian])
        + struct.pack(order + "i4d", 4326, 0, 0, 0, 0)
    )
    if lines == POINT:
        return header + struct.pack(order + "BI2d", little_endian, 1, 1, 2)
    z_type_offset = 1000 if lines and len(lines[0][0]) == 3 else 0
    parts = [
        struct.pack(order + "BII", little_endian, z_type_offset + 2, len(points))
        + b"".join(struct.pack(f"{order}{len(point)}d", *point) for point in points)
        for points in lines or [[]]
    ]
    multiline_header = (
        struct.pack(order + "BII", little_endian, z_type_offset + 5, len(parts))
        if len(parts) > 1
        else b""
    )
    return header + multiline_header + b"".join(parts)


def geopackage(
    features: list[tuple],
    columns: list[str] | None = None,
    order: str = "<",
    epsg: int | None = 4326,
    types: dict[str, str] | None = None,
) -> bytes:
    columns = columns or list(features[0][0])
    column_definitions = ", ".join(
        f'"{name}" {(types or {}).get(name, "")}' for name in columns
    )
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.executescript(f"""
            CREATE TABLE gpkg_spatial_ref_sys (srs_id, organization, organization_coordsys_id);
            CREATE TABLE gpkg_contents (table_name, data_type);
            CREATE TABLE gpkg_geometry_columns (table_name, column_name, srs_id);
            INSERT INTO gpkg_spatial_ref_sys VALUES
                (7, '{"epsg" if epsg else "NONE"}', {epsg or 0});
            INSERT INTO gpkg_contents VALUES
                ('zebra', 'features'), ('a', 'tiles'), ('my roads', 'features');
            INSERT INTO gpkg_geometry_columns VALUES ('zebra', 'g', 7), ('my roads', 'shape', 7);
            CREATE TABLE zebra (id INTEGER PRIMARY KEY, g);
            CREATE TABLE "my roads" (id INTEGER PRIMARY KEY, shape, {column_definitions});
        """)
        for index, (attributes, lines) in reversed(list(enumerate(features))):
            row = [
                5 + 3 * index,
                _geopackage_blob(lines, order),
                *map(attributes.get, columns),
            ]
            connection.execute(
                f'INSERT INTO "my roads" VALUES ({", ".join("?" * len(row))})', row
            )
        connection.commit()
        return connection.serialize()


def _shape_record(lines) -> bytes:
    if lines is None:
        return struct.pack("<i", 0)
    if lines == POINT:
        return struct.pack("<i2d", 1, 1, 2)
    points = [point for part in lines for point in part]
    part_offsets = list(accumulate(map(len, lines), initial=0))[:-1]
    has_z = bool(points) and len(points[0]) == 3
    record = struct.pack(
        f"<i32x{2 + len(lines)}i",
        13 if has_z else 3,
        len(lines),
        len(points),
        *part_offsets,
    )
    record += b"".join(struct.pack("<2d", *point[:2]) for point in points)
    return record + (
        bytes(16) + b"".join(struct.pack("<d", point[2]) for point in points)
        if has_z
        else b""
    )


def shapefile(
    stem: str,
    features: list[tuple],
    deleted: Iterable[int] = (),
    encoding: str = "UTF-8",
) -> dict[str, bytes]:
    shp_body, shx_body = b"", b""
    for record_number, (_, lines) in enumerate(features, 1):
        record = _shape_record(lines)
        shx_body += struct.pack(">2i", 50 + len(shp_body) // 2, len(record) // 2)
        shp_body += struct.pack(">2i", record_number, len(record) // 2) + record

    field_width = 40
    numeric_flags = {
        name: isinstance(value, int) for name, value in features[0][0].items()
    }
    dbf = struct.pack(
        "<B3xIHH20x",
        3,
        len(features),
        33 + 32 * len(numeric_flags),
        1 + field_width * len(numeric_flags),
    )
    for name, is_numeric in numeric_flags.items():
        dbf += struct.pack(
            "<10sxc4xB15x", name.encode(), b"N" if is_numeric else b"C", field_width
        )
    dbf += b"\r"
    for position, (attributes, _) in enumerate(features):
        dbf += b"*" if position in deleted else b" "
        for name, is_numeric in numeric_flags.items():
            text = (
                b""
                if attributes[name] is None
                else str(attributes[name]).encode(encoding)
            )
            dbf += text.rjust(field_width) if is_numeric else text.ljust(field_width)

    def prepend_header(body: bytes) -> bytes:
        return (
            struct.pack(">i20xi", 9994, 50 + len(body) // 2)
            + struct.pack("<2i64x", 1000, 3)
            + body
        )

    components = {
        "shp": prepend_header(shp_body),
        "shx": prepend_header(shx_body),
        "dbf": dbf + b"\x1a",
        "prj": WGS84_PRJ,
        "cpg": encoding.encode(),
    }
    return {f"{stem}.{extension}": data for extension, data in components.items()}


def export_files(
    country: str, file_format: str, features: list[tuple]
) -> dict[str, bytes]:
    """Build one country's export and return its file contents keyed by file name."""
    stem = f"export_{country}_roads_lines_{file_format}"
    if file_format == "shp":
        return shapefile(stem, features)
    return {
        f"{stem}.{file_format}": {
            "geojson": geojson,
            "gpkg": geopackage,
            "kml": kml,
        }[
            file_format
        ](features)
    }
