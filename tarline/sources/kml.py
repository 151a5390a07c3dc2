"""Streaming reader for KML Placemarks.

Spark's XML source cannot detect truncated files or preserve Placemark order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from xml.etree import ElementTree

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
    parse_line_shape,
)

FEATURE_START = re.compile(rb"(<)(?:[\w.-]+:)?Placemark[\s>]")

_OTHER_GEOMETRIES = {"Point", "Polygon", "LinearRing", "Model", "Track"}
# Numeric and boolean KML field types. All other types default to TEXT.
_FIELD_TYPES = {
    **dict.fromkeys(["int", "uint", "short", "ushort"], INTEGER),
    **dict.fromkeys(["float", "double"], REAL),
    "bool": BOOLEAN,
}
_SPACED_COMMA = re.compile(r"\s+,\s*|,\s+")


def _shape(placemark: ElementTree.Element) -> Shape:
    raw_lines = [
        line.findtext("coordinates", "") for line in placemark.iter("LineString")
    ]
    is_multi = len(raw_lines) > 1 or placemark.find("MultiGeometry") is not None
    if not raw_lines and any(
        element.tag in _OTHER_GEOMETRIES for element in placemark.iter()
    ):
        return OTHER_SHAPE
    lines = [
        [point.split(",") for point in _SPACED_COMMA.sub(",", text).split()]
        for text in raw_lines
    ]
    return (
        parse_line_shape(lines, multi=is_multi) if raw_lines or is_multi else NO_SHAPE
    )


def _parse_attributes(placemark: ElementTree.Element) -> dict[str, str]:
    name = placemark.findtext("name")
    attributes = {
        data.get("name", ""): data.text or "" for data in placemark.iter("SimpleData")
    }
    return attributes if name is None else {"name": name, **attributes}


def read(file: RoadFile) -> Iterator[Feature]:
    """Yield a feature for each Placemark in file order, regardless of depth or namespace."""
    file.crs = "EPSG:4326"
    ancestors = []
    with file.open() as stream:
        for event, element in ElementTree.iterparse(stream, ("start", "end")):
            if event == "start":
                ancestors.append(element)
                continue
            ancestors.pop()
            element.tag = element.tag.rpartition("}")[2]
            if element.tag == "SimpleField":
                file.columns[element.get("name", "")] = None
                file.types[element.get("name", "")] = _FIELD_TYPES.get(
                    element.get("type"), TEXT
                )
            elif element.tag == "Placemark":
                yield Feature(
                    _parse_attributes(element),
                    _shape(element) if file.with_geometry else NO_SHAPE,
                )
                if ancestors:
                    ancestors[-1].remove(element)
