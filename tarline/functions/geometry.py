"""Column expressions for road geometries stored as WKT.

A *valid line* is a well-formed, non-empty LINESTRING or MULTILINESTRING, with any casing and
whitespace, whose parts all have at least two points of the same dimension (2D or 3D). Functions
with a ``line`` parameter require a valid line; check with ``is_valid_line_wkt`` first. Functions
with a ``wkt`` parameter accept any string.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WGS84 = "EPSG:4326"
LINE_TYPES = ("LineString", "MultiLineString")
PUBLISHED_DECIMALS = 6

# Possessive quantifiers let a line of any length be validated in a single pass without
# recursion. Exponents are capped at 299 to stay below the range where a double overflows.
_NUMBER = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE](?:-\d++|\+?+0*[12]?\d{1,2}(?!\d)))?+"


def _build_wkt_pattern(dimensions: int, dimension_tag: str) -> str:
    point = r"\s++".join([_NUMBER] * dimensions)
    line = rf"\(\s*+{point}(?:\s*+,\s*+{point})++\s*+\)"
    lines = rf"\(\s*+{line}(?:\s*+,\s*+{line})*+\s*+\)"
    return rf"LINESTRING\s*+{dimension_tag}{line}|MULTILINESTRING\s*+{dimension_tag}{lines}"


# Fast path for nearly all roads: a 2D LINESTRING with single spaces and valid JSON numbers.
# This format is parsed with plain string functions, which are several times faster.
_SIMPLE_POINT = " ".join([r"-?+(?:0|[1-9]\d{0,9}+)(?:\.\d++)?+"] * 2)
_SIMPLE_LINESTRING = rf"LINESTRING \({_SIMPLE_POINT}(?:, {_SIMPLE_POINT})++\)"
_SIMPLE_WKT_PATTERN = rf"\A{_SIMPLE_LINESTRING}\z"

_WKT_ALTERNATIVES = "|".join(
    [_SIMPLE_LINESTRING, _build_wkt_pattern(2, ""), _build_wkt_pattern(3, r"Z?+\s*+")]
)
_VALID_WKT_PATTERN = rf"(?i)\A\s*+(?:{_WKT_ALTERNATIVES})\s*+\z"
_EMPTY_WKT_PATTERN = r"(?i)\A\s*(?:MULTI)?LINESTRING(?:\s*Z)?\s+EMPTY\s*\z"
_Z_COORDINATE_PATTERN = r"\A[^(]*+[(\s]++[^\s,)]++\s++[^\s,)]++\s++[^\s,)]"
_X_COORDINATE_PATTERN = r"[(,]\s*+([^\s(]++)"
_Y_COORDINATE_PATTERN = r"[(,]\s*+[^\s(]++\s++([^\s,)]++)"


def is_valid_line_wkt(wkt: Column) -> Column:
    """Return whether the WKT is a valid line; never null."""
    return wkt.isNotNull() & wkt.rlike(_VALID_WKT_PATTERN)


def status(wkt: Column) -> Column:
    """Return ``ok`` for a valid line, otherwise ``missing``, ``empty`` or ``rejected``."""
    return (
        F.when(wkt.isNull(), "missing")
        .when(wkt.rlike(_VALID_WKT_PATTERN), "ok")
        .when(wkt.rlike(_EMPTY_WKT_PATTERN), "empty")
        .otherwise("rejected")
    )


def line_type(line: Column) -> Column:
    """Return ``LineString`` or ``MultiLineString``. Also accepts an empty line."""
    return F.when(line.rlike(r"\A\s*[Mm]"), "MultiLineString").otherwise("LineString")


def has_z(line: Column) -> Column:
    """Return whether the points have a Z coordinate."""
    return line.rlike(_Z_COORDINATE_PATTERN)


def _count_occurrences(text: Column, character: str) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))


def line_count(line: Column) -> Column:
    """Count the linestrings in the geometry."""
    paren_count = _count_occurrences(line, "(")
    return F.when(paren_count > 1, paren_count - 1).otherwise(paren_count)


def point_count(line: Column) -> Column:
    """Count the vertices, including duplicates."""
    return _count_occurrences(line, ",") + 1


def x_coordinates(line: Column) -> Column:
    """Return the x coordinate of every vertex, in order."""
    return F.regexp_extract_all(line, F.lit(_X_COORDINATE_PATTERN), 1).cast(
        "array<double>"
    )


def y_coordinates(line: Column) -> Column:
    """Return the y coordinate of every vertex, in order."""
    return F.regexp_extract_all(line, F.lit(_Y_COORDINATE_PATTERN), 1).cast(
        "array<double>"
    )


def _parse_vertex(text: Column) -> Column:
    coords = F.regexp_extract_all(text, F.lit(_NUMBER), 0)
    x, y = (F.get(coords, axis).cast("double") for axis in (0, 1))
    return F.struct(x.alias("x"), y.alias("y"))


def first_vertex(line: Column) -> Column:
    """Return the first vertex as a struct of x and y."""
    return _parse_vertex(F.substring_index(line, ",", 1))


def last_vertex(line: Column) -> Column:
    """Return the last vertex as a struct of x and y."""
    return _parse_vertex(F.substring_index(line, ",", -1))


def _extract_coordinate_strings(line: Column) -> Column:
    def split_points(text: Column) -> Column:
        return F.transform(
            F.split(text, ","), lambda p: F.regexp_extract_all(p, F.lit(r"\S+"), 0)
        )

    return F.transform(
        F.regexp_extract_all(line, F.lit(r"\(([^()]++)\)"), 1), split_points
    )


def _extract_simple_body(line: Column) -> Column:
    return F.substring_index(F.substring_index(line, "(", -1), ")", 1)


def _extract_simple_points(line: Column) -> Column:
    return F.transform(
        F.split(_extract_simple_body(line), ","),
        lambda point: F.split(F.ltrim(point), " "),
    )


def coordinates(wkt: Column) -> Column:
    """Parse WKT into nested arrays of doubles (line, point, axis); null if not a valid line."""
    simple_coords = F.array(_extract_simple_points(wkt))
    coord_strings = F.when(wkt.rlike(_SIMPLE_WKT_PATTERN), simple_coords).when(
        wkt.rlike(_VALID_WKT_PATTERN), _extract_coordinate_strings(wkt)
    )
    return coord_strings.cast("array<array<array<double>>>")


def _format_wkt(
    geometry_type: Column, is_3d: Column, lines: Column, format_point: Callable
) -> Column:
    parts = F.transform(
        lines, lambda points: F.array_join(F.transform(points, format_point), ", ")
    )
    is_multi = geometry_type == "MultiLineString"
    return F.concat(
        F.when(is_multi, "MULTILINESTRING").otherwise("LINESTRING"),
        F.when(is_3d, " Z ").otherwise(" "),
        F.when(is_multi, "((").otherwise("("),
        F.array_join(parts, "), ("),
        F.when(is_multi, "))").otherwise(")"),
    )


def _format_empty_wkt(geometry_type: Column) -> Column:
    return F.concat(F.upper(geometry_type), F.lit(" EMPTY"))


def to_wkt(geometry_type: Column, lines: Column) -> Column:
    """Serialize nested coordinates as full-precision WKT; null for non-line geometry types."""
    is_3d = F.size(F.get(F.get(lines, 0), 0)) > 2
    non_empty_wkt = _format_wkt(
        geometry_type,
        is_3d,
        lines,
        lambda p: F.array_join(p.cast("array<string>"), " "),
    )
    wkt = F.when(F.size(lines) > 0, non_empty_wkt).otherwise(
        _format_empty_wkt(geometry_type)
    )
    return F.when(geometry_type.isin(*LINE_TYPES), wkt)


def to_geojson(wkt: Column) -> Column:
    """Convert a valid or empty line to a GeoJSON geometry string; null for any other input."""
    bracketed = F.replace(_extract_simple_body(wkt), F.lit(", "), F.lit("],["))
    simple_json = F.concat(
        F.lit("[["), F.replace(bracketed, F.lit(" "), F.lit(",")), F.lit("]]")
    )
    geometry_type = line_type(wkt)
    lines = _extract_coordinate_strings(wkt).cast("array<array<array<double>>>")
    general_json = F.when(geometry_type == "LineString", F.to_json(lines[0])).otherwise(
        F.to_json(lines)
    )
    coords_json = (
        F.when(wkt.rlike(_SIMPLE_WKT_PATTERN), simple_json)
        .when(wkt.rlike(_VALID_WKT_PATTERN), general_json)
        .when(wkt.rlike(_EMPTY_WKT_PATTERN), "[]")
    )
    return F.concat(
        F.lit('{"type":"'),
        geometry_type,
        F.lit('","coordinates":'),
        coords_json,
        F.lit("}"),
    )


def _round_simple_wkt(line: Column) -> Column:
    """Round half to even. Decimal casts round half up, so first truncate ties that round down."""
    truncated = F.regexp_replace(
        line, rf"(\.\d{{{PUBLISHED_DECIMALS - 1}}}[02468])50*+(?!\d)", "$1"
    )
    coords = _extract_simple_points(truncated).cast(
        f"array<array<decimal(18,{PUBLISHED_DECIMALS})>>"
    )
    points = F.transform(
        coords.cast("array<array<string>>"), lambda point: F.array_join(point, " ")
    )
    return F.concat(F.lit("LINESTRING ("), F.array_join(points, ", "), F.lit(")"))


def _round_coordinate(number: Column) -> Column:
    high_scale, low_scale = (
        F.bround(number.try_cast(f"decimal(38,{scale})"), PUBLISHED_DECIMALS).cast(
            "string"
        )
        for scale in (28, 7)
    )
    return F.coalesce(
        high_scale, low_scale, F.format_string("%.1f", number.cast("double"))
    )


def normalized(wkt: Column) -> Column:
    """Return canonical WKT at the published precision; null unless the line is valid or empty.

    Coordinates are rounded half to even using the decimal literal, not the nearest double. The
    output has no exponents, plus signs, trailing zeros or negative zeros, so normalization is
    idempotent.
    """

    def format_point(coords: Column) -> Column:
        return F.array_join(F.transform(coords, _round_coordinate), " ")

    geometry_type = line_type(wkt)
    padded_wkt = (
        F.when(wkt.rlike(_SIMPLE_WKT_PATTERN), _round_simple_wkt(wkt))
        .when(
            wkt.rlike(_VALID_WKT_PATTERN),
            _format_wkt(
                geometry_type,
                has_z(wkt),
                _extract_coordinate_strings(wkt),
                format_point,
            ),
        )
        .when(wkt.rlike(_EMPTY_WKT_PATTERN), _format_empty_wkt(geometry_type))
    )
    return F.regexp_replace(padded_wkt, r"[.0]0*+(?=[ ,)])", "")
