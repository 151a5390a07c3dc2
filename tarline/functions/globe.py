"""Great-circle distances, tiles and spatial ordering. x is longitude and y latitude, in degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_008.8
METRES_PER_DEGREE = EARTH_RADIUS_M * math.pi / 180


def is_valid_lon_lat(xs: Column, ys: Column) -> Column:
    """Return whether all longitudes and latitudes are within their valid ranges."""
    return F.forall(xs, lambda x: F.abs(x) <= 180) & F.forall(
        ys, lambda y: F.abs(y) <= 90
    )


def distance_m(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Return the great-circle distance in metres between two points (haversine formula)."""
    lat_term = F.pow(F.sin(F.radians(y2 - y1) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(x2 - x1) / 2), 2)
    haversine = lat_term + F.cos(F.radians(y1)) * F.cos(F.radians(y2)) * lon_term
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def segments(lines: Column) -> Column:
    """Return (x1, y1, x2, y2) structs for consecutive vertices, excluding gaps between lines."""

    def make_segment(a: Column, b: Column) -> Column:
        return F.struct(
            a[0].alias("x1"), a[1].alias("y1"), b[0].alias("x2"), b[1].alias("y2")
        )

    def split_into_segments(points: Column) -> Column:
        count = F.size(points) - 1
        return F.zip_with(
            F.slice(points, 1, count), F.slice(points, 2, count), make_segment
        )

    return F.flatten(F.transform(lines, split_into_segments))


def length_m(lines: Column) -> Column:
    """Return the great-circle length in metres, ignoring Z; null if any point is out of range."""

    def add_segment_length(acc: Column, s: Column) -> Column:
        x_in_range = F.greatest(F.abs(s.x1), F.abs(s.x2)) <= 180
        y_in_range = F.greatest(F.abs(s.y1), F.abs(s.y2)) <= 90
        return acc + F.when(x_in_range & y_in_range, distance_m(s.x1, s.y1, s.x2, s.y2))

    return F.aggregate(segments(lines), F.lit(0.0), add_segment_length)


def tile_x(x: Column, zoom: int) -> Column:
    """Return the Web Mercator tile column for a longitude in [-180, 180)."""
    return F.least(F.floor((x + 180) / 360 * 2**zoom), F.lit(2**zoom - 1)).cast("int")


def tile_y(y: Column, zoom: int) -> Column:
    """Return the Web Mercator tile row for a latitude, numbered from north to south."""
    return F.floor((1 - F.asinh(F.tan(F.radians(y))) / math.pi) / 2 * 2**zoom).cast(
        "int"
    )


def z_order(x: Column, y: Column) -> Column:
    """Return the Z-order (Morton) code; points with similar codes tend to be spatially close."""

    def spread_bits(fraction: Column) -> Column:
        quantized = (
            F.least(F.greatest(fraction, F.lit(0.0)), F.lit(1.0)) * (2**30 - 1)
        ).cast("long")
        # Parsing binary digits as base 4 inserts a zero bit beside each one for interleaving.
        return F.conv(F.bin(quantized), 4, 10).cast("long")

    return spread_bits((x + 180) / 360) * 2 + spread_bits((y + 90) / 180)
