"""Represent lines as great-circle arcs in earth-centred Cartesian coordinates (metres).

This avoids special cases at the poles and the antimeridian. Each arc has a midpoint (x, y, z),
a unit tangent at the midpoint (ux, uy, uz) and a length in ``metres``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarline.functions import geometry
from tarline.functions.globe import EARTH_RADIUS_M, segments

AXES = "xyz"
ARC_COLUMNS = [*AXES, *(f"u{axis}" for axis in AXES), "metres"]
CUBE_COLUMNS = [f"cube_{axis}" for axis in AXES]


def _unit_vector(prefix: str, lon: Column, lat: Column) -> dict[str, Column]:
    lon_rad, lat_rad = F.radians(lon), F.radians(lat)
    components = (
        F.cos(lat_rad) * F.cos(lon_rad),
        F.cos(lat_rad) * F.sin(lon_rad),
        F.sin(lat_rad),
    )
    return {prefix + axis: component for axis, component in zip(AXES, components)}


def _norm(prefix: str) -> Column:
    return F.sqrt(sum(F.col(prefix + axis) * F.col(prefix + axis) for axis in AXES))


def split_into_arcs(lines: DataFrame) -> DataFrame:
    """Return one arc per ``geometry`` segment with nonzero length and valid coordinates.

    Longitudes wrap around, and each segment follows the shortest path between its endpoints.
    """
    passthrough_cols = [name for name in lines.columns if name != "geometry"]
    endpoints = lines.select(
        *passthrough_cols, F.inline(segments(geometry.coordinates(F.col("geometry"))))
    )
    x1, y1, x2, y2 = map(F.col, ("x1", "y1", "x2", "y2"))
    is_valid = (F.greatest(F.abs(y1), F.abs(y2)) <= 90) & (
        F.abs(x1) + F.abs(x2) < float("inf")
    )
    points = endpoints.filter(is_valid).withColumns(
        _unit_vector("a", x1, y1) | _unit_vector("b", x2, y2)
    )
    chords = points.select(
        *passthrough_cols,
        *[(F.col(f"b{axis}") + F.col(f"a{axis}")).alias(f"s{axis}") for axis in AXES],
        *[(F.col(f"b{axis}") - F.col(f"a{axis}")).alias(f"d{axis}") for axis in AXES],
    ).withColumns({"sum": _norm("s"), "span": _norm("d")})
    return chords.filter("least(sum, span) > 1e-12").select(
        *passthrough_cols,
        *[
            (F.col(f"s{axis}") / F.col("sum") * EARTH_RADIUS_M).alias(axis)
            for axis in AXES
        ],
        *[(F.col(f"d{axis}") / F.col("span")).alias(f"u{axis}") for axis in AXES],
        (2 * EARTH_RADIUS_M * F.atan2("span", "sum")).alias("metres"),
    )


def cut(arcs: DataFrame, max_length_m: float, *, numbered: bool = False) -> DataFrame:
    """Split arcs into equal parts of at most ``max_length_m``, adding ``part`` if ``numbered``."""
    num_parts = F.ceil(F.col("metres") / max_length_m)
    angle = ((F.col("part") - 0.5) / num_parts - 0.5) * F.col("metres") / EARTH_RADIUS_M
    parts = arcs.withColumn("part", F.explode(F.sequence(F.lit(1), num_parts)))
    cos = F.col("cos")
    sin = F.col("sin")
    updates = {"metres": F.col("metres") / num_parts}
    for axis in AXES:
        position = F.col(axis)
        direction = F.col(f"u{axis}")
        updates[axis] = position * cos + direction * sin * EARTH_RADIUS_M
        updates[f"u{axis}"] = direction * cos - position * sin / EARTH_RADIUS_M
    with_rotation = parts.withColumns({"cos": F.cos(angle), "sin": F.sin(angle)})
    passthrough_cols = [name for name in arcs.columns if name not in ARC_COLUMNS] + (
        ["part"] if numbered else []
    )
    # The generator blocks predicate pushdown, which would recompute the sines for each filter term.
    return with_rotation.withColumns(updates).select(
        *passthrough_cols, F.inline(F.array(F.struct(*ARC_COLUMNS)))
    )


def assign_grid_cubes(
    arcs: DataFrame, cube_size_m: float, buffer_m: Column | float | None = None
) -> DataFrame:
    """Assign each arc to the grid cube of its midpoint, or to all cubes within ``buffer_m``."""
    for axis, name in zip(AXES, CUBE_COLUMNS):
        cube = F.floor(F.col(axis) / cube_size_m)
        if buffer_m is not None:
            low, high = (
                F.floor((F.col(axis) + offset) / cube_size_m)
                for offset in (-buffer_m, buffer_m)
            )
            cube = F.explode(F.sequence(low, high))
        arcs = arcs.withColumn(name, cube)
    return arcs
