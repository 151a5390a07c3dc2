"""Normalization and derived columns for a DataFrame's WKT ``geometry``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarline.functions import geometry
from tarline.operators.scale import repartition_if_small


def _extent(xs: Column, ys: Column) -> dict[str, Column]:
    return {
        "min_x": F.array_min(xs),
        "min_y": F.array_min(ys),
        "max_x": F.array_max(xs),
        "max_y": F.array_max(ys),
    }


def with_published_geometry(roads: DataFrame) -> DataFrame:
    """Normalize ``geometry`` to the published precision and add the input's ``geometry_status``."""
    wkt = F.col("geometry")
    return repartition_if_small(roads).withColumns(
        {"geometry": geometry.normalized(wkt), "geometry_status": geometry.status(wkt)}
    )


def describe_geometry(roads: DataFrame) -> DataFrame:
    """Add a parse ``status`` and, for valid lines, the type, counts, bounding box and GeoJSON."""
    wkt = F.col("geometry")
    coordinates = F.col("_shape")
    vertices = F.col("_vertices")
    is_valid = F.col("status") == "ok"
    parsed_roads = (
        roads.withColumn("status", geometry.status(wkt))
        .withColumn("geometry_type", F.when(is_valid, geometry.line_type(wkt)))
        .withColumn("_shape", geometry.coordinates(wkt))
        .withColumn("_vertices", F.flatten(coordinates))
    )
    derived_columns = {
        "has_z": F.array_size(vertices[0]) > 2,
        "lines": F.array_size(coordinates),
        "points": F.array_size(vertices),
        **_extent(
            F.transform(vertices, lambda v: v[0]), F.transform(vertices, lambda v: v[1])
        ),
        "geojson": F.when(is_valid, geometry.to_geojson(wkt)),
    }
    return parsed_roads.withColumns(derived_columns).drop("_shape", "_vertices")


def with_outline(roads: DataFrame) -> DataFrame:
    """Add line and point counts, endpoints and a bounding box for WKT written by this library.

    That WKT is always null, empty or well-formed, so it is not validated again.
    """
    line = F.when(F.col("geometry").endswith(")"), F.col("geometry"))
    first = geometry.first_vertex(line)
    last = geometry.last_vertex(line)
    return roads.withColumns(
        {
            "lines": F.coalesce(geometry.line_count(line), F.lit(0)),
            "points": F.coalesce(geometry.point_count(line), F.lit(0)),
            "has_z": geometry.has_z(line),
            "start_x": first.x,
            "start_y": first.y,
            "end_x": last.x,
            "end_y": last.y,
            **_extent(geometry.x_coordinates(line), geometry.y_coordinates(line)),
        }
    )
