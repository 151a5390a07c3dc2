"""Normalize road ids and country codes for use as join keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SIGNED_DECIMAL = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+) *\z"


def prediction_number(osm_id: Column) -> Column:
    """Parse the digits after the last slash of an id like ``way/123``; null if none or too big."""
    return F.when(
        osm_id.rlike(r"/[0-9]++\z"), F.substring_index(osm_id, "/", -1).try_cast("long")
    )


def export_number(osm_id: Column) -> Column:
    """Parse an export's road id as a long; null if invalid.

    Export tools store ids as integers, floats or padded strings, so ``123``, ``123.0`` and
    `` 123 `` identify the same road. Fractional values are rounded half away from zero.
    """
    text = osm_id.cast("string")
    return F.when(
        text.rlike(_SIGNED_DECIMAL), text.try_cast("decimal(38,0)").try_cast("long")
    )


def way_key(way_id: Column) -> Column:
    """Format a numeric way id as the ``way/<id>`` key used in the raw OSM data."""
    return F.concat(F.lit("way/"), way_id.cast("string"))


def country_tokens(codes: Column) -> Column:
    """Extract distinct, upper-cased codes from free text such as ``ken`` or ``[KEN, TZA]``."""
    return F.array_distinct(
        F.regexp_extract_all(F.upper(codes.cast("string")), F.lit("[A-Z]+"), 0)
    )
