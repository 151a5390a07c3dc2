"""Build published roads from predictions and raw OSM tags for countries without an export."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarline.functions.ids import prediction_number, way_key
from tarline.functions.names import lookup_in_mapping
from tarline.operators.predictions import published_columns
from tarline.operators.scale import (
    skew_left_join,
    prepare_lookup,
    prepare_for_skew_join,
)
from tarline.runtime import create_local_dataframe
from tarline.schemas import CORE_COLUMNS, COUNTRY_CODES

# OSM tags included in backfilled files.
PUBLISHED_TAGS = (
    "name",
    "smoothness",
    "width",
    "lanes",
    "oneway",
    "bridge",
    "layer",
    "source",
)

# The imagery timestamp column name is lowercase in backfilled files; consumers depend on this.
BACKFILL_ATTRIBUTES = (
    *(
        "dl_mean_timestamp" if name == "DL_mean_timestamp" else name
        for name in CORE_COLUMNS
    ),
    *(tag for tag in PUBLISHED_TAGS if tag not in CORE_COLUMNS),
)

# Alpha-2 to alpha-3 mapping for country codes that are in use but not assigned by ISO 3166-1.
UNOFFICIAL_CODES = {"XK": "XKK"}


def extract_element_tags(elements: DataFrame) -> DataFrame:
    """Select the id, type and published tags of raw OSM elements. Missing tags are null."""
    tags = [F.try_element_at("tags", F.lit(tag)).alias(tag) for tag in PUBLISHED_TAGS]
    return elements.select("osm_id", "osm_type", *tags)


def filter_predicted_ways(elements: DataFrame, predictions: DataFrame) -> DataFrame:
    """Filter elements to the ways whose numeric id matches a prediction."""
    keys = predictions.select(
        way_key(prediction_number(F.col("osm_id"))).alias("osm_id")
    )
    return elements.join(prepare_for_skew_join(keys.distinct()), "osm_id", "left_semi")


def filter_by_countries(
    predictions: DataFrame, country_mapping: Mapping[str, str]
) -> DataFrame:
    """Filter predictions to the given alpha-2 codes and add the mapped ``output_country``."""
    filtered = predictions.filter(F.col("country").isin(list(country_mapping)))
    return filtered.withColumn(
        "output_country", lookup_in_mapping(F.col("country"), country_mapping)
    )


def exclude_exported_countries(
    predictions: DataFrame, country_codes: DataFrame, export_countries: DataFrame
) -> DataFrame:
    """Filter predictions to known countries without an export and add ``output_country``."""
    unofficial_codes = create_local_dataframe(
        predictions.sparkSession, UNOFFICIAL_CODES.items(), COUNTRY_CODES
    )
    known_codes = (
        country_codes.select("alpha2", "alpha3").union(unofficial_codes).distinct()
    )
    unexported = known_codes.join(
        export_countries, F.col("alpha3") == F.col("export_country"), "left_anti"
    )
    return predictions.join(
        prepare_lookup(unexported.toDF("country", "output_country")), "country"
    )


def with_way_tags(predictions: DataFrame, elements: DataFrame) -> DataFrame:
    """Left-join way types and tags to predictions on an exact id match.

    Only canonical way ids are used as join keys, so relations and zero-padded ids do not match.
    """
    osm_id = F.col("osm_id")
    keyed_predictions = predictions.withColumn(
        "way_id", F.when(osm_id == way_key(prediction_number(osm_id)), osm_id)
    )
    ways = extract_element_tags(
        elements.filter(osm_id.startswith("way/"))
    ).withColumnRenamed("osm_id", "way_id")
    return skew_left_join(keyed_predictions, ways, ["way_id"], selective=True).drop(
        "way_id"
    )


def backfill_roads(predictions: DataFrame, elements: DataFrame) -> DataFrame:
    """Build published road rows from predictions that have an ``output_country``.

    Tags, classes, both combined labels and the geometry are copied from the prediction without
    validation. Raw OSM elements supply only the element type and the published tags.
    """
    tagged = with_way_tags(predictions, elements)
    roads = tagged.select(
        "output_country", *published_columns(), "osm_type", *PUBLISHED_TAGS, "geometry"
    )
    renamed = roads.withColumnsRenamed(
        {
            "osm_tags_highway": "highway",
            "osm_tags_surface": "surface",
            "DL_mean_timestamp": "dl_mean_timestamp",
        }
    )
    return renamed.select("output_country", *BACKFILL_ATTRIBUTES, "geometry")
