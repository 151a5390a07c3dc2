"""Join export roads to predictions and resolve each road's surface."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tarline.functions.ids import export_number
from tarline.functions.names import quoted
from tarline.operators.predictions import explode_by_country, distinct_export_countries
from tarline.operators.scale import skew_left_join, prepare_lookup
from tarline.schemas import CORE_COLUMNS, EXPORT_ATTRIBUTES

# The composite join key spreads a large country's rows across all tasks.
ROAD_KEY = ["export_country", "osm_number"]

# Ingestion metadata: these columns describe where a road was loaded from, not the road itself.
_LOADING_COLUMNS = ("export_country", "feature_id", "file_name", "crs")
_PREDICTION_PREFIX = "prediction__"


def with_road_join_key(roads: DataFrame) -> DataFrame:
    """Add ``osm_number``, the numeric id used in the join key."""
    osm_id = F.col("osm_id")
    if isinstance(roads.schema["osm_id"].dataType, NumericType):
        osm_id = osm_id.try_cast("decimal(38,0)")
    return roads.withColumn("osm_number", export_number(osm_id))


def prepare_predictions_for_join(predictions: DataFrame) -> DataFrame:
    """Key predictions by ``ROAD_KEY`` and prefix the other columns for use with ``predicted``."""
    exploded = explode_by_country(predictions)
    attributes = [
        F.col(name).alias(_PREDICTION_PREFIX + name) for name in exploded.columns[1:]
    ]
    return exploded.select(
        "export_country", F.col("osm_id").alias("osm_number"), *attributes
    )


def predicted(name: str) -> Column:
    """Return the prefixed prediction column ``name`` from a road-prediction join."""
    return F.col(_PREDICTION_PREFIX + name)


def join_roads_to_predictions(roads: DataFrame, predictions: DataFrame) -> DataFrame:
    """Left join roads to predictions, returning one row per match or unmatched road."""
    return skew_left_join(
        with_road_join_key(roads), prepare_predictions_for_join(predictions), ROAD_KEY
    )


def extra_columns(roads: DataFrame) -> dict[str, str]:
    """Map the export's extra columns to their output names, preserving column order.

    Names that collide with a core column get the suffix ``_1``.
    """
    known_columns = {*_LOADING_COLUMNS, *EXPORT_ATTRIBUTES, "osm_number", "geometry"}
    reserved_names = {name.lower() for name in CORE_COLUMNS}
    return {
        name: f"{name}_1" if name.lower() in reserved_names else name
        for name in roads.columns
        if name not in known_columns and not name.startswith(_PREDICTION_PREFIX)
    }


def resolve_surfaces(
    joined_roads: DataFrame,
    countries: DataFrame,
    surface_classes: DataFrame,
    *,
    keep_source_id: bool = False,
) -> DataFrame:
    """Convert joined road and prediction rows to the output schema; see ``enrich_roads``.

    ``countries`` lists every ``export_country`` that has predictions.
    """
    class_lookup = surface_classes.select(
        "surface", F.col("surface_class").alias("_tag_class")
    )
    country_flags = countries.withColumn("_has_predictions", F.lit(True))
    enriched = joined_roads.join(country_flags, "export_country", "left").join(
        class_lookup, "surface", "left"
    )

    has_predictions = F.col("_has_predictions").isNotNull()
    osm_class = F.coalesce(
        predicted("osm_surface_class"), F.when(has_predictions, F.col("_tag_class"))
    )
    model_class = predicted("pred_class")
    matched_id = F.when(has_predictions, predicted("osm_id")).otherwise(
        F.col("osm_number")
    )
    resolved_columns = {
        "osm_id": F.col("osm_number") if keep_source_id else matched_id,
        "osm_type": F.col("osm_type"),
        "highway": F.coalesce(predicted("osm_tags_highway"), "highway"),
        "surface": F.coalesce(predicted("osm_tags_surface"), "surface"),
        "smoothness": F.col("smoothness"),
        "osm_surface_class": osm_class,
        "combined_surface_osm_priority": F.coalesce(
            predicted("combined_surface_osm_priority"), osm_class, model_class
        ),
        "combined_surface_DL_priority": F.coalesce(model_class, osm_class),
    }
    return enriched.select(
        *[name for name in _LOADING_COLUMNS if name in joined_roads.columns],
        *[
            (
                resolved_columns[name] if name in resolved_columns else predicted(name)
            ).alias(name)
            for name in CORE_COLUMNS
        ],
        *[
            quoted(name).alias(output_name)
            for name, output_name in extra_columns(joined_roads).items()
        ],
        *[name for name in joined_roads.columns if name == "geometry"],
    )


def enrich_roads(
    roads: DataFrame,
    predictions: DataFrame,
    surface_classes: DataFrame,
    *,
    keep_source_id: bool = False,
    codes: DataFrame | None = None,
) -> DataFrame:
    """Enrich export roads with the core columns, followed by their extra columns and geometry.

    ``roads`` must include ``export_country``. Every road is preserved, and a road with multiple
    predictions produces multiple rows. ``codes`` is an optional precomputed result of
    ``distinct_raw_country_codes(predictions)``.

    - The prediction's highway and surface tags take precedence over the export's.
    - The OSM class comes from the prediction, falling back to the class of the export's tag.
    - The OSM-priority label is the first non-null of the stored label, OSM class and model class.
    - The model-priority label is the model class, falling back to the OSM class.
    - Id, location and lengths come from the prediction, so they are null for unmatched roads.
      Set ``keep_source_id`` to retain the export's id.
    - In a country without any predictions, roads keep their ids and are not classified.
    """
    countries = prepare_lookup(
        distinct_export_countries(predictions if codes is None else codes)
    )
    joined_roads = join_roads_to_predictions(roads, predictions)
    return resolve_surfaces(
        joined_roads, countries, surface_classes, keep_source_id=keep_source_id
    )
