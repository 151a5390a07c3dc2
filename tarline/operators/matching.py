"""Match export roads to predictions by endpoints when there is no match by id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarline.functions import geometry
from tarline.functions.ids import country_tokens
from tarline.operators.enrich import (
    ROAD_KEY,
    prepare_predictions_for_join,
    with_road_join_key,
)
from tarline.operators.scale import (
    prepare_for_skew_join,
    repartition_if_small,
    explode_non_null,
)

_ENDPOINT_COLUMNS = ("x1", "y1", "x2", "y2")


def unmatched_roads(roads: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return the export roads that match no prediction on ``ROAD_KEY``."""
    prediction_keys = (
        prepare_predictions_for_join(predictions).select(ROAD_KEY).distinct()
    )
    return with_road_join_key(roads).join(
        prepare_for_skew_join(prediction_keys), ROAD_KEY, "left_anti"
    )


def candidate_predictions(predictions: DataFrame) -> DataFrame:
    """Return predictions with a non-null id, exploded by ``export_country``."""
    predictions_with_id = predictions.filter(F.col("osm_id").isNotNull())
    country = F.explode(country_tokens(F.col("country_iso_a3"))).alias("export_country")
    return repartition_if_small(
        predictions_with_id.select(
            country, "osm_id", "delivered_at", "pred_class", "geometry"
        )
    )


def _with_endpoints(lines: DataFrame) -> DataFrame:
    """Keep valid lines and add their endpoints, sorted so that line direction does not matter."""
    wkt = F.col("geometry")
    endpoints = F.sort_array(
        F.array(geometry.first_vertex(wkt), geometry.last_vertex(wkt))
    )
    coordinates = {
        name: F.col("ends")[index // 2][name[0]]
        for index, name in enumerate(_ENDPOINT_COLUMNS)
    }
    return lines.withColumn(
        "ends", explode_non_null(F.when(geometry.is_valid_line_wkt(wkt), endpoints))
    ).withColumns(coordinates)


def match_by_endpoints(roads: DataFrame, predictions: DataFrame) -> DataFrame:
    """Join unmatched roads to predictions with the same country and endpoints.

    Returns the candidate count, the minimum id and that id's latest class. Predictions are
    aggregated to one row per join key first, so shared endpoints never cause join fan-out.
    """
    join_keys = ["export_country", *_ENDPOINT_COLUMNS]
    latest_per_id = (
        _with_endpoints(candidate_predictions(predictions))
        .groupBy(*join_keys, "osm_id")
        .agg(
            F.max(F.struct("delivered_at", "pred_class"))["pred_class"].alias(
                "pred_class"
            )
        )
    )
    candidates = latest_per_id.groupBy(join_keys).agg(
        F.count("*").alias("candidates"),
        F.min(F.struct("osm_id", "pred_class")).alias("first"),
    )
    return (
        _with_endpoints(repartition_if_small(unmatched_roads(roads, predictions)))
        .join(prepare_for_skew_join(candidates), join_keys)
        .select(
            "feature_id",
            "export_country",
            "candidates",
            F.col("first.osm_id").alias("matched_osm_id"),
            "first.pred_class",
        )
    )
