"""Incrementally update stored tables as new prediction files are delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarline.operators.enrich import (
    ROAD_KEY,
    enrich_roads,
    prepare_predictions_for_join,
    with_road_join_key,
    resolve_surfaces,
)
from tarline.operators.predictions import (
    RECENCY_COLUMNS,
    latest,
    distinct_export_countries,
)
from tarline.operators.scale import skew_left_join, prepare_lookup, prefilter_by_keys
from tarline.operators.shapes import with_published_geometry
from tarline.runtime import materialize
from tarline.schemas import PREDICTIONS
from tarline.versions import Table


def init_prediction_table(table: Table, previous_predictions: DataFrame) -> None:
    """Initialize the table with each road's latest row from earlier model runs, marked ``kept``."""
    table.replace(latest(previous_predictions).withColumn("action", F.lit("kept")))


def merge_predictions(table: Table, updates: DataFrame) -> DataFrame:
    """Upsert current-model predictions, keeping one row per road, and return the updated table.

    An update always replaces a ``kept`` row, but replaces another update only if it is more recent.
    The merge is therefore idempotent and order-independent. Only changed roads are written.
    """
    incoming = latest(updates)
    existing = prefilter_by_keys(table.read(), updates.select("osm_id")).select(
        "osm_id",
        F.col("action").alias("stored_action"),
        F.struct(*RECENCY_COLUMNS).alias("stored"),
    )
    stored_action = F.col("stored_action")
    should_upsert = (
        stored_action.isNull()
        | (stored_action == "kept")
        | (F.struct(*RECENCY_COLUMNS) > F.col("stored"))
    )
    action = F.when(stored_action.isin("kept", "updated"), "updated").otherwise(
        "inserted"
    )
    changes = incoming.join(existing, "osm_id", "left").filter(should_upsert)
    table.upsert(changes.select(*PREDICTIONS.names, action.alias("action")), ["osm_id"])
    return table.read()


def init_enriched_table(
    table: Table, roads: DataFrame, predictions: DataFrame, surface_classes: DataFrame
) -> DataFrame:
    """Initialize the table with the enriched ``roads`` and return the stored rows."""
    return table.replace(
        with_published_geometry(enrich_roads(roads, predictions, surface_classes))
    )


def apply_delivery(
    table: Table,
    roads: DataFrame,
    previous_predictions: DataFrame,
    new_predictions: DataFrame,
    surface_classes: DataFrame,
) -> DataFrame:
    """Update a table enriched with ``previous_predictions`` and return the affected roads.

    A road is affected if ``new_predictions`` contains a prediction for it or the first predictions
    for its country. Only those roads are re-enriched, using all of their predictions, so the
    operation is idempotent.
    """
    predicted_keys = (
        prepare_predictions_for_join(new_predictions)
        .select(ROAD_KEY)
        .distinct()
        .withColumn("_predicted", F.lit(True))
    )
    countries = prepare_lookup(distinct_export_countries(new_predictions))
    new_countries = countries.join(
        distinct_export_countries(previous_predictions), "export_country", "left_anti"
    )
    affected_roads = materialize(
        with_road_join_key(roads)
        .join(prepare_lookup(predicted_keys), ROAD_KEY, "left")
        .join(
            prepare_lookup(new_countries.withColumn("_new", F.lit(True))),
            "export_country",
            "left",
        )
        .filter(F.col("_predicted") | F.col("_new"))
        .drop("_predicted", "_new")
    )
    joined = skew_left_join(
        affected_roads,
        prepare_predictions_for_join(previous_predictions.unionByName(new_predictions)),
        ROAD_KEY,
        selective=True,
    )
    enriched = resolve_surfaces(joined, countries, surface_classes)
    table.upsert(with_published_geometry(enriched), ["feature_id"])
    return affected_roads.select("export_country", "feature_id")
