"""Track label changes between model runs and between releases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarline.functions.measures import km
from tarline.functions.surface import PAVED, UNPAVED, is_classified
from tarline.operators.predictions import latest
from tarline.operators.stats import LABEL_COLUMN


def summarize_prediction_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Aggregate road counts and kilometres by country and by previous and current class."""

    def get_latest_as_struct(predictions: DataFrame, alias: str) -> DataFrame:
        roads = latest(predictions, ["osm_id", "country", "pred_class", "length"])
        return roads.select(
            "osm_id", F.struct("country", "pred_class", "length").alias(alias)
        )

    roads = get_latest_as_struct(previous, "old").join(
        get_latest_as_struct(current, "new"), "osm_id", "full"
    )
    presence = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "dropped")
        .otherwise("both")
    )
    latest_record = F.coalesce("new", "old")
    return roads.groupBy(
        latest_record["country"].alias("country"),
        presence.alias("presence"),
        F.col("old.pred_class").alias("old_class"),
        F.col("new.pred_class").alias("new_class"),
    ).agg(F.count("*").alias("roads"), km(latest_record["length"]).alias("km"))


def build_prediction_history(predictions: DataFrame) -> DataFrame:
    """Build a type 2 slowly changing dimension of each road's predicted class.

    Rows with the same road and delivery time form one delivery, which is unpaved if any row is.
    They are aggregated first, so each road's window partition has at most one row per delivery.
    """
    valid_df = predictions.filter(
        F.col("osm_id").isNotNull() & is_classified(F.col("pred_class"))
    )
    any_unpaved = F.bool_or(F.col("pred_class") == UNPAVED).alias("unpaved")
    delivery_window = Window.partitionBy("osm_id").orderBy("delivered_at")
    window_cols = {
        "starts_period": ~F.col("unpaved").eqNullSafe(
            F.lag("unpaved").over(delivery_window)
        ),
        "number": F.row_number().over(delivery_window),
        "past_last": F.count("*").over(Window.partitionBy("osm_id")) + 1,
    }
    deliveries = (
        valid_df.groupBy("osm_id", "delivered_at")
        .agg(any_unpaved)
        .withColumns(window_cols)
    )
    next_start = F.coalesce(F.lead("number").over(delivery_window), "past_last")
    return deliveries.filter("starts_period").select(
        "osm_id",
        F.row_number().over(delivery_window).alias("version"),
        F.when(F.col("unpaved"), UNPAVED).otherwise(PAVED).alias("pred_class"),
        F.col("delivered_at").alias("valid_from"),
        F.lead("delivered_at").over(delivery_window).alias("valid_to"),
        (next_start - F.col("number")).alias("deliveries"),
    )


def diff_releases(old: DataFrame, new: DataFrame) -> DataFrame:
    """Count roads per country by old and new label: paved, unpaved, conflict, none or absent."""

    def tag_release(df: DataFrame, is_new: bool) -> DataFrame:
        return df.select(
            "country", "osm_id", LABEL_COLUMN, F.lit(is_new).alias("is_new")
        )

    def aggregate_label(in_release: Column) -> Column:
        any_paved, any_unpaved = (
            F.bool_or(in_release & F.col(LABEL_COLUMN).eqNullSafe(value))
            for value in (PAVED, UNPAVED)
        )
        return (
            F.when(any_paved & any_unpaved, "conflict")
            .when(any_paved, PAVED)
            .when(any_unpaved, UNPAVED)
            .when(F.bool_or(in_release), "none")
            .otherwise("absent")
        )

    combined = (
        tag_release(old, False)
        .union(tag_release(new, True))
        .filter(F.col("osm_id").isNotNull())
    )
    roads = combined.groupBy("country", "osm_id").agg(
        aggregate_label(~F.col("is_new")).alias("old_label"),
        aggregate_label(F.col("is_new")).alias("new_label"),
    )
    return roads.groupBy("country", "old_label", "new_label").agg(
        F.count("*").alias("roads")
    )
