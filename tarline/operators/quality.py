"""Data quality checks for exports and predictions, and diagnostics for the join between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarline.functions import geometry, globe
from tarline.functions.ids import country_tokens, prediction_number
from tarline.functions.measures import is_finite, km, nan_to_null, total
from tarline.functions.surface import PAVED, UNPAVED, map_first_label, model_first_label
from tarline.operators.enrich import (
    ROAD_KEY,
    prepare_predictions_for_join,
    with_road_join_key,
    predicted,
)
from tarline.operators.predictions import explode_by_country
from tarline.operators.scale import (
    prepare_lookup,
    prepare_for_skew_join,
    repartition_if_small,
)

EXPORT_FLAGS = ("bad_id", "repeated_id", "no_highway", "bad_geometry", "off_globe")
LENGTH_TOLERANCE = 0.05


def _rows(name: str) -> Column:
    return F.count("*").alias(name)


def prediction_error_reason() -> Column:
    """Return the first validation error for a prediction row, or null if it is valid."""
    length = F.col("length")
    predicted_length = F.col("predicted_length")
    has_country = F.size(country_tokens(F.col("country_iso_a3"))) > 0
    has_length = is_finite(length) & (length > 0)
    return (
        F.when(prediction_number(F.col("osm_id")).isNull(), "bad_id")
        .when(~has_country.eqNullSafe(True), "no_country")
        .when(~has_length.eqNullSafe(True), "bad_length")
        .when(~F.col("pred_class").isin(PAVED, UNPAVED), "bad_class")
        .when(~predicted_length.between(0, length), "bad_predicted_length")
    )


def flag_exports(roads: DataFrame) -> DataFrame:
    """Return roads with any of ``EXPORT_FLAGS`` set, with their columns and all five flags."""
    keyed_roads = with_road_join_key(roads)
    key_counts = (
        keyed_roads.filter(F.col("osm_number").isNotNull())
        .groupBy(ROAD_KEY)
        .agg(_rows("_namesakes"))
    )
    wkt = F.col("geometry")
    is_valid_wkt = geometry.is_valid_line_wkt(wkt)
    flags = {
        "bad_id": F.col("osm_number").isNull(),
        "repeated_id": F.col("_namesakes").isNotNull(),
        "no_highway": F.coalesce("highway", F.lit("")) == "",
        "bad_geometry": ~is_valid_wkt,
        "off_globe": F.when(
            is_valid_wkt,
            ~globe.is_valid_lon_lat(
                geometry.x_coordinates(wkt), geometry.y_coordinates(wkt)
            ),
        ).otherwise(False),
    }
    flagged_roads = (
        repartition_if_small(keyed_roads)
        .join(
            prepare_lookup(key_counts.filter(F.col("_namesakes") > 1)), ROAD_KEY, "left"
        )
        .withColumns(flags)
    )
    return flagged_roads.filter(F.greatest(*EXPORT_FLAGS)).drop(
        "osm_number", "_namesakes"
    )


def join_match_report(roads: DataFrame, predictions: DataFrame) -> DataFrame:
    """Count the roads in each country that match zero, one or multiple predictions.

    Both sides are pre-aggregated by join key, so duplicate IDs cannot cause fan-out.
    """
    road_counts = with_road_join_key(roads).groupBy(ROAD_KEY).agg(_rows("copies"))
    match_counts = (
        prepare_predictions_for_join(predictions)
        .groupBy(ROAD_KEY)
        .agg(_rows("matches"))
    )
    has_valid_id = F.col("osm_number").isNotNull()
    matches = F.coalesce("matches", F.lit(0))
    return (
        road_counts.join(match_counts, ROAD_KEY, "left")
        .groupBy("export_country")
        .agg(
            total("copies").alias("roads"),
            total("copies", ~has_valid_id).alias("bad_ids"),
            total("copies", has_valid_id & (matches == 0)).alias("unmatched"),
            total("copies", matches == 1).alias("matched_once"),
            total("copies", matches > 1).alias("matched_many"),
            total(F.col("copies") * F.greatest(matches, F.lit(1))).alias("joined_rows"),
            (total("copies", matches > 0) / total("copies")).alias("match_rate"),
        )
    )


def duplicate_predictions(predictions: DataFrame) -> DataFrame:
    """Report road IDs with multiple predictions in a country, and the excess kilometres added."""
    keyed_predictions = predictions.select(
        F.explode(country_tokens(F.col("country_iso_a3"))).alias("export_country"),
        prediction_number(F.col("osm_id")).alias("osm_number"),
        "osm_id",
        "source_file",
        "pred_class",
        nan_to_null("length").alias("length"),
    )
    key_counts = keyed_predictions.groupBy(ROAD_KEY).agg(
        _rows("prediction_rows"), F.max("length").alias("longest")
    )
    duplicates = keyed_predictions.join(
        prepare_for_skew_join(key_counts.filter(F.col("prediction_rows") > 1)), ROAD_KEY
    )
    length = F.col("length")
    max_length = F.col("longest")
    extra_max_rows = F.count_if(length == max_length) - 1
    return duplicates.groupBy(*ROAD_KEY, "prediction_rows").agg(
        F.count_distinct("osm_id").alias("id_texts"),
        F.count_distinct("source_file").alias("files"),
        F.count_distinct("pred_class").alias("classes"),
        (
            km(length, length < max_length)
            + F.when(
                extra_max_rows > 0, extra_max_rows * F.max(max_length) / 1000
            ).otherwise(0.0)
        ).alias("surplus_km"),
    )


def orphan_predictions(predictions: DataFrame, roads: DataFrame) -> DataFrame:
    """Summarize predictions by country and join ``outcome``.

    The outcome is one of used, no_country, no_export, bad_id or no_road.
    """
    country_predictions = explode_by_country(
        predictions, keep_stateless=True
    ).withColumnRenamed("osm_id", "osm_number")
    key_counts = country_predictions.groupBy(ROAD_KEY).agg(
        _rows("rows"), F.sum("osm_length").alias("metres")
    )
    road_keys = (
        with_road_join_key(roads)
        .select(ROAD_KEY)
        .distinct()
        .withColumn("has_road", F.lit(True))
    )
    countries = (
        roads.select("export_country").distinct().withColumn("has_export", F.lit(True))
    )
    match_totals = (
        key_counts.join(road_keys, ROAD_KEY, "left")
        .groupBy(
            "export_country", "has_road", F.col("osm_number").isNull().alias("bad_id")
        )
        .agg(F.sum("rows").alias("rows"), F.sum("metres").alias("metres"))
    )
    outcome = (
        F.when(F.col("export_country").isNull(), "no_country")
        .when(F.col("has_export").isNull(), "no_export")
        .when(F.col("bad_id"), "bad_id")
        .when(F.col("has_road").isNull(), "no_road")
        .otherwise("used")
    )
    return (
        match_totals.join(countries, "export_country", "left")
        .groupBy("export_country", outcome.alias("outcome"))
        .agg(total("rows").alias("prediction_rows"), km("metres").alias("km"))
    )


def stored_label_audit(predictions: DataFrame, surface_classes: DataFrame) -> DataFrame:
    """Report stored classes and combined labels that do not match the surface rules."""
    checks = {
        "class": ("osm_surface_class", F.col("surface_class")),
        "osm_priority": ("combined_surface_osm_priority", map_first_label()),
        "dl_priority": ("combined_surface_dl_priority", model_first_label()),
    }
    stored_columns = [stored for stored, _ in checks.values()]
    combinations = predictions.groupBy(
        "country", "osm_tags_surface", "pred_class", *stored_columns
    ).agg(_rows("rows"), F.sum(nan_to_null("length")).alias("metres"))
    comparisons = F.array(
        *[
            F.struct(
                F.lit(field).alias("field"),
                F.col(stored).alias("stored"),
                expected.alias("expected"),
            )
            for field, (stored, expected) in checks.items()
        ]
    )
    return (
        combinations.join(
            surface_classes, F.col("osm_tags_surface") == F.col("surface"), "left"
        )
        .select("country", "rows", "metres", F.inline(comparisons))
        .filter(~F.col("stored").eqNullSafe(F.col("expected")))
        .groupBy("country", "field", "stored", "expected")
        .agg(total("rows").alias("prediction_rows"), km("metres").alias("km"))
    )


def tag_overrides(
    roads: DataFrame, predictions: DataFrame, surface_classes: DataFrame
) -> DataFrame:
    """Report export tag values that predictions override, and whether the surface class changes.

    Both sides are pre-aggregated by key and tag value to avoid fan-out on heavily duplicated IDs.
    """

    def count_tag_values(
        df: DataFrame, highway: Column, surface: Column, side: str
    ) -> DataFrame:
        tags = F.explode(
            F.create_map(F.lit("highway"), highway, F.lit("surface"), surface)
        )
        tag_values = df.select(*ROAD_KEY, tags.alias("tag", f"{side}_value"))
        return tag_values.groupBy(tag_values.columns).agg(_rows(f"{side}_rows"))

    export_counts = count_tag_values(
        with_road_join_key(roads), F.col("highway"), F.col("surface"), "export"
    )
    tags = predicted("osm_tags_highway"), predicted("osm_tags_surface")
    prediction_counts = count_tag_values(
        prepare_predictions_for_join(predictions), *tags, "prediction"
    )
    replacement = F.col("prediction_value")
    overrides = (
        export_counts.join(prediction_counts, [*ROAD_KEY, "tag"])
        .filter(
            replacement.isNotNull() & ~replacement.eqNullSafe(F.col("export_value"))
        )
        .groupBy("tag", "export_value", "prediction_value")
        .agg(
            F.sum(F.col("export_rows") * F.col("prediction_rows")).alias("pairs"),
            F.count_distinct("export_country").alias("countries"),
        )
    )
    class_lookup = surface_classes.select("surface", "surface_class")
    classified_overrides = overrides.join(
        class_lookup.toDF("export_value", "before"), "export_value", "left"
    ).join(class_lookup.toDF("prediction_value", "after"), "prediction_value", "left")
    class_changed = (F.col("tag") == "surface") & (F.col("before") != F.col("after"))
    return classified_overrides.select(
        *overrides.columns, class_changed.eqNullSafe(True).alias("class_flips")
    )


def unknown_surface_tags(roads: DataFrame, surface_classes: DataFrame) -> DataFrame:
    """Report surface values missing from ``surface_classes``, with a suggested class.

    Values are lower-cased, split on semicolons and trimmed. A class is suggested only if every
    non-empty token maps to it.
    """
    country_counts = (
        roads.filter(F.col("surface").isNotNull())
        .groupBy("surface", "export_country")
        .agg(_rows("rows"))
    )
    unknown_surfaces = (
        country_counts.join(surface_classes, "surface", "left_anti")
        .groupBy("surface")
        .agg(
            total("rows").alias("roads"),
            _rows("countries"),
            F.min(F.struct(-F.col("rows"), "export_country"))["export_country"].alias(
                "top_country"
            ),
        )
    )
    tokens = F.array_remove(
        F.transform(F.split(F.lower("surface"), ";"), lambda token: F.trim(token)), ""
    )
    class_lookup = surface_classes.select(
        F.col("surface").alias("item"), "surface_class"
    )
    all_same_class = (F.count("surface_class") == F.count("*")) & (
        F.min("surface_class") == F.max("surface_class")
    )
    return (
        unknown_surfaces.withColumn("item", F.explode_outer(tokens))
        .join(class_lookup, "item", "left")
        .groupBy(unknown_surfaces.columns)
        .agg(F.when(all_same_class, F.min("surface_class")).alias("suggested_class"))
    )


def country_code_audit(predictions: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Check that alpha-2 and alpha-3 codes agree, as backfill uses one and enrichment the other."""
    code_pairs = predictions.groupBy("country", "country_iso_a3").agg(
        _rows("prediction_rows")
    )
    tokens = F.coalesce(country_tokens(F.col("country_iso_a3")), F.array())
    verdict = (
        F.when(F.coalesce("country", F.lit("")) == "", "no_alpha2")
        .when(F.col("alpha3").isNull(), "unknown_alpha2")
        .when(F.size(tokens) == 0, "no_alpha3")
        .when(~F.array_contains(tokens, F.col("alpha3")), "conflict")
        .when(F.size(tokens) > 1, "border")
        .otherwise("agrees")
    )
    return code_pairs.join(
        country_codes, F.upper("country") == F.col("alpha2"), "left"
    ).select(
        "country",
        "country_iso_a3",
        F.col("alpha3").alias("expected_alpha3"),
        verdict.alias("verdict"),
        "prediction_rows",
    )


def length_check(
    predictions: DataFrame, tolerance: float = LENGTH_TOLERANCE
) -> DataFrame:
    """Compare stored lengths with the great-circle length of the road geometry, per country."""
    wkt = F.col("geometry")
    parsed_roads = repartition_if_small(
        predictions.select("country", "length", "geometry")
    ).select(
        "country",
        nan_to_null("length").alias("stored"),
        geometry.coordinates(wkt).alias("lines"),
    )
    stored_length = F.col("stored")
    measured_length = F.col("measured")
    is_measured = measured_length.isNotNull()
    totals = (
        parsed_roads.withColumn("measured", globe.length_m(F.col("lines")))
        .groupBy("country")
        .agg(
            F.count(measured_length).alias("checked"),
            F.count_if(is_measured & stored_length.isNull()).alias("no_length"),
            F.count_if(
                F.abs(stored_length - measured_length) > tolerance * measured_length
            ).alias("off_rows"),
            km(measured_length).alias("measured_km"),
            km(stored_length, is_measured).alias("stored_km"),
            km(measured_length, stored_length.isNull()).alias("recoverable_km"),
        )
    )
    return totals.filter(F.col("checked") > 0)


def tag_completeness(roads: DataFrame, tags: list[str]) -> DataFrame:
    """Compute the fill rate, distinct count and most frequent value per country and tag."""
    tag_values = roads.unpivot("export_country", tags, "tag", "value")
    value_counts = tag_values.groupBy("export_country", "tag", "value").agg(
        _rows("rows")
    )
    is_filled = F.col("value") != ""
    most_frequent = F.min(F.when(is_filled, F.struct(-F.col("rows"), "value")))
    return value_counts.groupBy("export_country", "tag").agg(
        total("rows", is_filled).alias("filled"),
        (total("rows", is_filled) / total("rows")).alias("filled_share"),
        F.count_if(is_filled).alias("distinct_values"),
        most_frequent["value"].alias("top_value"),
        F.max(F.when(is_filled, F.col("rows")).otherwise(0)).alias("top_count"),
    )


def attribute_profile(features: DataFrame, file_keys: list[str]) -> DataFrame:
    """Compute file, value and distinct counts and max length per export format and attribute."""
    attribute_values = features.select(
        "format", *file_keys, F.explode("attributes").alias("attribute", "value")
    )
    return attribute_values.groupBy("format", "attribute").agg(
        F.count_distinct(*file_keys).alias("files"),
        _rows("filled"),
        F.count_distinct("value").alias("distinct_values"),
        F.max(F.length("value")).alias("longest"),
    )
