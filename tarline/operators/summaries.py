"""Summary reports on paved road length, and on the coverage and quality of surface labels.

Reports on predictions deduplicate to the latest record for each road.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarline.functions import geometry, globe
from tarline.functions.ids import country_tokens
from tarline.functions.measures import is_finite, km, nan_to_null, total
from tarline.functions.surface import PAVED, UNPAVED, is_classified, model_first_label
from tarline.operators.predictions import latest
from tarline.operators.scale import top_per_group, explode_non_null
from tarline.operators.stats import LABEL_COLUMN

_CLASS_COLUMNS = ["osm_surface_class", "pred_class"]


def _metres_by_label() -> list[Column]:
    length = nan_to_null("length")
    return [
        F.count("*").alias("roads"),
        F.sum(length).alias("total_m"),
        F.sum(F.when(model_first_label() == PAVED, length)).alias("paved_m"),
        F.sum(F.when(model_first_label() == UNPAVED, length)).alias("unpaved_m"),
    ]


def _km_by_label() -> list[Column]:
    km_columns = [
        km(f"{prefix}_m").alias(f"{prefix}_km")
        for prefix in ("total", "paved", "unpaved")
    ]
    return [total("roads").alias("roads"), *km_columns]


def surface_rollup(predictions: DataFrame) -> DataFrame:
    """Roll up kilometres and paved share at ``depth`` 0-3: world, continent, country, urban/rural."""
    roads = latest(
        predictions, ["continent", "country", "urban", *_CLASS_COLUMNS, "length"]
    )
    setting = (
        F.when(F.col("urban") == 1, "urban")
        .when(F.col("urban") == 0, "rural")
        .otherwise("unknown")
    )
    levels = ["continent", "country", "setting"]
    base_totals = (
        roads.withColumn("setting", setting).groupBy(levels).agg(*_metres_by_label())
    )
    depth = len(levels) - F.bit_count(F.grouping_id())
    rollup_totals = base_totals.rollup(levels).agg(
        depth.alias("depth"), *_km_by_label()
    )
    paved_share = F.try_divide(
        "paved_km", F.col("paved_km") + F.col("unpaved_km")
    ).alias("paved_share")
    return rollup_totals.select(
        "depth", *levels, "roads", "total_km", "paved_km", "unpaved_km", paved_share
    )


def surface_tiles(
    predictions: DataFrame, zooms: Sequence[int] = (6, 10, 14)
) -> DataFrame:
    """Sum kilometres per Web Mercator tile, assigning each road by its bounding box centre."""
    wkt, max_zoom = F.col("geometry"), max(zooms)

    def get_midpoint(values: Column) -> Column:
        return F.when(
            geometry.is_valid_line_wkt(wkt),
            (F.array_min(values) + F.array_max(values)) / 2,
        )

    roads = latest(predictions, [*_CLASS_COLUMNS, "length", "geometry"]).withColumns(
        {
            "x": get_midpoint(geometry.x_coordinates(wkt)),
            "y": get_midpoint(geometry.y_coordinates(wkt)),
        }
    )
    x, y = F.col("x"), F.col("y")
    in_bounds = (x >= -180) & (x < 180) & y.between(-85, 85)
    tile = F.struct(
        globe.tile_x(x, max_zoom).alias("column"),
        globe.tile_y(y, max_zoom).alias("row"),
    )
    tiled_roads = roads.withColumn(
        "tile", explode_non_null(F.when(in_bounds, tile))
    ).select("*", "tile.*")
    parent_tiles = F.array(
        *[
            F.struct(
                F.lit(zoom).alias("zoom"),
                F.shiftright("column", max_zoom - zoom).alias("tile_x"),
                F.shiftright("row", max_zoom - zoom).alias("tile_y"),
            )
            for zoom in zooms
        ]
    )
    base_totals = tiled_roads.groupBy("column", "row").agg(*_metres_by_label())
    return (
        base_totals.select("*", F.inline(parent_tiles))
        .groupBy("zoom", "tile_x", "tile_y")
        .agg(*_km_by_label())
    )


def surface_by_highway(enriched_roads: DataFrame) -> DataFrame:
    """Compare paved kilometres under map-first and model-first labels per country and road type."""
    map_first = F.col("combined_surface_osm_priority")
    model_first = F.col(LABEL_COLUMN)
    labels_conflict = (
        is_classified(map_first)
        & is_classified(model_first)
        & (map_first != model_first)
    )
    return enriched_roads.groupBy("export_country", "highway").agg(
        F.count("*").alias("road_rows"),
        km("osm_length").alias("total_km"),
        km("osm_length", map_first == PAVED).alias("paved_osm_km"),
        km("osm_length", model_first == PAVED).alias("paved_dl_km"),
        km("osm_length", labels_conflict).alias("disputed_km"),
    )


def label_sources(enriched_roads: DataFrame) -> DataFrame:
    """Summarize rows by country and surface label source: OSM, the model, both or neither."""
    osm_class, pred_class = (F.col(name) for name in _CLASS_COLUMNS)
    source = (
        F.when(is_classified(osm_class) & (osm_class == pred_class), "agree")
        .when(is_classified(osm_class) & is_classified(pred_class), "conflict")
        .when(is_classified(osm_class), "map_only")
        .when(is_classified(pred_class), "model_only")
        .otherwise("neither")
    )
    totals = enriched_roads.groupBy("export_country", source.alias("label_source")).agg(
        F.count("*").alias("road_rows"),
        km("osm_length").alias("km"),
        km("predicted_length").alias("seen_km"),
    )
    row_share = F.col("road_rows") / F.sum("road_rows").over(
        Window.partitionBy("export_country")
    )
    return totals.select(
        "export_country",
        "label_source",
        "road_rows",
        row_share.alias("row_share"),
        "km",
        "seen_km",
    )


def town_roads(predictions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``country``, ``urban_area`` and ``columns`` for urban roads in a named urban area."""
    roads = latest(predictions, ["country", "urban", "urban_area", *columns])
    return roads.filter(F.col("urban") == 1).dropna(subset=["country", "urban_area"])


def urban_area_ranking(predictions: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each country's urban areas by unpaved length, using whole metres so ties are exact."""
    length = F.col("length")
    roads = town_roads(predictions, [*_CLASS_COLUMNS, "length"]).filter(
        is_finite(length) & (length >= 0)
    )
    area_totals = roads.groupBy("country", "urban_area").agg(
        F.count("*").alias("roads"),
        total(F.floor(length)).alias("total_m"),
        total(F.floor(length), model_first_label() == UNPAVED).alias("unpaved_m"),
    )
    ranked_areas = top_per_group(
        area_totals.filter(F.col("unpaved_m") > 0),
        ["country"],
        [F.desc("unpaved_m"), "urban_area"],
        top_n,
    )
    return ranked_areas.select(
        "country", "place", "urban_area", "roads", "total_m", "unpaved_m"
    )


def model_map_agreement(predictions: DataFrame) -> DataFrame:
    """Evaluate predictions against OSM labels per country, with paved as the positive class."""
    osm_class, pred_class = (F.col(name) for name in _CLASS_COLUMNS)
    roads = latest(predictions, ["country", *_CLASS_COLUMNS, "length"]).filter(
        is_classified(osm_class) & is_classified(pred_class)
    )
    confusion_matrix = {
        "both_paved": F.count_if((osm_class == PAVED) & (pred_class == PAVED)),
        "both_unpaved": F.count_if((osm_class == UNPAVED) & (pred_class == UNPAVED)),
        "model_only_paved": F.count_if((osm_class == UNPAVED) & (pred_class == PAVED)),
        "map_only_paved": F.count_if((osm_class == PAVED) & (pred_class == UNPAVED)),
    }
    tp, tn, fp, fn = (cell.cast("double") for cell in confusion_matrix.values())
    return roads.groupBy("country").agg(
        *[cell.alias(name) for name, cell in confusion_matrix.items()],
        ((tp + tn) / (tp + tn + fp + fn)).alias("accuracy"),
        F.try_divide(tp, tp + fp).alias("paved_precision"),
        F.try_divide(tp, tp + fn).alias("paved_recall"),
        F.try_divide(
            2 * (tp * tn - fp * fn), (tp + fp) * (fp + tn) + (tp + fn) * (fn + tn)
        ).alias("kappa"),
        km("length", osm_class != pred_class).alias("disputed_km"),
    )


def imagery_age(predictions: DataFrame) -> DataFrame:
    """Report classified roads, roads edited since capture and median image age by country and year."""
    columns = [
        "country",
        "pred_class",
        "changeset_timestamp",
        "mean_timestamp",
        "predicted_length",
        "delivered_at",
    ]
    classified_roads = latest(predictions, columns).filter(
        F.col("pred_class").isNotNull()
    )
    captured_at = F.col("mean_timestamp")
    age_days = F.datediff(F.col("delivered_at").cast("date"), captured_at.cast("date"))
    # Compute the exact median from a histogram of ages in days, which is bounded by the date range.
    histogram = classified_roads.groupBy(
        "country",
        F.year(captured_at.cast("date")).alias("image_year"),
        age_days.alias("age"),
    ).agg(
        F.count("*").alias("count"),
        F.count_if(F.col("changeset_timestamp") > captured_at).alias("edited"),
        F.sum(nan_to_null("predicted_length")).alias("metres"),
    )
    return histogram.groupBy("country", "image_year").agg(
        total("count").alias("roads"),
        total("edited").alias("edited_since"),
        km("metres").alias("seen_km"),
        F.percentile("age", 0.5, F.col("count")).alias("median_age_days"),
    )


def mapping_candidates(
    predictions: DataFrame, elements: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return each country's top untagged roads by predicted length.

    A road qualifies if it has no surface tag in either its prediction or the current ``elements``.
    """
    predicted_length = F.col("predicted_length")
    columns = [
        "country",
        "osm_id",
        "osm_tags_surface",
        "pred_class",
        "predicted_length",
    ]
    roads = latest(predictions, columns).filter(
        F.col("country").isNotNull()
        & F.col("osm_tags_surface").isNull()
        & is_classified(F.col("pred_class"))
        & is_finite(predicted_length)
        & (predicted_length > 0)
    )
    surface, name = (
        F.try_element_at("tags", F.lit(tag)) for tag in ("surface", "name")
    )
    current_tags = (
        elements.filter(surface.isNotNull() | name.isNotNull())
        .groupBy("osm_id")
        .agg(F.min(surface).alias("surface"), F.min(name).alias("name"))
    )
    untagged_roads = roads.join(current_tags, "osm_id", "left").filter(
        F.col("surface").isNull()
    )
    ranked_roads = top_per_group(
        untagged_roads, ["country"], [predicted_length.desc(), "osm_id"], top_n
    )
    return ranked_roads.select(
        "country", "place", "osm_id", "pred_class", "predicted_length", "name"
    )


def border_roads(predictions: DataFrame) -> DataFrame:
    """Summarize the roads shared by each pair of countries, which country totals double-count."""
    roads = latest(predictions, ["country_iso_a3", *_CLASS_COLUMNS, "length"])
    raw_code_totals = roads.groupBy("country_iso_a3").agg(*_metres_by_label())
    parsed_code_totals = raw_code_totals.withColumn(
        "codes", F.sort_array(country_tokens(F.col("country_iso_a3")))
    )
    remaining_codes = F.slice("codes", F.col("index") + 2, F.size("codes"))
    country_pairs = parsed_code_totals.select(
        "*", F.posexplode("codes").alias("index", "country_a")
    ).withColumn("country_b", F.explode(remaining_codes))
    return country_pairs.groupBy("country_a", "country_b").agg(
        total("roads").alias("roads"),
        km("total_m").alias("km"),
        km("unpaved_m").alias("unpaved_km"),
    )


def review_sample(predictions: DataFrame, sample_size: int = 20) -> DataFrame:
    """Draw a deterministic sample stratified by country and class; weights sum to stratum size."""
    stratum_columns = ["country", "pred_class"]
    roads = latest(predictions, ["osm_id", *stratum_columns]).filter(
        F.col("country").isNotNull() & is_classified(F.col("pred_class"))
    )
    stratum_sizes = roads.groupBy(stratum_columns).agg(
        F.count("*").alias("stratum_roads")
    )
    sample = top_per_group(
        roads, stratum_columns, [F.sha2("osm_id", 256)], sample_size
    ).join(stratum_sizes, stratum_columns)
    weight = F.col("stratum_roads") / F.least("stratum_roads", F.lit(sample_size))
    return sample.select(
        "osm_id", *stratum_columns, "place", "stratum_roads", weight.alias("weight")
    )
