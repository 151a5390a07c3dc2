"""End-to-end release pipeline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarline.functions import geometry
from tarline.functions.names import DEFAULT_NAMING, NamingConvention
from tarline.operators.backfill import backfill_roads, filter_by_countries
from tarline.operators.coverage import flag_covered
from tarline.operators.enrich import enrich_roads
from tarline.operators.exports import select_export_files
from tarline.operators.predictions import (
    current,
    filter_by_source_file,
    distinct_raw_country_codes,
)
from tarline.operators.scale import prepare_lookup, pin
from tarline.operators.shapes import with_published_geometry
from tarline.operators.stats import METRICS, length_metrics
from tarline.plans.coverage import report_audit, report_merge_coverage
from tarline.runtime import run_concurrently
from tarline.settings import DEFAULT_BACKFILLS, Backfill, Settings
from tarline.sinks.reports import write_csv
from tarline.versions import Table

_CHECKED_TABLES = (
    "road_exports",
    "predictions",
    "osm_elements",
    "surface_classes",
    "folder_entries",
    "country_codes",
)


def build_release_roads(
    exports: DataFrame,
    predictions: DataFrame,
    osm_elements: DataFrame,
    surface_classes: DataFrame,
    backfills: Sequence[Backfill] = DEFAULT_BACKFILLS,
    naming: NamingConvention = DEFAULT_NAMING,
    codes: DataFrame | None = None,
) -> DataFrame:
    """Union the enriched and backfilled roads, with a lowercase ``country`` and an ``origin``.

    Backfilled rows replace all export rows for their country. All backfills share one join.
    ``codes`` is passed through to ``enrich_roads``.
    """
    backfill_predictions = filter_by_countries(predictions, {})
    for config in backfills:
        backfill_predictions = backfill_predictions.union(
            filter_by_countries(
                filter_by_source_file(predictions, config.files), config.countries
            )
        )
    metadata_columns = {
        "origin": F.lit("backfill"),
        "crs": F.lit(geometry.WGS84),
        "geometry_status": geometry.status(F.col("geometry")),
    }
    renames = {"output_country": "country", "dl_mean_timestamp": "DL_mean_timestamp"}
    backfilled_roads = (
        backfill_roads(backfill_predictions, osm_elements)
        .withColumns(metadata_columns)
        .withColumnsRenamed(renames)
    )

    backfilled_countries = backfill_predictions.select("output_country").distinct()
    is_backfilled = F.col("export_country") == F.upper("output_country")
    selected_files = prepare_lookup(
        select_export_files(exports, naming).join(
            backfilled_countries, is_backfilled, "left_anti"
        )
    )
    roads = exports.join(selected_files, "file_name")
    enriched = enrich_roads(
        roads, current(predictions, naming), surface_classes, codes=codes
    )
    export_roads = (
        with_published_geometry(enriched)
        .withColumnRenamed("export_country", "country")
        .withColumn("origin", F.lit("export"))
    )
    all_roads = export_roads.unionByName(backfilled_roads, allowMissingColumns=True)
    return all_roads.withColumn("country", F.lower("country"))


def run_release(spark: SparkSession, settings: Settings) -> DataFrame:
    """Run the enrichment, backfill, statistics and audit steps and return per-country metrics.

    Writes the ``roads`` table partitioned by country, its statistics, and the ``coverage`` and
    ``audit`` lists to the output directory. An exception in any step propagates to the caller.
    """
    inputs = settings.open_inputs(spark)
    naming = settings.naming
    report_names = settings.report_names
    inputs.check(*_CHECKED_TABLES)
    exports = inputs.road_exports()
    predictions = inputs.predictions()
    folder_entries = inputs.folder_entries()
    country_codes = inputs.country_codes()
    codes = prepare_lookup(distinct_raw_country_codes(current(predictions, naming)))

    def write_roads() -> DataFrame:
        sources = (
            exports,
            predictions,
            inputs.osm_elements(),
            inputs.surface_classes(),
        )
        table = Table(spark, settings.folder("roads"), partition_by=["country"])
        return table.replace(
            build_release_roads(*sources, settings.backfills, naming, codes)
        )

    def write_coverage() -> None:
        selected_files = select_export_files(exports, naming)
        coverage_dir = settings.folder("coverage")
        report_merge_coverage(selected_files, codes, coverage_dir, report_names)

    roads, _ = run_concurrently(spark, write_roads, write_coverage)
    aggregations = [F.count("*").alias("road_rows"), *length_metrics()]
    stats = pin(roads.groupBy("country", "origin").agg(*aggregations))
    run_concurrently(
        spark,
        lambda: write_csv(stats.select("country", *METRICS), settings.stats_path),
        lambda: report_audit(
            stats, folder_entries, country_codes, settings.folder("audit"), report_names
        ),
    )
    return flag_covered(stats, folder_entries, country_codes)
