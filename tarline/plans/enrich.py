"""Enrich exports and publish them as zipped country files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarline import storage
from tarline.functions.measures import km
from tarline.functions.surface import PAVED
from tarline.operators.coverage import flag_predicted
from tarline.operators.enrich import enrich_roads, extra_columns
from tarline.operators.exports import select_export_files
from tarline.operators.predictions import current, distinct_raw_country_codes
from tarline.operators.scale import prepare_lookup, pin
from tarline.operators.shapes import with_published_geometry
from tarline.operators.stats import LABEL_COLUMN
from tarline.plans.coverage import report_merge_coverage
from tarline.plans.ingest import warn_about_exports
from tarline.reporting import warn_about_rows
from tarline.runtime import materialize, run_concurrently
from tarline.schemas import CORE_COLUMNS, EXPORT_ATTRIBUTES
from tarline.sinks.road_files import FileLayout, replace_road_files
from tarline.sources.exports import to_roads
from tarline.sources.folders import list_files
from tarline.sources.scan import scan_files
from tarline.versions import Table

ZIPPED_LAYOUT = FileLayout(zipped=True)


def publish_enriched(
    exports: DataFrame,
    predictions: DataFrame,
    surface_classes: DataFrame,
    output_dir: str,
    layout: FileLayout = ZIPPED_LAYOUT,
    report_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Enrich a table of export roads, publish it and return the enriched rows.

    Writes the ``roads`` table, the country ``files`` and the three coverage lists to
    ``output_dir``. Roads with malformed or non-line geometry are kept without their geometry and
    marked ``rejected`` in the table.
    """
    spark = exports.sparkSession
    predictions = current(predictions, layout.naming)
    selected_files = pin(select_export_files(exports, layout.naming))
    codes = prepare_lookup(distinct_raw_country_codes(predictions))

    def publish_roads() -> DataFrame:
        export_roads = exports.join(selected_files, "file_name")
        enriched = enrich_roads(export_roads, predictions, surface_classes, codes=codes)
        table = Table(spark, storage.join(output_dir, "roads"))
        roads = table.replace(with_published_geometry(enriched))
        attributes = [*CORE_COLUMNS, *extra_columns(exports).values()]
        run_concurrently(
            spark,
            lambda: replace_road_files(
                roads, storage.join(output_dir, "files"), attributes, layout
            ),
            lambda: _warn_about_geometry(roads),
        )
        return roads

    roads, _ = run_concurrently(
        spark,
        publish_roads,
        lambda: report_merge_coverage(selected_files, codes, output_dir, report_names),
    )
    return roads


def enrich_export_files(
    download_dir: str,
    predictions: DataFrame,
    surface_classes: DataFrame,
    output_dir: str,
    layout: FileLayout = ZIPPED_LAYOUT,
    report_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Enrich a directory of export files, publish them and return a status per country.

    Each country's files keep the CRS of its export and only that export's extra columns.
    Unreadable exports are logged and excluded from the output files and coverage lists.
    """
    spark = predictions.sparkSession
    naming = layout.naming
    predictions = current(predictions, naming)
    codes = prepare_lookup(distinct_raw_country_codes(predictions))
    listing = list_files(spark, download_dir)
    scan = scan_files(
        pin(listing.join(select_export_files(listing, naming), "file_name"))
    ).stored()

    country = naming.export_country(F.col("file_name"))
    export_roads = to_roads(scan.features(export_country=country)).drop("position")
    joined = enrich_roads(export_roads, predictions, surface_classes, codes=codes)
    enriched = with_published_geometry(joined)
    file_statuses = flag_predicted(
        scan.headers().withColumn("export_country", country), codes
    )
    files, roads = run_concurrently(
        spark, lambda: pin(file_statuses), lambda: materialize(enriched)
    )

    readable_files = files.filter(F.col("error").isNull())
    extra_column_names = F.array_except("columns", F.lit(list(EXPORT_ATTRIBUTES)))
    headers = readable_files.withColumn("extra_columns", extra_column_names)
    files_dir = storage.join(output_dir, "files")
    run_concurrently(
        spark,
        lambda: replace_road_files(
            roads, files_dir, CORE_COLUMNS, layout, headers=headers
        ),
        lambda: report_merge_coverage(readable_files, codes, output_dir, report_names),
        lambda: warn_about_exports(files, "file_name"),
        lambda: _warn_about_geometry(roads),
    )
    return _country_statuses(files, roads)


def _warn_about_geometry(roads: DataFrame) -> None:
    rejected_counts = (
        roads.filter(F.col("geometry_status") == "rejected")
        .groupBy("export_country")
        .count()
    )
    warn_about_rows(rejected_counts, "Roads with malformed or non-line geometry")


def _country_statuses(files: DataFrame, roads: DataFrame) -> DataFrame:
    country_metrics = roads.groupBy("export_country").agg(
        F.count("*").alias("rows_written"),
        # Predictions can only match through this code, so it is non-null exactly for matched rows.
        F.count("country_iso_a3").alias("matched_rows"),
        F.count_if(F.col(LABEL_COLUMN) == PAVED).alias("paved_rows"),
        km("osm_length").alias("total_road_length"),
    )
    is_unreadable = F.col("error").isNotNull()
    status = (
        F.when(is_unreadable, "unreadable")
        .when(F.col("has_predictions"), "merged")
        .otherwise("no_predictions")
    )
    file_statuses = files.select(
        "export_country",
        "file_name",
        status.alias("status"),
        F.when(is_unreadable, 0).otherwise(F.col("features")).alias("features"),
    )
    return file_statuses.join(country_metrics, "export_country", "left").fillna(0)
