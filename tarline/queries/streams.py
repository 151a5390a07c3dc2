"""Queries that replay an input table through a streaming job and return the job's output table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tarline.queries.catalog import LATEST_RESOURCE_SQL
from tarline.queries.common import (
    CURRENT_PREDICTIONS,
    DELIVERED_PREDICTIONS,
    EXPORT_FILES,
    EXPORT_NUMBER,
    COUNTRY_PREDICTIONS,
    COUNTRY_TOKENS,
    enriched_sql,
    km_sql,
    latest_sql,
    metrics_sql,
    tables,
)
from tarline.runtime import new_temp_path
from tarline.sources.inputs import TABLES
from tarline.streaming import jobs
from tarline.streaming.arrivals import replay
from tarline.versions import Table

_ROAD_COLUMNS = (
    "file_name",
    "export_country",
    "feature_id",
    "osm_id",
    "highway",
    "surface",
    "osm_surface_class",
    "pred_class",
    "combined_surface_osm_priority",
    "combined_surface_DL_priority",
    "osm_length",
    "predicted_length",
)
_RESOURCE_COLUMNS = (
    "country",
    "download_url",
    "created",
    "dataset_index",
    "resource_index",
    "resources_seen",
)


def _replay_as_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    start_job: Callable[[DataFrame, str], StreamingQuery],
) -> DataFrame:
    path = new_temp_path(spark, "stream")
    start_job(
        replay(spark, tables(spark, data_dir).paths[table_name], TABLES[table_name]),
        path,
    ).awaitTermination()
    return Table(spark, path).read()


def stream_enrich_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich export roads as they arrive and append them to a table."""
    inputs = tables(spark, data_dir)

    def start_enrichment(exports: DataFrame, path: str) -> StreamingQuery:
        return jobs.enrich_arrivals(
            exports, inputs.predictions(), inputs.surface_classes(), path
        )

    return _replay_as_stream(spark, data_dir, "road_exports", start_enrichment).select(
        *_ROAD_COLUMNS
    )


_ALL_ROADS = f"""(
    SELECT *, {EXPORT_NUMBER} AS osm_number FROM road_exports JOIN {EXPORT_FILES} USING (file_name)
    WHERE export_country IS NOT NULL)"""
STREAM_ENRICH_ROADS_SQL = f"""
SELECT {", ".join(_ROAD_COLUMNS)} FROM {enriched_sql(_ALL_ROADS, COUNTRY_PREDICTIONS)}"""


def stream_country_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running kilometre totals per country, deduplicating redelivered rows."""
    return _replay_as_stream(spark, data_dir, "predictions", jobs.track_country_totals)


STREAM_COUNTRY_STATS_SQL = f"""
SELECT lower(code) AS country, count(*) AS prediction_rows,
    {metrics_sql("length", "combined_surface_dl_priority", "osm_tags_surface")}
FROM (SELECT *, unnest({COUNTRY_TOKENS}) AS code FROM (SELECT DISTINCT * FROM {CURRENT_PREDICTIONS})) GROUP BY 1"""


def stream_latest_resource(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest export for each country as catalog entries arrive."""
    return _replay_as_stream(
        spark, data_dir, "dataset_catalog", jobs.track_newest_resources
    ).select(*_RESOURCE_COLUMNS)


STREAM_LATEST_RESOURCE_SQL = (
    f"SELECT {', '.join(_RESOURCE_COLUMNS)} FROM ({LATEST_RESOURCE_SQL})"
)


def stream_current_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest prediction for each road and sum kilometres by country and class."""
    return jobs.surface_totals(
        _replay_as_stream(spark, data_dir, "predictions", jobs.track_latest_predictions)
    )


STREAM_CURRENT_SURFACE_SQL = f"""
SELECT country, pred_class, count(*) AS roads, {km_sql("length")} AS km
FROM {latest_sql(DELIVERED_PREDICTIONS)} GROUP BY 1, 2"""


def stream_monthly_imagery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate incoming predictions by country and image capture month, counting late arrivals."""
    return _replay_as_stream(spark, data_dir, "predictions", jobs.track_imagery_months)


STREAM_MONTHLY_IMAGERY_SQL = f"""
SELECT country, date_trunc('month', mean_timestamp)::TIMESTAMP AS month_start,
    count(*) AS prediction_rows, count(*) FILTER (pred_class = 'paved') AS paved_rows,
    count(*) FILTER (delivered_at > mean_timestamp + INTERVAL 90 DAY) AS late_rows,
    {km_sql("predicted_length")} AS seen_km
FROM {CURRENT_PREDICTIONS} WHERE mean_timestamp IS NOT NULL GROUP BY 1, 2"""


def stream_published_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update country statistics as published files arrive, deduplicating across file formats."""
    return jobs.published_totals(
        _replay_as_stream(
            spark, data_dir, "published_files", jobs.track_published_files
        )
    )
