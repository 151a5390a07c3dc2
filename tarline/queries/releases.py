"""Queries that build a release, update stored tables and compare versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarline.functions.measures import km, nan_to_null
from tarline.functions.surface import PAVED
from tarline.operators import changes
from tarline.operators.predictions import (
    current,
    filter_delivered,
    filter_previous_runs,
    split_off_last_delivery,
)
from tarline.operators.stats import LABEL_COLUMN
from tarline.plans import maintain
from tarline.plans.release import build_release_roads, run_release
from tarline.queries.backfill import BACKFILL_ROADS_SQL, BACKFILL_USA_SQL
from tarline.queries.common import (
    CURRENT_PREDICTIONS,
    DELIVERED_PREDICTIONS,
    ENRICHED,
    LATEST_PREDICTIONS,
    PREVIOUS_PREDICTIONS,
    PREDICTION_PROJECTION,
    PUBLISHED_METRICS,
    ROADS,
    COUNTRY_TOKENS,
    current_predictions,
    enriched_sql,
    export_roads,
    km_sql,
    latest_sql,
    tables,
)
from tarline.queries.coverage import COVERED_COUNTRIES
from tarline.runtime import new_temp_path
from tarline.settings import Settings
from tarline.sources.published import read_published
from tarline.versions import Table


def full_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run enrichment, both backfills, statistics and the audit, and return per-country metrics."""
    return run_release(
        spark, Settings(tables(spark, data_dir).paths, new_temp_path(spark, "release"))
    )


RELEASE_ROADS = f"""(
    WITH backfilled AS (
        SELECT lower(output_country) AS country, 'backfill' AS origin, *
        FROM (({BACKFILL_ROADS_SQL}) UNION ALL ({BACKFILL_USA_SQL})))
    FROM backfilled
    UNION ALL BY NAME
    SELECT lower(export_country) AS country, 'export' AS origin, * FROM {ENRICHED}
    WHERE lower(export_country) NOT IN (SELECT country FROM backfilled))"""
FULL_RELEASE_SQL = f"""
SELECT country, origin, count(*) AS road_rows, {PUBLISHED_METRICS},
    country IN {COVERED_COUNTRIES} AS covered
FROM {RELEASE_ROADS} GROUP BY country, origin"""


def release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize label changes per country between the published release and the next one."""
    inputs = tables(spark, data_dir)
    published_df = read_published(inputs.published_files(), ["osm_id", LABEL_COLUMN])
    next_release_df = build_release_roads(
        inputs.road_exports(),
        inputs.predictions(),
        inputs.osm_elements(),
        inputs.surface_classes(),
    )
    return changes.diff_releases(published_df, next_release_df)


def upsert_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the previous predictions, upsert the current ones, and return one row per road."""
    predictions = tables(spark, data_dir).predictions()
    table = Table(spark, new_temp_path(spark, "predictions"))
    maintain.init_prediction_table(table, filter_previous_runs(predictions))
    length_columns = [
        nan_to_null(name).alias(name) for name in ("length", "predicted_length")
    ]
    merged_df = maintain.merge_predictions(table, current(predictions))
    return merged_df.select(
        "osm_id",
        "action",
        "country",
        "pred_class",
        *length_columns,
        "mean_timestamp",
        "source_file",
    )


UPSERT_PREDICTIONS_SQL = f"""
WITH stored AS {latest_sql(PREVIOUS_PREDICTIONS)}, incoming AS {LATEST_PREDICTIONS}
SELECT osm_id, action, country, pred_class, if(isnan(length), NULL, length) AS length,
    if(isnan(predicted_length), NULL, predicted_length) AS predicted_length,
    mean_timestamp, source_file
FROM (SELECT *, if(osm_id IN (SELECT osm_id FROM stored), 'updated', 'inserted') AS action
      FROM incoming
      UNION ALL SELECT *, 'kept' FROM stored ANTI JOIN incoming USING (osm_id))"""


def prediction_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize class changes per country between the previous and current predictions."""
    predictions = tables(spark, data_dir).predictions()
    return changes.summarize_prediction_changes(
        filter_previous_runs(predictions), current(predictions)
    )


PREDICTION_CHANGES_SQL = f"""
SELECT if(n.osm_id IS NULL, o.country, n.country) AS country,
    CASE WHEN o.osm_id IS NULL THEN 'added' WHEN n.osm_id IS NULL THEN 'dropped' ELSE 'both' END
        AS presence,
    o.pred_class AS old_class, n.pred_class AS new_class, count(*) AS roads,
    {km_sql("if(n.osm_id IS NULL, o.length, n.length)")} AS km
FROM {latest_sql(PREVIOUS_PREDICTIONS)} o FULL JOIN {LATEST_PREDICTIONS} n ON o.osm_id = n.osm_id GROUP BY 1, 2, 3, 4"""


def prediction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the SCD Type 2 history of each road's predicted class."""
    history_df = changes.build_prediction_history(
        filter_delivered(tables(spark, data_dir).predictions())
    )
    return Table(spark, new_temp_path(spark, "history")).replace(history_df)


PREDICTION_HISTORY_SQL = f"""
WITH deliveries AS (
    SELECT osm_id, delivered_at, max(pred_class) AS pred_class FROM {DELIVERED_PREDICTIONS}
    WHERE osm_id IS NOT NULL AND pred_class IN ('paved', 'unpaved') GROUP BY ALL),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY osm_id ORDER BY delivered_at)
        - row_number() OVER (PARTITION BY osm_id, pred_class ORDER BY delivered_at) AS run
    FROM deliveries),
periods AS (
    SELECT osm_id, pred_class, min(delivered_at) AS valid_from, count(*) AS deliveries
    FROM runs GROUP BY osm_id, pred_class, run)
SELECT osm_id, (row_number() OVER w)::INTEGER AS version, pred_class, valid_from,
    lead(valid_from) OVER w AS valid_to, deliveries
FROM periods WINDOW w AS (PARTITION BY osm_id ORDER BY valid_from)"""


def refresh_enriched_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the enriched table from earlier deliveries, apply the latest, and compare metrics."""
    roads = export_roads(spark, data_dir)
    surface_classes = tables(spark, data_dir).surface_classes()
    earlier_deliveries, latest_delivery = split_off_last_delivery(
        current_predictions(spark, data_dir)
    )
    table = Table(spark, new_temp_path(spark, "enriched"))
    before_df = maintain.init_enriched_table(
        table, roads, earlier_deliveries, surface_classes
    )
    affected_roads = maintain.apply_delivery(
        table, roads, earlier_deliveries, latest_delivery, surface_classes
    )

    def compute_country_metrics(df: DataFrame, suffix: str) -> DataFrame:
        paved_km = km("osm_length", F.col(LABEL_COLUMN) == PAVED).alias(
            f"paved_km_{suffix}"
        )
        return df.groupBy("export_country").agg(
            F.count("*").alias(f"rows_{suffix}"), paved_km
        )

    return (
        compute_country_metrics(before_df, "before")
        .join(compute_country_metrics(table.read(), "after"), "export_country")
        .join(
            affected_roads.groupBy("export_country").count(), "export_country", "left"
        )
        .withColumn("touched_roads", F.coalesce("count", F.lit(0)))
        .select(
            "export_country",
            "touched_roads",
            "rows_before",
            "rows_after",
            "paved_km_before",
            "paved_km_after",
        )
    )


_COUNTRY_METRICS = f"""export_country, count(*) AS n, {km_sql("osm_length", f"{LABEL_COLUMN} = 'paved'")} AS km"""
REFRESH_ENRICHED_ROADS_SQL = f"""
WITH dated AS (
    SELECT unnest({COUNTRY_TOKENS}) AS export_country, {PREDICTION_PROJECTION},
        delivered_at = (SELECT max(delivered_at) FROM {CURRENT_PREDICTIONS}) AS is_new
    FROM {CURRENT_PREDICTIONS}),
touched AS (
    SELECT export_country, count(*) FILTER (
        EXISTS (FROM dated d
                WHERE is_new AND d.export_country = r.export_country AND d.osm_id = r.osm_number)
        OR export_country IN (SELECT export_country FROM dated GROUP BY 1 HAVING bool_and(is_new))
        ) AS touched_roads
    FROM {ROADS} r GROUP BY 1),
b AS (SELECT {_COUNTRY_METRICS} FROM {enriched_sql(ROADS, "(FROM dated WHERE NOT is_new)")} GROUP BY 1),
a AS (SELECT {_COUNTRY_METRICS} FROM {ENRICHED} GROUP BY 1)
SELECT export_country, touched_roads, b.n AS rows_before, a.n AS rows_after,
    b.km AS paved_km_before, a.km AS paved_km_after
FROM touched JOIN b USING (export_country) JOIN a USING (export_country)"""
