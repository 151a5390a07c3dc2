"""Data quality queries for input validation and join diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarline.operators import conflation, matching, quality
from tarline.plans import quarantine
from tarline.queries.common import (
    SELECTED_EXPORT_FILES,
    CURRENT_PREDICTIONS,
    PREDICTION_NUMBER,
    ROADS,
    COUNTRY_PREDICTIONS,
    COUNTRY_TOKENS,
    current_predictions,
    export_roads,
    km_sql,
    parsed_geometry_sql,
    tables,
)
from tarline.runtime import new_temp_path
from tarline.schemas import EXPORT_EXTRAS, PREDICTIONS

PROFILED_TAGS = ["highway", "surface", "smoothness", *EXPORT_EXTRAS]

_ROAD_JOIN_CONDITION = "p.export_country = r.export_country AND p.osm_id = r.osm_number"


def validate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid and duplicate predictions, and count rows by file and verdict."""
    inputs = tables(spark, data_dir)
    inputs.check("predictions")
    return quarantine.validate_predictions(
        inputs.predictions(), new_temp_path(spark, "validated")
    )


VALIDATE_PREDICTIONS_SQL = f"""
SELECT source_file, verdict, count(*) AS prediction_rows FROM (
    SELECT source_file, CASE
        WHEN {PREDICTION_NUMBER} IS NULL THEN 'bad_id'
        WHEN coalesce(len({COUNTRY_TOKENS}), 0) = 0 THEN 'no_country'
        WHEN length IS NULL OR NOT isfinite(length) OR length <= 0 THEN 'bad_length'
        WHEN pred_class NOT IN ('paved', 'unpaved') THEN 'bad_class'
        WHEN isnan(predicted_length) OR predicted_length < 0 OR predicted_length > length
            THEN 'bad_predicted_length'
        WHEN row_number() OVER (PARTITION BY {", ".join(PREDICTIONS.names)}) > 1 THEN 'repeat'
        ELSE 'ok' END AS verdict
    FROM predictions)
GROUP BY ALL"""


def validate_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine export roads that fail ID, highway or geometry checks, and return their flags."""
    flagged_df = quarantine.validate_exports(
        export_roads(spark, data_dir), new_temp_path(spark, "quarantine")
    )
    return flagged_df.select("feature_id", "export_country", *quality.EXPORT_FLAGS)


VALIDATE_EXPORTS_SQL = f"""
SELECT * FROM (
    SELECT feature_id, export_country, osm_number IS NULL AS bad_id,
        count(osm_number) OVER (PARTITION BY export_country, osm_number) > 1 AS repeated_id,
        coalesce(highway, '') = '' AS no_highway, shape IS NULL AS bad_geometry,
        coalesce(len(list_filter(vertices, lambda v: abs(v[1]) > 180 OR abs(v[2]) > 90)), 0) > 0
            AS off_globe
    FROM {parsed_geometry_sql(ROADS)})
WHERE bad_id OR repeated_id OR no_highway OR bad_geometry OR off_globe"""


def join_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count export roads with zero, one or multiple matching predictions per country."""
    return quality.join_match_report(
        export_roads(spark, data_dir), current_predictions(spark, data_dir)
    )


JOIN_MATCH_REPORT_SQL = f"""
SELECT export_country, count(*) AS roads, count(*) - count(osm_number) AS bad_ids,
    count(osm_number) FILTER (n = 0) AS unmatched, count(*) FILTER (n = 1) AS matched_once,
    count(*) FILTER (n > 1) AS matched_many, sum(greatest(n, 1))::BIGINT AS joined_rows,
    count(*) FILTER (n > 0) / count(*) AS match_rate
FROM (SELECT r.export_country, feature_id, osm_number, count(p.osm_id) AS n
      FROM {ROADS} r LEFT JOIN {COUNTRY_PREDICTIONS} p ON {_ROAD_JOIN_CONDITION} GROUP BY ALL)
GROUP BY 1"""


def duplicate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate prediction join keys, which inflate published row counts and lengths."""
    return quality.duplicate_predictions(current_predictions(spark, data_dir))


DUPLICATE_PREDICTIONS_SQL = f"""
SELECT export_country, osm_number, count(*) AS prediction_rows, count(DISTINCT osm_id) AS id_texts,
    count(DISTINCT source_file) AS files, count(DISTINCT pred_class) AS classes,
    coalesce(list_sum((list(length ORDER BY length DESC) FILTER (NOT isnan(length)))[2:]), 0) / 1000
        AS surplus_km
FROM (SELECT *, unnest({COUNTRY_TOKENS}) AS export_country, {PREDICTION_NUMBER} AS osm_number
      FROM {CURRENT_PREDICTIONS})
WHERE osm_number IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1"""


def orphan_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the predictions used or dropped during enrichment, by country and reason."""
    return quality.orphan_predictions(
        current_predictions(spark, data_dir), export_roads(spark, data_dir)
    )


ORPHAN_PREDICTIONS_SQL = f"""
SELECT export_country, outcome, count(*) AS prediction_rows, {km_sql("osm_length")} AS km FROM (
    SELECT export_country, osm_length, CASE
        WHEN export_country NOT IN (SELECT export_country FROM {SELECTED_EXPORT_FILES}) THEN 'no_export'
        WHEN osm_id IS NULL THEN 'bad_id'
        WHEN NOT EXISTS (FROM {ROADS} r WHERE {_ROAD_JOIN_CONDITION}) THEN 'no_road'
        ELSE 'used' END AS outcome
    FROM {COUNTRY_PREDICTIONS} p
    UNION ALL SELECT NULL, length, 'no_country' FROM {CURRENT_PREDICTIONS} WHERE coalesce(len({COUNTRY_TOKENS}), 0) = 0)
GROUP BY 1, 2"""


def stored_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored classes and labels that violate the rules; backfill publishes them unchecked."""
    return quality.stored_label_audit(
        current_predictions(spark, data_dir), tables(spark, data_dir).surface_classes()
    )


STORED_LABEL_AUDIT_SQL = f"""
WITH p AS (FROM {CURRENT_PREDICTIONS} LEFT JOIN surface_classes ON surface = osm_tags_surface)
SELECT country, field, "stored", expected, count(*) AS prediction_rows, {km_sql("length")} AS km
FROM (SELECT country, length, 'class' AS field, osm_surface_class AS "stored",
          surface_class AS expected FROM p
      UNION ALL SELECT country, length, 'osm_priority', combined_surface_osm_priority,
          coalesce(osm_surface_class, pred_class) FROM p
      UNION ALL SELECT country, length, 'dl_priority', combined_surface_dl_priority,
          coalesce(pred_class, osm_surface_class) FROM p)
WHERE "stored" IS DISTINCT FROM expected GROUP BY 1, 2, 3, 4"""


def tag_override_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report export tag values overridden by predictions, and whether the surface class changes."""
    surface_classes = tables(spark, data_dir).surface_classes()
    return quality.tag_overrides(
        export_roads(spark, data_dir),
        current_predictions(spark, data_dir),
        surface_classes,
    )


TAG_OVERRIDE_REPORT_SQL = f"""
WITH compared AS (
    SELECT r.export_country, unnest(['highway', 'surface']) AS tag,
        unnest([highway, surface]) AS export_value,
        unnest([osm_tags_highway, osm_tags_surface]) AS prediction_value
    FROM {ROADS} r JOIN {COUNTRY_PREDICTIONS} p ON {_ROAD_JOIN_CONDITION})
SELECT tag, export_value, prediction_value, count(*) AS pairs,
    count(DISTINCT export_country) AS countries,
    coalesce(bool_or(tag = 'surface' AND a.surface_class <> b.surface_class), false) AS class_flips
FROM compared
LEFT JOIN surface_classes a ON a.surface = export_value
LEFT JOIN surface_classes b ON b.surface = prediction_value
WHERE prediction_value IS NOT NULL AND prediction_value IS DISTINCT FROM export_value
GROUP BY 1, 2, 3"""


def unknown_surface_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find surface values missing from the lookup table and suggest a class after normalization."""
    return quality.unknown_surface_tags(
        export_roads(spark, data_dir), tables(spark, data_dir).surface_classes()
    )


UNKNOWN_SURFACE_TAGS_SQL = f"""
WITH counts AS (
    SELECT surface, export_country, count(*) AS n FROM {ROADS}
    WHERE surface NOT IN (SELECT surface FROM surface_classes) AND surface IS NOT NULL
    GROUP BY ALL),
missed AS (
    SELECT surface, sum(n)::BIGINT AS roads, count(*) AS countries,
        first(export_country ORDER BY n DESC, export_country) AS top_country,
        list_filter(list_transform(string_split(lower(surface), ';'), lambda i: trim(i, ' ')),
            lambda i: i <> '') AS items
    FROM counts GROUP BY surface)
SELECT surface, roads, countries, top_country, surface_class AS suggested_class
FROM missed LEFT JOIN (SELECT surface_class, list(surface) AS words FROM surface_classes GROUP BY 1)
    ON len(items) > 0 AND list_has_all(words, items)"""


def country_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the predictions' alpha-2 and alpha-3 country codes for consistency."""
    return quality.country_code_audit(
        current_predictions(spark, data_dir), tables(spark, data_dir).country_codes()
    )


COUNTRY_CODE_AUDIT_SQL = f"""
SELECT country, country_iso_a3, alpha3 AS expected_alpha3,
    CASE WHEN coalesce(country, '') = '' THEN 'no_alpha2' WHEN alpha3 IS NULL THEN 'unknown_alpha2'
        WHEN coalesce(len({COUNTRY_TOKENS}), 0) = 0 THEN 'no_alpha3'
        WHEN NOT list_contains({COUNTRY_TOKENS}, alpha3) THEN 'conflict'
        WHEN len({COUNTRY_TOKENS}) > 1 THEN 'border' ELSE 'agrees' END AS verdict,
    count(*) AS prediction_rows
FROM {CURRENT_PREDICTIONS} LEFT JOIN country_codes ON alpha2 = upper(country) GROUP BY 1, 2, 3, 4"""


def length_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored lengths with lengths computed from the geometry, per country."""
    return quality.length_check(current_predictions(spark, data_dir))


LENGTH_CHECK_SQL = f"""
WITH roads AS (
    SELECT country, if(isnan(length), NULL, length) AS given,
        list_sum(list_transform(shape, lambda l: list_sum(list_transform(range(1, len(l)),
            lambda i: 2 * 6371008.8 * asin(sqrt(least(1,
                sin(radians(l[i + 1][2] - l[i][2]) / 2) ** 2
                + cos(radians(l[i][2])) * cos(radians(l[i + 1][2]))
                    * sin(radians(l[i + 1][1] - l[i][1]) / 2) ** 2))))))) AS measured
    FROM {parsed_geometry_sql(CURRENT_PREDICTIONS)}
    WHERE len(list_filter(vertices, lambda v: abs(v[1]) > 180 OR abs(v[2]) > 90)) = 0)
SELECT country, count(*) AS checked, count(*) - count(given) AS no_length,
    count(*) FILTER (abs(given - measured) > 0.05 * measured) AS off_rows,
    {km_sql("measured")} AS measured_km, {km_sql("given")} AS stored_km,
    {km_sql("measured", "given IS NULL")} AS recoverable_km
FROM roads GROUP BY 1"""


def tag_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of each published tag in each country's export."""
    return quality.tag_completeness(export_roads(spark, data_dir), PROFILED_TAGS)


TAG_COMPLETENESS_SQL = f"""
WITH counts AS (
    SELECT export_country, tag, nullif(v, '') AS v, count(*) AS n
    FROM (SELECT export_country, unnest({PROFILED_TAGS}) AS tag,
              unnest([{", ".join(PROFILED_TAGS)}]) AS v FROM {ROADS})
    GROUP BY 1, 2, 3)
SELECT export_country, tag, coalesce(sum(n) FILTER (v IS NOT NULL), 0)::BIGINT AS filled,
    filled / sum(n) AS filled_share, count(v) AS distinct_values,
    first(v ORDER BY n DESC, v) FILTER (v IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_count
FROM counts GROUP BY 1, 2"""


def match_by_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match export roads with changed or unparseable IDs to predictions by their endpoints."""
    return matching.match_by_endpoints(
        export_roads(spark, data_dir), current_predictions(spark, data_dir)
    )


_ENDPOINTS = "list_sort([vertices[1][:2], vertices[-1][:2]]) AS ends"
MATCH_BY_ENDPOINTS_SQL = f"""
WITH lost AS (
    SELECT feature_id, export_country, {_ENDPOINTS}
    FROM {parsed_geometry_sql(ROADS)} r ANTI JOIN {COUNTRY_PREDICTIONS} p ON {_ROAD_JOIN_CONDITION} WHERE shape IS NOT NULL),
offered AS (
    SELECT unnest({COUNTRY_TOKENS}) AS export_country, osm_id, delivered_at, pred_class, {_ENDPOINTS}
    FROM {parsed_geometry_sql(CURRENT_PREDICTIONS)} WHERE shape IS NOT NULL AND osm_id IS NOT NULL)
SELECT feature_id, export_country, count(DISTINCT osm_id) AS candidates,
    min(osm_id) AS matched_osm_id,
    first(pred_class ORDER BY osm_id, delivered_at DESC, pred_class DESC NULLS LAST) AS pred_class
FROM lost JOIN offered USING (export_country, ends) GROUP BY 1, 2"""


def conflate_by_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match split, merged or redrawn export roads to predictions by their line geometry."""
    return conflation.conflate_by_shape(
        export_roads(spark, data_dir), current_predictions(spark, data_dir)
    )
