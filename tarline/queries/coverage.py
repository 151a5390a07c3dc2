"""Queries for country coverage across exports, predictions and statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarline import storage
from tarline.operators import coverage
from tarline.operators.exports import select_export_files
from tarline.plans import coverage as jobs
from tarline.queries.common import (
    SELECTED_EXPORT_FILES,
    CURRENT_PREDICTIONS,
    COUNTRY_PREDICTIONS,
    current_predictions,
    tables,
)
from tarline.queries.enrichment import (
    ENRICHED_COUNTRY_STATS_SQL,
    enriched_country_stats,
)
from tarline.runtime import new_temp_path
from tarline.settings import STATS_FILE
from tarline.sources.reports import read_csv


def _export_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_export_files(tables(spark, data_dir).road_exports()).select(
        "export_country"
    )


def country_has_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each export country has any current predictions."""
    return coverage.flag_predicted(
        _export_countries(spark, data_dir), current_predictions(spark, data_dir)
    )


COUNTRY_HAS_PREDICTIONS_SQL = f"""
SELECT export_country, export_country IN (SELECT export_country FROM {COUNTRY_PREDICTIONS}) AS has_predictions
FROM {SELECTED_EXPORT_FILES}"""


def merge_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the lists of countries with only an export, only predictions, or both."""
    return jobs.report_merge_coverage(
        _export_countries(spark, data_dir),
        current_predictions(spark, data_dir),
        new_temp_path(spark, "coverage"),
    )


MERGE_COVERAGE_SQL = f"""
WITH exported AS ({COUNTRY_HAS_PREDICTIONS_SQL})
SELECT if(has_predictions, 'in_both', 'export_only') AS list_name, export_country AS country_iso_a3
FROM exported
UNION ALL
SELECT 'prediction_only', * FROM (
    SELECT country_iso_a3 FROM {CURRENT_PREDICTIONS}
    EXCEPT SELECT export_country FROM exported WHERE has_predictions)"""


def write_country_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the coverage lists to CSV and read them back; empty and null codes are read as null."""
    output_dir = new_temp_path(spark, "coverage")
    jobs.report_merge_coverage(
        _export_countries(spark, data_dir),
        current_predictions(spark, data_dir),
        output_dir,
    )
    return read_csv(spark, output_dir, "country_iso_a3 string").select(
        "_metadata.file_name", "country_iso_a3"
    )


WRITE_COUNTRY_LISTS_SQL = f"""
SELECT list_name || '.csv' AS file_name, nullif(country_iso_a3, '') AS country_iso_a3
FROM ({MERGE_COVERAGE_SQL})"""


def sorted_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coverage lists sorted by list name and country code, as in the report files."""
    coverage_df = coverage.compute_merge_coverage(
        _export_countries(spark, data_dir), current_predictions(spark, data_dir)
    )
    return coverage_df.orderBy("list_name", "country_iso_a3")


SORTED_REPORTS_SQL = f"SELECT * FROM ({MERGE_COVERAGE_SQL}) ORDER BY 1, 2 NULLS FIRST"


def _merge_coverage_list(
    spark: SparkSession, data_dir: str, list_name: str
) -> DataFrame:
    return (
        sorted_reports(spark, data_dir)
        .filter(F.col("list_name") == list_name)
        .drop("list_name")
    )


def _merge_coverage_list_sql(list_name: str) -> str:
    return f"SELECT country_iso_a3 FROM ({MERGE_COVERAGE_SQL}) WHERE list_name = '{list_name}'"


def countries_in_both(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export countries that have predictions."""
    return _merge_coverage_list(spark, data_dir, "in_both")


COUNTRIES_IN_BOTH_SQL = _merge_coverage_list_sql("in_both")


def countries_export_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export countries that have no predictions."""
    return _merge_coverage_list(spark, data_dir, "export_only")


COUNTRIES_EXPORT_ONLY_SQL = _merge_coverage_list_sql("export_only")


def countries_prediction_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw prediction alpha-3 values that do not exactly match an enriched country."""
    return _merge_coverage_list(spark, data_dir, "prediction_only")


COUNTRIES_PREDICTION_ONLY_SQL = _merge_coverage_list_sql("prediction_only")


def partition_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count prediction partition directories, files and rows per country code."""
    inputs = tables(spark, data_dir)
    return coverage.reconcile_folders(
        inputs.folder_entries(),
        current_predictions(spark, data_dir),
        inputs.country_codes(),
    )


COUNTRY_FOLDERS = """(
    SELECT entry_path, upper(regexp_extract(entry_path, '[^/=]*$')) AS code FROM folder_entries
    WHERE is_dir AND len(string_split(entry_path, '/')) = 2)"""
COVERED_COUNTRIES = (
    f"(SELECT lower(alpha3) FROM {COUNTRY_FOLDERS} JOIN country_codes ON code = alpha2)"
)
PARTITION_COUNTRIES_SQL = f"""
WITH tree AS (
    SELECT code, count(DISTINCT d.entry_path) AS folders, count(f.entry_path) AS files
    FROM {COUNTRY_FOLDERS} d LEFT JOIN folder_entries f
        ON NOT f.is_dir AND regexp_extract(f.entry_path, '(?s)^(.*)/', 1) = d.entry_path
    GROUP BY code),
delivered AS (
    SELECT upper(country) AS code, count(*) AS n FROM {CURRENT_PREDICTIONS}
    WHERE country IS NOT NULL GROUP BY 1)
SELECT code, lower(alpha3) AS alpha3, coalesce(folders, 0) AS folders, coalesce(files, 0) AS files,
    coalesce(n, 0) AS prediction_rows
FROM tree FULL JOIN delivered USING (code) LEFT JOIN country_codes ON code = alpha2"""


def iso_alpha3_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each known country code in the prediction partitions or rows to its alpha-3 code."""
    return (
        partition_countries(spark, data_dir)
        .filter(F.col("alpha3").isNotNull())
        .select("code", "alpha3")
    )


ISO_ALPHA3_LOOKUP_SQL = f"""
SELECT code, alpha3 FROM ({PARTITION_COUNTRIES_SQL}) WHERE alpha3 IS NOT NULL"""


def unmapped_alpha2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return codes missing from the ISO lookup, with their partition and prediction row counts."""
    unmapped = partition_countries(spark, data_dir).filter(F.col("alpha3").isNull())
    return unmapped.select(
        F.lower("code").alias("country"), "folders", "prediction_rows"
    )


UNMAPPED_ALPHA2_SQL = f"""
SELECT lower(code) AS country, folders, prediction_rows
FROM ({PARTITION_COUNTRIES_SQL}) WHERE alpha3 IS NULL"""


def coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute published file statistics, then list uncovered, zero-length or unmapped countries."""
    inputs = tables(spark, data_dir)
    output_dir = new_temp_path(spark, "audit")
    stats_path = storage.join(output_dir, STATS_FILE)
    stats = jobs.report_country_stats(inputs.published_files(), stats_path)
    if storage.file_size(stats_path) is None:
        return jobs.report_audit(
            stats, inputs.folder_entries(), inputs.country_codes(), output_dir
        )
    return jobs.audit_stats_file(
        stats_path, inputs.folder_entries(), inputs.country_codes(), output_dir
    )


def _audit_list(spark: SparkSession, data_dir: str, list_name: str) -> DataFrame:
    inputs = tables(spark, data_dir)
    audit_df = coverage.audit_coverage(
        enriched_country_stats(spark, data_dir),
        inputs.folder_entries(),
        inputs.country_codes(),
    )
    return audit_df.filter(F.col("list_name") == list_name).drop("list_name")


def stats_without_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched countries that have no prediction partition."""
    return _audit_list(spark, data_dir, "without_predictions")


STATS_WITHOUT_PREDICTIONS_SQL = f"""
SELECT country FROM ({ENRICHED_COUNTRY_STATS_SQL}) WHERE country NOT IN {COVERED_COUNTRIES}"""


def zero_length_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched countries with zero total road length."""
    return _audit_list(spark, data_dir, "wo_info")


ZERO_LENGTH_COUNTRIES_SQL = f"""
SELECT country FROM ({ENRICHED_COUNTRY_STATS_SQL}) WHERE total_road_length = 0"""


def empty_with_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched countries with a prediction partition but zero total road length."""
    return _audit_list(spark, data_dir, "with_predictions_wo_info")


EMPTY_WITH_PREDICTIONS_SQL = (
    f"{ZERO_LENGTH_COUNTRIES_SQL} AND country IN {COVERED_COUNTRIES}"
)
