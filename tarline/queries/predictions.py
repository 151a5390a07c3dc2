"""Queries that filter, project and partition predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarline.functions import ids
from tarline.functions.measures import km
from tarline.operators.predictions import (
    explode_by_country,
    published_columns,
    distinct_raw_country_codes,
)
from tarline.plans.coverage import write_prediction_tree
from tarline.queries.common import (
    CURRENT_PREDICTIONS,
    PREDICTION_PROJECTION,
    PREDICTION_NUMBER,
    COUNTRY_PREDICTIONS,
    current_predictions,
    km_sql,
    tables,
)
from tarline.runtime import new_temp_path


def scan_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows from the current model's prediction files."""
    return current_predictions(spark, data_dir)


SCAN_PREDICTIONS_SQL = f"SELECT * FROM {CURRENT_PREDICTIONS}"


def project_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current predictions with their published column names."""
    return current_predictions(spark, data_dir).select(published_columns())


PROJECT_PREDICTIONS_SQL = f"SELECT {PREDICTION_PROJECTION} FROM {CURRENT_PREDICTIONS}"


def predictions_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode current predictions by country, with numeric IDs for the enrichment join."""
    return explode_by_country(current_predictions(spark, data_dir))


PREDICTIONS_BY_COUNTRY_SQL = f"SELECT * FROM {COUNTRY_PREDICTIONS}"


def filter_country_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions by export country and the raw alpha-3 value that matched it."""
    grouped = predictions_by_country(spark, data_dir).groupBy(
        "export_country", "country_iso_a3"
    )
    return grouped.agg(F.count("*").alias("prediction_rows"))


FILTER_COUNTRY_TOKEN_SQL = f"""
SELECT export_country, country_iso_a3, count(*) AS prediction_rows FROM {COUNTRY_PREDICTIONS} GROUP BY ALL"""


def filter_country_alpha2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current predictions whose country exactly matches a known alpha-2 code."""
    country_codes = tables(spark, data_dir).country_codes()
    return current_predictions(spark, data_dir).join(
        country_codes, F.col("country") == F.col("alpha2"), "left_semi"
    )


FILTER_COUNTRY_ALPHA2_SQL = f"""
SELECT * FROM {CURRENT_PREDICTIONS} WHERE country IN (SELECT alpha2 FROM country_codes)"""


def distinct_prediction_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw alpha-3 values in the current predictions."""
    return distinct_raw_country_codes(current_predictions(spark, data_dir))


DISTINCT_PREDICTION_CODES_SQL = (
    f"SELECT DISTINCT country_iso_a3 FROM {CURRENT_PREDICTIONS}"
)


def numeric_osm_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prediction's raw and numeric OSM ID."""
    numeric_id = ids.prediction_number(F.col("osm_id")).alias("osm_number")
    return tables(spark, data_dir).predictions().select("osm_id", numeric_id)


NUMERIC_OSM_ID_SQL = (
    f"SELECT osm_id, {PREDICTION_NUMBER} AS osm_number FROM predictions"
)


def way_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prediction's ID and the way key used to look it up in the raw OSM data."""
    return numeric_osm_id(spark, data_dir).select(
        "osm_id", ids.way_key(F.col("osm_number")).alias("way_key")
    )


WAY_KEY_SQL = (
    f"SELECT osm_id, 'way/' || {PREDICTION_NUMBER} AS way_key FROM predictions"
)


def write_partition_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write current predictions partitioned by continent and country; return partition totals."""
    partitioned = write_prediction_tree(
        current_predictions(spark, data_dir), new_temp_path(spark, "prediction-tree")
    )
    return partitioned.groupBy("continent", "country").agg(
        F.count("*").alias("prediction_rows"),
        F.count_distinct("osm_id").alias("roads"),
        km("length").alias("km"),
    )


WRITE_PARTITION_TREE_SQL = f"""
SELECT nullif(continent, '') AS continent, nullif(upper(country), '') AS country,
    count(*) AS prediction_rows, count(DISTINCT osm_id) AS roads, {km_sql("length")} AS km
FROM {CURRENT_PREDICTIONS} GROUP BY 1, 2"""
