"""Queries that compute estimates using sketches and machine learning models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarline.operators import learning, sketches
from tarline.operators.predictions import filter_delivered
from tarline.queries.common import current_predictions, tables
from tarline.runtime import new_temp_path
from tarline.versions import Table


def approx_distinct_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct roads per country and globally from stored, incremental sketches."""
    table = Table(spark, new_temp_path(spark, "road-sketches"))
    table.append(
        sketches.road_sketches(filter_delivered(tables(spark, data_dir).predictions()))
    )
    return sketches.estimate_distinct_roads(table.read())


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate road length quantiles per country and predicted class."""
    return sketches.length_quantiles(current_predictions(spark, data_dir))


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent tag values on raw OSM roads."""
    return sketches.frequent_tags(tables(spark, data_dir).osm_elements())


def surface_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each road's probability of being paved, training on roads with an OSM surface."""
    return learning.classify_surfaces(
        current_predictions(spark, data_dir), tables(spark, data_dir).osm_elements()
    )


def prediction_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each prediction's probability of agreeing with OSM, for confidence filtering."""
    return learning.prediction_reliability(current_predictions(spark, data_dir))


def urban_area_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster urban areas by their roads' paved share, OSM coverage and imagery coverage."""
    return learning.cluster_towns(current_predictions(spark, data_dir))
