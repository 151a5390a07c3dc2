"""Find each country's latest road export in a catalog snapshot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarline.functions.names import DEFAULT_NAMING, NamingConvention
from tarline.functions.times import parse_catalog_time


def flatten(catalog: DataFrame) -> DataFrame:
    """Explode to one row per resource, including null entries, with a 0-based ``resource_index``."""
    entries = catalog.select(
        "dataset_index", F.posexplode("resources").alias("resource_index", "entry")
    )
    return entries.select(
        "dataset_index",
        "resource_index",
        "entry.name",
        "entry.download_url",
        "entry.created",
    )


def _is_blank(col_name: str) -> Column:
    return F.col(col_name).isNull() | (F.col(col_name) == "")


def resources(
    catalog: DataFrame, naming: NamingConvention = DEFAULT_NAMING
) -> DataFrame:
    """Return all resources with ``country``, parsed time and ``status`` (ok or a failure reason)."""
    country = naming.resource_country(F.col("name"))
    created = parse_catalog_time(F.col("created"))
    status = (
        F.when(_is_blank("name"), "no_name")
        .when(_is_blank("download_url"), "no_url")
        .when(_is_blank("created"), "no_time")
        .when(country.isNull(), "no_country")
        .when(created.isNull(), "bad_time")
        .otherwise("ok")
    )
    return flatten(catalog).select(
        "dataset_index",
        "resource_index",
        "name",
        "download_url",
        country.alias("country"),
        created.alias("created"),
        status.alias("status"),
    )


def filter_valid_resources(
    catalog: DataFrame, naming: NamingConvention = DEFAULT_NAMING
) -> DataFrame:
    """Return the resources that have a country, a valid timestamp and a URL."""
    return resources(catalog, naming).filter(F.col("status") == "ok").drop("status")


def get_latest_resources(
    catalog: DataFrame, naming: NamingConvention = DEFAULT_NAMING
) -> DataFrame:
    """Return each country's latest resource of any format, preferring the first listed on a tie.

    ``resources_seen`` counts the country's valid resources and ``first_seen`` is the catalog
    position of the first. This is a single aggregation, so it also supports streaming DataFrames.
    """
    sort_key = F.struct(
        "created",
        F.bitwise_not("dataset_index").alias("earlier_dataset"),
        F.bitwise_not("resource_index").alias("earlier_resource"),
        "dataset_index",
        "resource_index",
        "name",
        "download_url",
    )
    countries = (
        filter_valid_resources(catalog, naming)
        .groupBy("country")
        .agg(
            F.max(sort_key).alias("newest"),
            F.count("*").alias("resources_seen"),
            F.min(F.struct("dataset_index", "resource_index")).alias("first_seen"),
        )
    )
    fields = ("dataset_index", "resource_index", "name", "download_url", "created")
    return countries.select(
        "country",
        *[f"newest.{name}" for name in fields],
        "resources_seen",
        "first_seen",
    )


def take_first_countries(latest_resources: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` countries in catalog order, with their rank in ``place``."""
    first_countries = latest_resources.orderBy("first_seen").limit(limit)
    return first_countries.withColumn(
        "place", F.row_number().over(Window.orderBy("first_seen"))
    )
