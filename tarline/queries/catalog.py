"""Queries on the catalog and its archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarline import storage
from tarline.functions.times import iso_time, parse_catalog_time
from tarline.operators import catalog
from tarline.plans import ingest
from tarline.queries.common import tables
from tarline.runtime import new_temp_path
from tarline.settings import MANIFEST_FILE
from tarline.sinks.reports import write_manifest
from tarline.sources.reports import read_manifest

TRIAL_COUNTRY_LIMIT = 2


def catalog_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the catalog to one row per resource, keeping the raw values."""
    return catalog.flatten(tables(spark, data_dir).dataset_catalog())


CATALOG_FLATTEN_SQL = """
SELECT dataset_index, (i - 1)::INTEGER AS resource_index, r.name, r.download_url, r.created
FROM (SELECT dataset_index, unnest(resources) AS r, generate_subscripts(resources, 1) AS i
      FROM dataset_catalog)"""


def parse_catalog_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resource's raw and parsed creation timestamp."""
    parsed = parse_catalog_time(F.col("created")).alias("parsed")
    return catalog_flatten(spark, data_dir).select(
        "dataset_index", "resource_index", "created", parsed
    )


_PARSED_TIMESTAMP = r"""CASE WHEN regexp_full_match(created,
    '\d{4}-\d\d?-\d\d?T\d\d?:\d\d?:\d\d?(\.\d{1,6})?') AND created NOT LIKE '0000%'
    THEN try_strptime(split_part(created, '.', 1), '%Y-%m-%dT%H:%M:%S')
        + to_microseconds(rpad(split_part(created, '.', 2), 6, '0')::BIGINT) END"""
_ISO_TIMESTAMP = "replace(strftime(created, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')"
PARSE_CATALOG_TIMESTAMP_SQL = f"""
SELECT dataset_index, resource_index, created, {_PARSED_TIMESTAMP} AS parsed FROM ({CATALOG_FLATTEN_SQL})"""


def catalog_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all resources with country, timestamp and status; write invalid ones to a table."""
    return ingest.validate_catalog(
        tables(spark, data_dir).dataset_catalog(),
        new_temp_path(spark, "rejected-resources"),
    )


CATALOG_RESOURCES_SQL = f"""
SELECT dataset_index, resource_index, name, download_url, country, parsed AS created,
    CASE WHEN coalesce(name, '') = '' THEN 'no_name'
        WHEN coalesce(download_url, '') = '' THEN 'no_url'
        WHEN coalesce(r.created, '') = '' THEN 'no_time'
        WHEN country IS NULL THEN 'no_country'
        WHEN parsed IS NULL THEN 'bad_time' ELSE 'ok' END AS status
FROM (SELECT *, {_PARSED_TIMESTAMP} AS parsed,
          nullif(regexp_extract(name, '(?s)^export_(.*?)_roads_lines_', 1), '') AS country
      FROM ({CATALOG_FLATTEN_SQL})) r"""


def valid_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resources that have a country, a valid timestamp and a URL."""
    return catalog.filter_valid_resources(tables(spark, data_dir).dataset_catalog())


VALID_RESOURCES_SQL = (
    f"SELECT * EXCLUDE (status) FROM ({CATALOG_RESOURCES_SQL}) WHERE status = 'ok'"
)


def iso_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid resource's timestamp in the ISO 8601 format used by the manifest."""
    created_iso = iso_time(F.col("created")).alias("created_iso")
    return valid_resources(spark, data_dir).select(
        "dataset_index", "resource_index", created_iso
    )


ISO_TIMESTAMP_SQL = f"""
SELECT dataset_index, resource_index, {_ISO_TIMESTAMP} AS created_iso FROM ({VALID_RESOURCES_SQL})"""


def latest_resource(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's latest resource and its number of valid resources."""
    return catalog.get_latest_resources(tables(spark, data_dir).dataset_catalog()).drop(
        "first_seen"
    )


LATEST_RESOURCE_SQL = f"""
SELECT country, dataset_index, resource_index, name, download_url, created,
    count(*) OVER (PARTITION BY country) AS resources_seen
FROM ({VALID_RESOURCES_SQL})
QUALIFY 1 = row_number() OVER (
    PARTITION BY country ORDER BY created DESC, dataset_index, resource_index)"""


def first_n_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog's first N countries with their latest resource, for a trial download."""
    latest_resources = catalog.get_latest_resources(
        tables(spark, data_dir).dataset_catalog()
    )
    created_iso = iso_time(F.col("created")).alias("created_iso")
    return catalog.take_first_countries(latest_resources, TRIAL_COUNTRY_LIMIT).select(
        "place", "country", "download_url", created_iso
    )


FIRST_N_COUNTRIES_SQL = f"""
SELECT place::INTEGER AS place, country, download_url, {_ISO_TIMESTAMP} AS created_iso
FROM (SELECT country, row_number() OVER (ORDER BY min([dataset_index, resource_index])) AS place
      FROM ({VALID_RESOURCES_SQL}) GROUP BY country)
JOIN ({LATEST_RESOURCE_SQL}) USING (country) WHERE place <= {TRIAL_COUNTRY_LIMIT}"""


def write_manifest_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the manifest of latest resources and read it back."""
    manifest_path = storage.join(new_temp_path(spark, "manifest"), MANIFEST_FILE)
    write_manifest(latest_resource(spark, data_dir), manifest_path)
    return read_manifest(spark, manifest_path)


WRITE_MANIFEST_JSON_SQL = f"""
SELECT country, download_url AS url, {_ISO_TIMESTAMP} AS "timestamp", dataset_index AS dataset,
    resource_index AS resources, name
FROM ({LATEST_RESOURCE_SQL})"""


def ingest_into(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Ingest the catalog, writing the manifest and a ``downloads`` directory to ``output_dir``."""
    inputs = tables(spark, data_dir)
    download_dir = storage.join(output_dir, "downloads")
    manifest_path = storage.join(output_dir, MANIFEST_FILE)
    return ingest.ingest_catalog(
        inputs.dataset_catalog(), inputs.export_archives(), download_dir, manifest_path
    )


def ingest_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each country's latest export, record it in the manifest and extract its archive."""
    return ingest_into(spark, data_dir, new_temp_path(spark, "ingest"))


def archive_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each stored archive and return its members, or a status explaining why it has none."""
    return ingest.extract_archives(
        tables(spark, data_dir).export_archives(), new_temp_path(spark, "archives")
    )
