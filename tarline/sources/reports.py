"""Readers for the single-file reports written by other jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarline.functions.names import quoted

_MANIFEST_SCHEMA = "map<string, struct<url string, timestamp string, dataset bigint, resources int, name string>>"


def read_csv(
    spark: SparkSession, path: str | list[str], schema: str | None = None
) -> DataFrame:
    """Read a CSV report without schema inference, preserving Namibia's country code ``NA``."""
    return spark.read.csv(path, schema=schema, header=True, escape='"', multiLine=True)


def read_country_totals(
    spark: SparkSession,
    path: str,
    country_column: str = "country",
    total_column: str = "total_road_length",
) -> DataFrame:
    """Read the given columns of a statistics file as ``country`` and ``total_road_length``."""
    return read_csv(spark, path).select(
        quoted(country_column).alias("country"),
        quoted(total_column).cast("double").alias("total_road_length"),
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a resource manifest into one row per country. Each country must be on its own line."""
    entry_json = F.concat(F.lit("{"), F.regexp_replace("value", r",\z", ""), F.lit("}"))
    lines = spark.read.text(path, lineSep="\n").filter(F.col("value").startswith('"'))
    return lines.select(
        F.explode(F.from_json(entry_json, _MANIFEST_SCHEMA)).alias(
            "country", "resource"
        )
    ).select("country", "resource.*")
