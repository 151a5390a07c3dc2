"""Quarantine invalid input rows before they reach a release."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarline import storage
from tarline.operators.quality import flag_exports, prediction_error_reason
from tarline.operators.scale import repeat_rows
from tarline.schemas import PREDICTIONS, require_columns
from tarline.versions import Table


def validate_predictions(predictions: DataFrame, output_dir: str) -> DataFrame:
    """Split predictions into the ``accepted`` and ``quarantine`` tables; count verdicts per file.

    ``accepted`` holds the deduplicated valid rows, with their occurrence count in ``copies``.
    ``quarantine`` holds the invalid and duplicate rows, with all their columns and a ``verdict``.
    """
    require_columns(predictions.schema, PREDICTIONS, "predictions")
    spark = predictions.sparkSession
    validated = predictions.withColumn("verdict", prediction_error_reason())

    valid_rows = (
        validated.filter(F.col("verdict").isNull())
        .groupBy(predictions.columns)
        .agg(F.count("*").alias("copies"))
    )
    accepted = Table(spark, storage.join(output_dir, "accepted")).replace(valid_rows)
    duplicate_counts = accepted.filter(F.col("copies") > 1).withColumn(
        "copies", F.col("copies") - 1
    )
    duplicate_rows = repeat_rows(duplicate_counts, "copies").withColumn(
        "verdict", F.lit("repeat")
    )
    invalid_rows = validated.filter(F.col("verdict").isNotNull())
    quarantine = Table(spark, storage.join(output_dir, "quarantine")).replace(
        invalid_rows.unionByName(duplicate_rows)
    )

    verdicts = quarantine.select("source_file", "verdict").union(
        accepted.select("source_file", F.lit("ok"))
    )
    return verdicts.groupBy("source_file", "verdict").agg(
        F.count("*").alias("prediction_rows")
    )


def validate_exports(roads: DataFrame, table_path: str) -> DataFrame:
    """Write export roads that cannot be joined, counted or rendered, as full rows with flags."""
    return Table(roads.sparkSession, table_path).replace(flag_exports(roads))
