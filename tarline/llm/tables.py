"""Read corpus tables from a directory using explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarline import storage

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality long, toxic long",
    "embeddings": "vec_id long, embedding array<double>, label long",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name``, widening narrower numeric types to match its schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        storage.join(data_dir, f"{name}.parquet")
    )
