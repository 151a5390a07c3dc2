"""Builders for small DataFrames with the input table schemas. Omitted columns default to null."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tarline import schemas
from tarline.sources.inputs import TABLES

CURRENT_FILE = "predictions_updated_1.parquet"


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    assert all(set(row) <= set(schema.names) for row in rows)
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, schema: StructType, rows: list[dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def prediction(osm_id: str | None, **values) -> dict:
    defaults = {
        "country": "KE",
        "country_iso_a3": "KEN",
        "source_file": CURRENT_FILE,
        "delivered_at": datetime(2024, 1, 1),
    }
    return {**defaults, "osm_id": osm_id, **values}


def predictions(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_dataframe(spark, schemas.PREDICTIONS, list(rows))


def road(feature_id: int, osm_id: str | None, country: str = "ken", **values) -> dict:
    defaults = {
        "file_name": f"export_{country}_roads_lines_shp.shp",
        "crs": "EPSG:4326",
    }
    return {**defaults, "feature_id": feature_id, "osm_id": osm_id, **values}


def exports(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_dataframe(spark, schemas.ROAD_EXPORTS, list(rows))


def line(*points: tuple) -> str:
    return (
        "LINESTRING (" + ", ".join(" ".join(map(str, point)) for point in points) + ")"
    )


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(rows.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()
