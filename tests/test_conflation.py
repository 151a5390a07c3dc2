"""Tests for conflation, which matches predictions to roads by geometry."""

from __future__ import annotations

import math
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tarline.functions.globe import METRES_PER_DEGREE
from tarline.operators.conflation import conflate_by_shape
from tarline.operators.exports import select_export_roads
from tarline.queries.common import (
    CURRENT_PREDICTIONS,
    PREDICTION_NUMBER,
    ROADS,
    COUNTRY_TOKENS,
    current_predictions,
    export_roads,
    parsed_geometry_sql,
)
from tarline.runtime import get_shared_folder
from tests.building import exports, line, prediction, predictions, road
from tests.comparing import assert_rows_equal, collect_rows, run_sql


@pytest.mark.parametrize(("longitude", "latitude"), [(0, 0), (179.999, 70)])
def test_matches_split_merged_and_redrawn_roads(spark, longitude, latitude):
    def make_wkt(*offsets_m: tuple) -> str:
        metres_per_lon_degree = METRES_PER_DEGREE * math.cos(math.radians(latitude))
        coordinates = [
            (longitude + x / metres_per_lon_degree, latitude + y / METRES_PER_DEGREE)
            for x, y in offsets_m
        ]
        return line(*[((x + 180) % 360 - 180, y) for x, y in coordinates])

    predictions_df = predictions(
        spark,
        prediction("way/1", pred_class="paved", geometry=make_wkt((0, 0), (600, 0))),
        prediction(
            "way/2", pred_class="unpaved", geometry=make_wkt((600, 0), (600, 300))
        ),
        prediction(
            "way/3", pred_class="unpaved", geometry=make_wkt((0, 14), (300, 14))
        ),
        prediction("way/4", geometry="LINESTRING (0 0"),
    )
    roads_df = exports(
        spark,
        road(1, "split", geometry=make_wkt((350, 0), (500, 0))),
        road(2, "merged", geometry=make_wkt((600, 300), (600, 0), (600, 0), (0, 0))),
        road(3, "redrawn", geometry=make_wkt((0, 10), (111, 12), (300, 10))),
        road(4, "crossing", geometry=make_wkt((400, -12), (400, 12))),
        road(5, "too far", geometry=make_wkt((0, -17), (600, -17))),
        road(6, "mostly elsewhere", geometry=make_wkt((100, 0), (-500, 0))),
        road(7, "other country", "tza", geometry=make_wkt((0, 0), (600, 0))),
        road(8, "1", geometry=make_wkt((0, 0), (600, 0))),
        road(9, None, geometry="POINT (0 0)"),
        road(10, None, geometry=line((179.9, 95), (-179.9, 0))),
    )
    result = (
        conflate_by_shape(select_export_roads(roads_df), predictions_df)
        .toArrow()
        .sort_by("feature_id")
    )
    matches = result.select(
        ["feature_id", "matched_osm_id", "predictions", "pred_class", "covered_share"]
    )
    assert_rows_equal(
        matches,
        [
            (1, "way/1", 1, "paved", 1.0),
            (2, "way/1", 2, "paved", 1.0),
            (3, "way/3", 1, "unpaved", 1.0),
        ],
    )
    assert result["road_m"].to_pylist() == pytest.approx([150, 900, 300], rel=0.01)
    assert result["mean_offset_m"].to_pylist() == pytest.approx([0, 0, 3], abs=0.1)


def test_prefers_identical_geometry_among_dense_candidates_and_at_the_pole(
    spark, caplog
):
    def make_street_wkt(north_m: float) -> str:
        return line(
            (10, north_m / METRES_PER_DEGREE), (10.002, north_m / METRES_PER_DEGREE)
        )

    later_delivery = datetime(2024, 6, 1)
    polar_wkt = line((0, 89.999), (180, 89.999))
    outlier_wkt = line((20, 0), (20.001, 0), (-120, 40))
    predictions_df = predictions(
        spark,
        prediction("way/1", geometry=make_street_wkt(0.5)),
        *[
            prediction(
                f"w/{n}", delivered_at=later_delivery, geometry=make_street_wkt(n / 10)
            )
            for n in range(6, 40)
        ],
        prediction("way/old", geometry=polar_wkt),
        prediction("way/resent", delivered_at=later_delivery, geometry=polar_wkt),
        prediction("way/stray", geometry=outlier_wkt),
    )
    geometries = [
        make_street_wkt(0.5),
        polar_wkt,
        line((20, 0), (20.0005, 0)),
        "POINT (0 0)",
        line((1, 1), (1, 1)),
    ]
    roads_df = exports(
        spark, *[road(n, None, geometry=wkt) for n, wkt in enumerate(geometries)]
    )
    result_df = conflate_by_shape(
        select_export_roads(roads_df), predictions_df, shard_rows=5
    )
    assert_rows_equal(
        result_df.select("feature_id", "matched_osm_id", "predictions"),
        [(0, "way/1", 1), (1, "way/resent", 1), (2, "way/stray", 1)],
    )
    assert "Roads without a line to compare: 3 KEN; 4 KEN" in caplog.text


def test_subsegments_are_not_materialized(spark):
    def list_parquet_files() -> set[Path]:
        return set(Path(get_shared_folder(spark)).rglob("*.parquet"))

    def make_highway_wkt(north_m: float) -> str:
        return line(
            *[(x / METRES_PER_DEGREE, north_m / METRES_PER_DEGREE) for x in (0, 29_900)]
        )

    existing_files = list_parquet_files()
    segment_count = 60
    result_df = conflate_by_shape(
        select_export_roads(
            exports(spark, road(1, None, geometry=make_highway_wkt(14.9)))
        ),
        predictions(spark, prediction("way/1", geometry=make_highway_wkt(0))),
    )
    assert_rows_equal(
        result_df.select("matched_osm_id", "covered_share"), [("way/1", 1.0)]
    )
    assert (
        max(
            pq.read_metadata(path).num_rows
            for path in list_parquet_files() - existing_files
        )
        == segment_count
    )


def test_recovers_masked_osm_ids(spark, sample_tables):
    sql = f"""SELECT feature_id, list(p.osm_id) FROM {parsed_geometry_sql(ROADS)} r
        JOIN (SELECT osm_id, {PREDICTION_NUMBER} AS osm_number, unnest({COUNTRY_TOKENS}) AS export_country
              FROM {parsed_geometry_sql(CURRENT_PREDICTIONS)} WHERE shape IS NOT NULL) p
        USING (export_country, osm_number) WHERE shape IS NOT NULL GROUP BY 1"""
    expected_ids = dict(collect_rows(run_sql(sql, sample_tables)))
    masked_roads_df = export_roads(spark, sample_tables).withColumn(
        "osm_id", F.lit(None).cast("string")
    )
    matched_ids = dict(
        collect_rows(
            conflate_by_shape(
                masked_roads_df, current_predictions(spark, sample_tables)
            ).select("feature_id", "matched_osm_id")
        )
    )
    assert sum(
        matched_ids.get(feature_id) in ids for feature_id, ids in expected_ids.items()
    ) > 0.98 * len(expected_ids)
