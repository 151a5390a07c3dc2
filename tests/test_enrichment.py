"""Tests for enrichment, backfill and coverage rules against hand-computed expected rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tarline.operators import coverage
from tarline.operators.backfill import backfill_roads, filter_by_countries
from tarline.operators.enrich import enrich_roads
from tarline.operators.exports import select_export_roads
from tarline.operators.predictions import latest
from tarline.schemas import CORE_COLUMNS, FOLDER_ENTRIES
from tarline.sources.inputs import Inputs, iso_country_codes, default_surface_classes
from tests.building import exports, make_dataframe, prediction, predictions, road
from tests.comparing import assert_rows_equal, collect_rows

LABEL_COLUMNS = [
    "surface",
    "osm_surface_class",
    "combined_surface_osm_priority",
    "combined_surface_DL_priority",
]

# Each case is (export surface, prediction fields or None, expected LABEL_COLUMNS values).
SURFACE_CASES = {
    "no match": ("asphalt", None, ("asphalt", "paved", "paved", "paved")),
    "conflict": (
        "gravel",
        {"pred_class": "paved"},
        ("gravel", "unpaved", "unpaved", "paved"),
    ),
    "model only": (None, {"pred_class": "unpaved"}, (None, None, "unpaved", "unpaved")),
    "nothing": (None, {}, (None, None, None, None)),
    "override": (
        "dirt",
        {"osm_tags_surface": "asphalt", "osm_surface_class": "paved"},
        ("asphalt", "paved", "paved", "paved"),
    ),
    "class from the export's tag": (
        "dirt",
        {"osm_tags_surface": "asphalt"},
        ("asphalt", "unpaved", "unpaved", "unpaved"),
    ),
    "only the map-first label is trusted": (
        "asphalt",
        {
            "combined_surface_osm_priority": "unpaved",
            "combined_surface_dl_priority": "unpaved",
        },
        ("asphalt", "paved", "unpaved", "paved"),
    ),
    "case matters": ("Asphalt", None, ("Asphalt", None, None, None)),
    "compound": (
        "asphalt;gravel",
        {"pred_class": "paved"},
        ("asphalt;gravel", None, "paved", "paved"),
    ),
    "not metal": ("metal_grid", None, ("metal_grid", "unpaved", "unpaved", "unpaved")),
    "empty is not null": (
        "sett",
        {"osm_tags_surface": "", "pred_class": ""},
        ("", "paved", "paved", ""),
    ),
}


def enrich(spark, roads_df, *prediction_rows, **options):
    return enrich_roads(
        select_export_roads(roads_df),
        predictions(spark, *prediction_rows),
        default_surface_classes(spark),
        **options,
    )


def test_surface_rules(spark):
    cases = list(enumerate(SURFACE_CASES.items()))
    roads_df = exports(
        spark,
        *[
            road(road_id, str(road_id), name=name, surface=case[0])
            for road_id, (name, case) in cases
        ],
    )
    prediction_rows = [
        prediction(f"way/{road_id}", **case[1])
        for road_id, (_, case) in cases
        if case[1] is not None
    ]
    expected = [(name, *labels) for name, (_, _, labels) in SURFACE_CASES.items()]
    assert_rows_equal(
        enrich(spark, roads_df, *prediction_rows).select("name", *LABEL_COLUMNS),
        expected,
    )


def test_duplicate_join_keys_fan_out_and_null_keys_never_match(spark):
    roads_df = exports(
        spark,
        road(1, "5"),
        road(2, "5.0"),
        road(3, None),
        road(4, "6"),
        road(5, "5", "tza"),
    )
    prediction_rows = [
        prediction("way/5"),
        prediction("relation/5", country_iso_a3="ken,TZA"),
        prediction("way/"),
    ]
    expected = [(1, 5), (1, 5), (2, 5), (2, 5), (3, None), (5, 5)]
    assert_rows_equal(
        enrich(spark, roads_df, *prediction_rows).select("feature_id", "osm_id"),
        [*expected, (4, None)],
    )
    assert_rows_equal(
        enrich(spark, roads_df, *prediction_rows, keep_source_id=True).select(
            "feature_id", "osm_id"
        ),
        [*expected, (4, 6)],
    )


def test_country_without_predictions_keeps_ids_and_is_not_classified(spark):
    roads_df = exports(
        spark, road(1, "5", "usa_west", surface="asphalt", geometry="LINESTRING EMPTY")
    )
    enriched_df = enrich(spark, roads_df, prediction("way/5", country_iso_a3="USA"))
    assert_rows_equal(
        enriched_df.select("osm_id", *LABEL_COLUMNS, "geometry"),
        [(5, "asphalt", None, None, None, "LINESTRING EMPTY")],
    )


@pytest.mark.parametrize(
    "extras",
    [{}, {"source:max_speed": "source:max_speed", "a.b": "a.b", "urban": "urban_1"}],
)
def test_extra_columns_pass_through_with_suffix_on_name_collision(spark, extras):
    required_columns = [
        "file_name",
        F.lit(7e9).alias("osm_id"),
        "osm_type",
        "highway",
        "surface",
        "smoothness",
        "geometry",
    ]
    roads_df = exports(spark, road(1, None)).select(
        *required_columns, *[F.lit("x").alias(name) for name in extras]
    )
    enriched_df = enrich(spark, roads_df, prediction("way/7000000000"))
    assert enriched_df.columns == [
        "export_country",
        "file_name",
        *CORE_COLUMNS,
        *extras.values(),
        "geometry",
    ]
    assert enriched_df.first().osm_id == 7_000_000_000


def test_backfill_joins_tags_only_for_canonical_way_ids(spark):
    osm_ids = ["way/5", "relation/6", "way/007"]
    elements_df = spark.createDataFrame(
        [(osm_id, "way", {"name": osm_id}) for osm_id in osm_ids],
        "osm_id string, osm_type string, tags map<string,string>",
    )
    predictions_df = predictions(
        spark,
        *[prediction(osm_id, country="TJ") for osm_id in [*osm_ids, "way/8"]],
        prediction("way/5", country="tj"),
    )
    roads_df = backfill_roads(
        filter_by_countries(predictions_df, {"TJ": "TJK"}), elements_df
    )
    assert len(roads_df.columns) == 29
    assert_rows_equal(
        roads_df.select("osm_id", "name"),
        [(5, "way/5"), (6, None), (7, None), (8, None)],
    )


def test_latest_breaks_ties_from_left_to_right_with_nan_highest(spark):
    prediction_rows = [
        prediction("way/1", length=length, geometry=geometry)
        for length, geometry in [
            (None, "d"),
            (9.0, "c"),
            (float("nan"), "a"),
            (float("nan"), "b"),
        ]
    ]
    assert_rows_equal(
        latest(predictions(spark, *prediction_rows, prediction(None)), ["geometry"]),
        [("b",)],
    )


def test_merge_coverage_optionally_normalizes_country_codes(spark):
    predictions_df = predictions(
        spark,
        *[
            prediction("way/1", country_iso_a3=code)
            for code in ["KEN", "ken", "KEN,TZA", None]
        ],
    )
    countries_df = spark.createDataFrame([("KEN",), ("HTI",)], "export_country string")
    export_rows = [("in_both", "KEN"), ("export_only", "HTI")]
    unnormalized_rows = [("prediction_only", code) for code in ["ken", "KEN,TZA", None]]
    assert_rows_equal(
        coverage.compute_merge_coverage(countries_df, predictions_df),
        export_rows + unnormalized_rows,
    )
    assert_rows_equal(
        coverage.compute_merge_coverage(countries_df, predictions_df, normalize=True),
        [*export_rows, ("prediction_only", "TZA")],
    )


def test_coverage_audit_lists_countries_by_category(spark):
    totals = [("ken", 3.5), ("NAM", 0.0), ("hti", 0.0), ("npl", None), ("xkk", 2.0)]
    stats_df = spark.createDataFrame(totals, "country string, total_road_length double")
    folders = [
        "Africa/country=KE",
        "Africa/NA",
        "Asia/country=np",
        "Asia/country=TJ",
        "Europe/country=XK",
        "Asia/country=XK",
    ]
    entries_df = make_dataframe(
        spark,
        FOLDER_ENTRIES,
        [{"entry_path": path, "is_dir": True} for path in folders],
    )
    countries_by_category = {
        "without_predictions": ["hti", "xkk"],
        "with_predictions_wo_info": ["NAM"],
        "wo_info": ["hti", "NAM"],
        "without_alpha3": ["xk", "xk"],
    }
    expected = [
        (category, country)
        for category, countries in countries_by_category.items()
        for country in countries
    ]
    assert_rows_equal(
        coverage.audit_coverage(stats_df, entries_df, iso_country_codes(spark)),
        expected,
    )


def test_built_in_lookups_are_consistent_with_sample_tables(spark, sample_tables):
    inputs = Inputs.in_folder(spark, sample_tables)
    assert_rows_equal(default_surface_classes(spark), inputs.surface_classes())
    assert set(collect_rows(inputs.country_codes())) < set(
        collect_rows(iso_country_codes(spark))
    )
