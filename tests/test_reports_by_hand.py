"""Check every report against manually calculated results for a five-road dataset."""

from __future__ import annotations

from datetime import datetime
from hashlib import sha256

import pytest

from tarline.queries import quality, releases, summaries
from tests.building import line, prediction, road, write_tables
from tests.comparing import assert_rows_equal

LAST_YEAR = datetime(2023, 1, 1)
THIS_YEAR = datetime(2024, 1, 1)
KM_PER_DEGREE = 111.19508023353
OLDER_DELIVERY = {"source_file": "predictions_1.parquet", "delivered_at": LAST_YEAR}
URBAN_FIELDS = {"continent": "Africa", "urban": 1, "urban_area": "Town"}

URBAN_PRIMARY_ROAD = prediction(
    "way/1",
    **URBAN_FIELDS,
    osm_tags_highway="primary",
    osm_tags_surface="asphalt",
    osm_surface_class="paved",
    pred_class="paved",
    combined_surface_osm_priority="paved",
    combined_surface_dl_priority="paved",
    length=1000.0,
    predicted_length=400.0,
    mean_timestamp=datetime(2023, 12, 22),
    changeset_timestamp=datetime(2023, 12, 30),
    geometry=line((10, 0), (10.01, 0)),
)
BORDER_TRACK = prediction(
    "way/2",
    **URBAN_FIELDS,
    country_iso_a3="KEN,TZA",
    osm_tags_highway="track",
    pred_class="unpaved",
    combined_surface_osm_priority="unpaved",
    length=2300.9,
    predicted_length=2000.0,
    mean_timestamp=datetime(2023, 12, 12),
    geometry=line((20, 0), (20.02, 0)),
)
CONFLICTING_SURFACE_ROAD = prediction(
    "way/3",
    continent="Africa",
    urban=0,
    osm_tags_surface="gravel",
    osm_surface_class="paved",
    pred_class="unpaved",
    combined_surface_osm_priority="paved",
    combined_surface_dl_priority="unpaved",
    geometry=line((30, 0), (30.01, 0)),
)
INPUT_TABLES = {
    "predictions": [
        URBAN_PRIMARY_ROAD,
        URBAN_PRIMARY_ROAD,
        BORDER_TRACK,
        CONFLICTING_SURFACE_ROAD,
        prediction(
            "way/", continent="Africa", country="TZ", country_iso_a3=None, length=500.0
        ),
        prediction("way/1", pred_class="unpaved", length=900.0, **OLDER_DELIVERY),
        prediction("way/9", pred_class="paved", length=700.0, **OLDER_DELIVERY),
    ],
    "road_exports": [
        road(
            1, "1", highway="road", surface="dirt", geometry=line((10, 0), (10.01, 0))
        ),
        road(
            2, "2", highway="track", surface="Asphalt", geometry=line((181, 0), (0, 0))
        ),
        road(3, "2.0", surface="Asphalt", geometry=line((5, 5), (6, 6))),
        road(
            4,
            "x",
            highway="path",
            surface="asphalt;gravel",
            geometry=line((30.01, 0), (30, 0)),
        ),
        road(5, "7", "hti", highway="path", surface="Asphalt"),
    ],
    "osm_elements": [{"osm_id": "way/2", "tags": [("name", "Ridge")]}],
    "country_codes": [
        {"alpha2": "KE", "alpha3": "KEN"},
        {"alpha2": "TZ", "alpha3": "TZA"},
    ],
    "surface_classes": [
        {"surface": "asphalt", "surface_class": "paved"},
        {"surface": "gravel", "surface_class": "unpaved"},
        {"surface": "dirt", "surface_class": "unpaved"},
    ],
}

LABELLED_KM = (1.0, 2.3009, 1 / 3.3009)
NULL_TAGS = "smoothness name name_en width lanes oneway bridge layer source".split()
UNPAVED_BY_HASH = sorted(
    ["way/2", "way/3"], key=lambda osm_id: sha256(osm_id.encode()).hexdigest()
)

EXPECTED = {
    summaries.surface_rollup: [
        (0, None, None, None, 4, 3.8009, *LABELLED_KM),
        (1, "Africa", None, None, 4, 3.8009, *LABELLED_KM),
        (2, "Africa", "KE", None, 3, 3.3009, *LABELLED_KM),
        (2, "Africa", "TZ", None, 1, 0.5, 0.0, 0.0, None),
        (3, "Africa", "KE", "urban", 2, 3.3009, *LABELLED_KM),
        (3, "Africa", "KE", "rural", 1, 0.0, 0.0, 0.0, None),
        (3, "Africa", "TZ", "unknown", 1, 0.5, 0.0, 0.0, None),
    ],
    summaries.surface_by_highway: [
        ("KEN", "primary", 2, 2.0, 2.0, 2.0, 0.0),
        ("KEN", "track", 2, 4.6018, 0.0, 0.0, 0.0),
        ("KEN", "path", 1, 0.0, 0.0, 0.0, 0.0),
        ("HTI", "path", 1, 0.0, 0.0, 0.0, 0.0),
    ],
    summaries.urban_area_ranking: [("KE", 1, "Town", 2, 3300, 2300)],
    summaries.model_map_agreement: [("KE", 1, 0, 0, 1, 0.5, 1.0, 0.5, 0.0, 0.0)],
    summaries.label_source_breakdown: [
        ("KEN", "agree", 2, 0.4, 2.0, 0.8),
        ("KEN", "model_only", 2, 0.4, 4.6018, 4.0),
        ("KEN", "neither", 1, 0.2, 0.0, 0.0),
        ("HTI", "neither", 1, 1.0, 0.0, 0.0),
    ],
    summaries.imagery_age: [
        ("KE", 2023, 2, 1, 2.4, 15.0),
        ("KE", None, 1, 0, 0.0, None),
    ],
    summaries.mapping_candidates: [("KE", 1, "way/2", "unpaved", 2000.0, "Ridge")],
    summaries.border_roads: [("KEN", "TZA", 1, 2.3009, 2.3009)],
    summaries.surface_tiles: [
        (zoom, tile_x, 2 ** (zoom - 1), 1, *km)
        for zoom, tile_xs in [
            (6, (33, 35, 37)),
            (10, (540, 568, 597)),
            (14, (8647, 9102, 9557)),
        ]
        for tile_x, km in zip(
            tile_xs, [(1.0, 1.0, 0.0), (2.3009, 0.0, 2.3009), (0.0, 0.0, 0.0)]
        )
    ],
    summaries.review_sample: [
        ("way/1", "KE", "paved", 1, 1, 1.0),
        *[
            (osm_id, "KE", "unpaved", rank, 2, 1.0)
            for rank, osm_id in enumerate(UNPAVED_BY_HASH, 1)
        ],
    ],
    quality.join_match_report: [
        ("KEN", 4, 1, 0, 2, 1, 5, 0.75),
        ("HTI", 1, 0, 1, 0, 0, 1, 0.0),
    ],
    quality.duplicate_predictions: [("KEN", 1, 2, 1, 1, 1, 1.0)],
    quality.orphan_predictions: [
        ("KEN", "used", 3, 4.3009),
        ("KEN", "no_road", 1, 0.0),
        ("TZA", "no_export", 1, 2.3009),
        (None, "no_country", 1, 0.5),
    ],
    quality.stored_label_audit: [
        ("KE", "dl_priority", None, "unpaved", 1, 2.3009),
        ("KE", "class", "paved", "unpaved", 1, 0.0),
    ],
    quality.tag_override_report: [
        ("highway", "road", "primary", 2, 1, False),
        ("highway", None, "track", 1, 1, False),
        ("surface", "dirt", "asphalt", 2, 1, True),
    ],
    quality.unknown_surface_tags: [
        ("Asphalt", 3, 2, "KEN", "paved"),
        ("asphalt;gravel", 1, 1, "KEN", None),
    ],
    quality.country_code_audit: [
        ("KE", "KEN", "KEN", "agrees", 3),
        ("KE", "KEN,TZA", "KEN", "border", 1),
        ("TZ", None, "TZA", "no_alpha3", 1),
    ],
    quality.length_check: [
        ("KE", 4, 1, 2, 0.05 * KM_PER_DEGREE, 4.3009, 0.01 * KM_PER_DEGREE)
    ],
    quality.tag_completeness: [
        ("KEN", "highway", 3, 0.75, 3, "path", 1),
        ("KEN", "surface", 4, 1.0, 3, "Asphalt", 2),
        ("HTI", "highway", 1, 1.0, 1, "path", 1),
        ("HTI", "surface", 1, 1.0, 1, "Asphalt", 1),
        *[
            (code, tag, 0, 0.0, 0, None, 0)
            for code in ("KEN", "HTI")
            for tag in NULL_TAGS
        ],
    ],
    quality.match_by_endpoints: [(4, "KEN", 1, "way/3", "unpaved")],
    quality.validate_exports: [
        (2, "KEN", False, True, False, False, True),
        (3, "KEN", False, True, True, False, False),
        (4, "KEN", True, False, False, False, False),
        (5, "HTI", False, False, False, True, False),
    ],
    releases.prediction_changes: [
        ("KE", "both", "unpaved", "paved", 1, 1.0),
        ("KE", "added", None, "unpaved", 2, 2.3009),
        ("KE", "dropped", "paved", None, 1, 0.7),
        ("TZ", "added", None, None, 1, 0.5),
    ],
    releases.prediction_history: [
        ("way/1", 1, "unpaved", LAST_YEAR, THIS_YEAR, 1),
        ("way/1", 2, "paved", THIS_YEAR, None, 1),
        ("way/2", 1, "unpaved", THIS_YEAR, None, 1),
        ("way/3", 1, "unpaved", THIS_YEAR, None, 1),
        ("way/9", 1, "paved", LAST_YEAR, None, 1),
    ],
}


@pytest.fixture(scope="module")
def results(start_query, tmp_path_factory) -> dict:
    data_dir = write_tables(tmp_path_factory.mktemp("world"), **INPUT_TABLES)
    return {query: start_query(query, data_dir) for query in EXPECTED}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_report_matches_expected_rows(results, query):
    assert_rows_equal(results[query].result(), EXPECTED[query])
