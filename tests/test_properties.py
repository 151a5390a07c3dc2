"""Property tests for invariants that must hold for any roads and predictions."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tarline.operators.coverage import compute_merge_coverage
from tarline.operators.enrich import enrich_roads
from tarline.operators.exports import select_export_roads
from tarline.operators.stats import METRICS, road_stats, sum_file_stats
from tarline.queries.common import enriched_rows
from tarline.schemas import CORE_COLUMNS
from tarline.sinks.road_files import FileLayout, replace_road_files
from tarline.sources.folders import list_files
from tarline.sources.inputs import default_surface_classes
from tarline.sources.published import compute_file_metrics
from tests.building import exports, prediction, predictions, road
from tests.comparing import assert_rows_equal, collect_rows

NUMBERS = st.integers(0, 4)
ROADS = st.lists(
    st.tuples(
        NUMBERS,
        st.sampled_from(["ken", "tza", "hti"]),
        st.sampled_from(["asphalt", "dirt", "clay", None]),
    ),
    min_size=5,
)
PREDICTIONS = st.lists(
    st.builds(
        prediction,
        NUMBERS.map("way/{}".format),
        country_iso_a3=st.sampled_from(["KEN", "KEN,TZA", ""]),
        pred_class=st.sampled_from(["paved", "unpaved", None]),
        length=st.one_of(st.none(), st.just(float("nan")), st.floats(0, 1e6)),
    ),
    min_size=5,
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(ROADS, PREDICTIONS, st.integers(1, 5))
def test_enrichment_counts_and_totals_reconcile(
    spark, road_rows, prediction_rows, num_partitions
):
    rows = [
        road(index, str(osm_number), country, surface=tag)
        for index, (osm_number, country, tag) in enumerate(road_rows)
    ]
    roads = select_export_roads(exports(spark, *rows).repartition(num_partitions))
    predictions_df = predictions(spark, *prediction_rows).repartition(
        6 - num_partitions
    )
    enriched = enrich_roads(roads, predictions_df, default_surface_classes(spark))

    prediction_counts = Counter(
        (row["osm_id"], code)
        for row in prediction_rows
        for code in row["country_iso_a3"].lower().split(",")
    )
    expected = [
        (index, max(prediction_counts[f"way/{osm_number}", country], 1))
        for index, (osm_number, country, _) in enumerate(road_rows)
    ]
    assert_rows_equal(enriched.groupBy("feature_id").count(), expected)

    for _, total, unpaved, paved, missing, _ in collect_rows(road_stats(enriched)):
        assert unpaved + paved + missing == pytest.approx(total)

    exported = compute_merge_coverage(roads, predictions_df).filter(
        "list_name != 'prediction_only'"
    )
    assert_rows_equal(
        exported.select("country_iso_a3"),
        {(country.upper(),) for _, country, _ in road_rows},
    )


@pytest.mark.parametrize(
    "layout",
    [FileLayout(("gpkg",)), FileLayout(zipped=True, rows_per_file=7)],
    ids=["whole", "pieces"],
)
def test_statistics_are_independent_of_file_layout(
    spark, awkward_tables, tmp_path, layout
):
    roads = enriched_rows(spark, awkward_tables)
    replace_road_files(roads, str(tmp_path), CORE_COLUMNS, layout)
    actual = sum_file_stats(compute_file_metrics(list_files(spark, str(tmp_path))))
    assert_rows_equal(actual.select("country", *METRICS), road_stats(roads))
