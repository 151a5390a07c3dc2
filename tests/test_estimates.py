"""Validate sketch estimates against exact counts and models against held-out roads."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tarline.operators import learning, sketches
from tarline.operators.predictions import filter_delivered
from tarline.queries import estimates
from tarline.queries.common import (
    CURRENT_PREDICTIONS,
    DELIVERED_PREDICTIONS,
    LATEST_PREDICTIONS,
)
from tarline.schemas import OSM_ELEMENTS
from tarline.sources.inputs import Inputs
from tests.building import make_dataframe, prediction, predictions
from tests.comparing import assert_rows_equal, collect_rows, run_sql

SPLIT_SQL = """CASE WHEN coalesce(osm_surface_class, '') NOT IN ('paved', 'unpaved') THEN 'unlabelled'
    WHEN right(osm_id, 1) IN ('0', '5') THEN 'test' ELSE 'train' END"""


@pytest.fixture(params=["awkward_tables", "large_tables"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close_to_distinct_counts(estimates_df, data_dir: str) -> None:
    sql = f"""SELECT if(grouping(country) = 1, 'world', 'country'), country, count(*),
        count(DISTINCT osm_id), count(DISTINCT osm_id) FILTER (pred_class IS NOT NULL)
        FROM {DELIVERED_PREDICTIONS} WHERE osm_id IS NOT NULL GROUP BY ROLLUP (country)"""
    exact_counts = collect_rows(run_sql(sql, data_dir))
    actual = {row[:3]: row[3:] for row in collect_rows(estimates_df)}
    assert actual == {row[:3]: pytest.approx(row[3:], rel=0.04) for row in exact_counts}


def test_approx_distinct_roads(spark, data_dir):
    assert_close_to_distinct_counts(
        estimates.approx_distinct_roads(spark, data_dir), data_dir
    )


def test_merges_sketches_from_separate_deliveries(spark, sample_tables):
    delivered_df = filter_delivered(
        Inputs.in_folder(spark, sample_tables).predictions()
    )
    early_df, late_df = (
        sketches.road_sketches(delivered_df.where(f"year(delivered_at) {condition}"))
        for condition in ("< 2024", ">= 2024")
    )
    assert_close_to_distinct_counts(
        sketches.estimate_distinct_roads(early_df.union(late_df)), sample_tables
    )


def test_approx_length_quantiles(spark, data_dir):
    sql = f"""SELECT country, pred_class, list(length ORDER BY length) FROM {CURRENT_PREDICTIONS}
        WHERE isfinite(length) AND length > 0 GROUP BY 1, 2"""
    lengths_by_group = {row[:2]: row[2] for row in collect_rows(run_sql(sql, data_dir))}
    for country, label, count, min_length, *quantiles, max_length in collect_rows(
        estimates.approx_length_quantiles(spark, data_dir)
    ):
        lengths = lengths_by_group.pop((country, label))
        assert (count, min_length, max_length) == (
            len(lengths),
            lengths[0],
            lengths[-1],
        )
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(lengths, value) + 1, bisect_right(lengths, value) + 1
            )
            assert any(
                abs(rank - probability * count) <= 0.005 * count + 1 for rank in ranks
            )
    assert not lengths_by_group


def test_approx_frequent_tags(spark, data_dir):
    sql = """SELECT tag.key, tag.value, count(*) FROM (SELECT unnest(map_entries(tags)) AS tag
        FROM osm_elements WHERE osm_type = 'way' AND tags['highway'] IS NOT NULL)
        WHERE tag.value IS NOT NULL GROUP BY 1, 2"""
    exact = {row[:2]: row[2] for row in collect_rows(run_sql(sql, data_dir))}
    total = sum(exact.values())
    actual = collect_rows(estimates.approx_frequent_tags(spark, data_dir))
    assert {tag for tag, count in exact.items() if count >= 0.001 * total} <= {
        row[:2] for row in actual
    }
    for key, value, count, total_tags in actual:
        assert total_tags == total
        assert exact[key, value] >= 0.0005 * total >= abs(count - exact[key, value])


def test_frequent_tags_when_cardinality_exceeds_sketch_capacity(spark):
    tag_value = (
        F.when(F.col("id") % 500 == 0, "common")
        .when(F.col("id") % 1100 == 1, "scarce")
        .otherwise(F.col("id").cast("string"))
    )
    elements_df = spark.range(0, 400_000, numPartitions=40).select(
        F.lit("way").alias("osm_type"),
        F.create_map(F.lit("highway"), F.lit("path"), F.lit("name"), tag_value).alias(
            "tags"
        ),
    )
    actual = dict(
        collect_rows(
            sketches.frequent_tags(elements_df).select("tag_value", "approx_count")
        )
    )
    assert actual == pytest.approx({"path": 400_000, "common": 800}, abs=400)


def relative_squared_error(scored_df, sql: str, data_dir: str) -> float:
    """Return the test-set MSE divided by that of a baseline predicting the training mean."""
    labels = run_sql(sql, data_dir).to_pandas()
    roads = labels.merge(
        scored_df.toArrow().to_pandas(), on=["osm_id", "role"], validate="one_to_one"
    )
    assert (
        len(roads) == len(labels) == scored_df.count() and roads.p.between(0, 1).all()
    )
    test = roads[roads.role == "test"]
    train_mean = roads[roads.role == "train"].target.mean()
    return ((test.p - test.target) ** 2).mean() / (
        (train_mean - test.target) ** 2
    ).mean()


def test_surface_classifier_outperforms_mean_baseline(spark, large_tables):
    scored_df = estimates.surface_classifier(spark, large_tables).withColumnRenamed(
        "p_paved", "p"
    )
    sql = f"SELECT osm_id, {SPLIT_SQL} AS role, (osm_surface_class = 'paved')::INT AS target FROM {LATEST_PREDICTIONS}"
    assert relative_squared_error(scored_df, sql, large_tables) < 0.8
    assert scored_df.where((F.col("p") >= 0.5) != (F.col("guess") == "paved")).isEmpty()


def test_prediction_reliability_outperforms_mean_baseline(spark, large_tables):
    scored_df = estimates.prediction_reliability(spark, large_tables).withColumnRenamed(
        "p_agree", "p"
    )
    sql = f"""SELECT osm_id, {SPLIT_SQL} AS role, (osm_surface_class = pred_class)::INT AS target
        FROM {LATEST_PREDICTIONS} WHERE pred_class IN ('paved', 'unpaved')"""
    assert relative_squared_error(scored_df, sql, large_tables) < 0.95


def test_models_handle_missing_and_invalid_inputs(spark, awkward_tables):
    for query, column in [
        (estimates.surface_classifier, "p_paved"),
        (estimates.prediction_reliability, "p_agree"),
    ]:
        assert all(
            0 <= p <= 1
            for (p,) in collect_rows(query(spark, awkward_tables).select(column))
        )


def test_held_out_roads_are_excluded_from_training(spark):
    held_out = [
        prediction(f"way/{way_id}", osm_surface_class="paved") for way_id in (10, 15)
    ]
    elements_df = make_dataframe(spark, OSM_ELEMENTS, [])
    assert_rows_equal(
        learning.classify_surfaces(predictions(spark, *held_out), elements_df).select(
            "p_paved"
        ),
        [(0.5,)] * 2,
    )
    df = predictions(spark, *held_out, prediction("way/1", osm_surface_class="unpaved"))
    assert_rows_equal(
        learning.classify_surfaces(df, elements_df).select("p_paved"), [(0.0,)] * 3
    )


def test_urban_area_clusters(spark, data_dir):
    sql = f"""SELECT country, urban_area, count(*), count(*) FILTER (label = 'paved') / count(*),
        count(osm_tags_surface) / count(*), count(pred_class) / count(*) FROM {LATEST_PREDICTIONS}
        WHERE urban = 1 AND country IS NOT NULL AND urban_area IS NOT NULL GROUP BY 1, 2"""
    clustered = estimates.urban_area_clusters(spark, data_dir).toArrow()
    assert_rows_equal(clustered.drop_columns("cluster"), run_sql(sql, data_dir))
    towns = clustered.to_pandas()
    shares = towns[list(learning.TOWN_SHARE_FEATURES)]
    inertia = (
        ((shares - shares.groupby(towns.cluster).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(towns.cluster) <= set(range(5))
    assert inertia <= 0.5 * ((shares - shares.mean()) ** 2).to_numpy().sum()


def test_fewer_towns_than_clusters(spark):
    df = predictions(
        spark,
        prediction("way/1", urban=1, urban_area="A"),
        prediction("way/2", urban=1, urban_area="B"),
    )
    assert_rows_equal(learning.cluster_towns(df).select("cluster"), [(0,), (0,)])
