"""Tests for the data skew and large-input helpers, and the main queries' physical plans."""

from __future__ import annotations

import contextlib
import io
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tarline import runtime
from tarline.operators import scale
from tarline.operators.backfill import filter_by_countries
from tarline.queries import enrichment, summaries
from tarline.queries.common import current_predictions
from tests.comparing import assert_matches_sql, assert_rows_equal


def explain_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def make_skewed_dataframe(spark, num_rows: int, value_column: str):
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 10 != 1, F.col("id"))
    return spark.range(num_rows).select(
        key.alias("key"), F.col("id").alias(value_column)
    )


def test_skew_left_join_uses_inner_join_for_hot_keys(spark):
    left = make_skewed_dataframe(spark, 40, "a")
    right = make_skewed_dataframe(spark, 600, "b").filter("b > 20")
    joined = scale.skew_left_join(left, right, ["key"], hot_rows=50)
    assert "Union" in explain_plan(joined)
    assert_rows_equal(joined, left.join(right, "key", "left"))
    assert "Union" not in explain_plan(scale.skew_left_join(left, right, ["key"]))


@pytest.fixture
def cluster_like(spark):
    """Disable automatic broadcast joins and lower AQE partition thresholds to a few kilobytes."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        spark.conf.set(name, value)


def largest_partition_fraction(df) -> float:
    sizes = (
        df.select(F.spark_partition_id(), "*")
        .toArrow()[0]
        .value_counts()
        .field("counts")
    )
    return max(sizes.to_pylist()) / sum(sizes.to_pylist())


def test_hot_key_is_split_across_partitions_on_either_join_side(spark, cluster_like):
    df = make_skewed_dataframe(spark, 90_000, "value").dropna()
    keys = spark.range(90_000).toDF("key")
    assert largest_partition_fraction(keys.join(df, "key", "left")) > 0.25
    assert (
        largest_partition_fraction(
            scale.skew_left_join(keys, df, ["key"], hot_rows=5000)
        )
        < 0.2
    )
    counts = df.groupBy("key").count()
    assert largest_partition_fraction(df.join(counts, "key")) > 0.3
    assert (
        largest_partition_fraction(df.join(scale.prepare_for_skew_join(counts), "key"))
        < 0.2
    )


def test_rows_are_numbered_across_partitions(spark):
    df = make_skewed_dataframe(spark, 3000, "value").fillna(-1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        numbered = scale.number_rows(df, ["key"], [F.desc("value")])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = df.withColumn(
        "place", F.row_number().over(Window.partitionBy("key").orderBy(F.desc("value")))
    )
    assert_rows_equal(numbered, expected)
    assert_rows_equal(
        scale.number_rows(df, ["key"]).drop("value"), expected.drop("value")
    )


def test_only_dataframes_within_row_limit_are_pinned_in_memory(spark):
    df = spark.range(100)
    in_memory = scale.pin(df, max_rows=100)
    on_disk = scale.pin(df, max_rows=99)
    assert not in_memory.inputFiles() and on_disk.inputFiles()
    assert_rows_equal(in_memory, df)
    assert_rows_equal(on_disk, df)


def test_prefilter_skips_broadcast_above_key_limit(spark):
    df, keys = spark.range(100), spark.range(10)
    assert scale.prefilter_by_keys(df, keys, max_keys=10).count() == 10
    assert scale.prefilter_by_keys(df, keys, max_keys=9) is df


def test_rows_are_repeated_in_chunks(spark):
    counts = spark.createDataFrame(
        [("a", 0), ("b", 1), ("c", 10), ("d", 25)], "name string, times long"
    )
    assert_rows_equal(
        scale.repeat_rows(counts, "times", chunk=10).groupBy("name").count(),
        counts.filter("times > 0"),
    )


def test_large_input_enrichment_path_matches_sql(spark, sample_tables, monkeypatch):
    monkeypatch.setattr(scale, "SMALL_INPUT_BYTES", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", 2000)
    try:
        stats = enrichment.enriched_country_stats(spark, sample_tables)
        plan = explain_plan(stats)
        assert_matches_sql(stats, enrichment.ENRICHED_COUNTRY_STATS_SQL, sample_tables)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffle_keys = [
        re.sub(r"#\w+", "", keys)
        for keys in re.findall(r"hashpartitioning\((.*?), \d+\)", plan)
    ]
    assert (
        len(shuffle_keys) == 3 and shuffle_keys.count("export_country, osm_number") == 2
    )
    assert not re.search("Python|Arrow|NestedLoop|Cartesian|geometry", plan)


def test_country_and_file_filters_are_pushed_down(spark, sample_tables):
    plan = explain_plan(
        filter_by_countries(
            current_predictions(spark, sample_tables), {"TJ": "TJK", "XK": "XKK"}
        )
    )
    assert (
        "In(country, [TJ,XK])" in plan
        and "StringStartsWith(source_file,predictions_updated_)" in plan
    )


def test_window_group_limits_are_applied_before_shuffle(spark, sample_tables):
    plan = explain_plan(summaries.mapping_candidates(spark, sample_tables))
    assert "row_number(), 1, Partial" in plan and "row_number(), 100, Partial" in plan
    assert "geometry" not in plan


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    files = runtime.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_join_side_is_broadcast_only_within_size_limits(spark, monkeypatch):
    df = spark.range(10).withColumn("text", F.repeat(F.lit("x"), 100))
    assert scale.fits_broadcast(df, 10) and not scale.fits_broadcast(df, 9)
    monkeypatch.setattr(scale, "MAX_BROADCAST_BYTES", 999)
    assert not scale.fits_broadcast(df, 10)
    assert_rows_equal(scale.materialize_join_side(df), df)
