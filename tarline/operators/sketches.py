"""Approximate aggregations using bounded-size sketches, which avoid shuffling raw rows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarline.functions.measures import is_finite, total

# 2^14 registers: 16 KiB per sketch and a standard error of 0.8%.
HLL_REGISTER_BITS = 14
QUANTILE_ACCURACY = 2_000
_MERGE_BUCKETS = 256


def road_sketches(predictions: DataFrame) -> DataFrame:
    """Compute per-country row counts and HyperLogLog sketches of all roads and classified roads."""
    road_hash = F.xxhash64("osm_id")
    return (
        predictions.filter(F.col("osm_id").isNotNull())
        .groupBy("country")
        .agg(
            F.count("*").alias("prediction_rows"),
            F.hll_sketch_agg(road_hash, HLL_REGISTER_BITS).alias("roads"),
            F.hll_sketch_agg(
                F.when(F.col("pred_class").isNotNull(), road_hash), HLL_REGISTER_BITS
            ).alias("seen_roads"),
        )
    )


def estimate_distinct_roads(sketches: DataFrame) -> DataFrame:
    """Estimate distinct roads per country and globally from ``road_sketches`` of any deliveries."""

    def estimate_cardinality(name: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")

    aggregations = [
        total("prediction_rows").alias("prediction_rows"),
        estimate_cardinality("roads"),
        estimate_cardinality("seen_roads"),
    ]
    country_estimates = (
        sketches.groupBy("country")
        .agg(*aggregations)
        .select(F.lit("country").alias("scope"), "*")
    )
    global_estimates = sketches.agg(F.lit("world").alias("scope"), *aggregations)
    return country_estimates.unionByName(global_estimates, allowMissingColumns=True)


def length_quantiles(predictions: DataFrame) -> DataFrame:
    """Compute exact min/max and approximate quantiles of length per country and predicted class."""
    length = F.col("length")
    quantiles = F.percentile_approx(length, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        predictions.filter(is_finite(length) & (length > 0))
        .groupBy("country", "pred_class")
        .agg(
            F.count("*").alias("prediction_rows"),
            F.min(length).alias("min_m"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(["p50_m", "p90_m", "p99_m"])
            ],
            F.max(length).alias("max_m"),
        )
    )


def frequent_tags(elements: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Find the tags that make up at least ``min_support`` of all road tags, in a single pass.

    The frequent-items sketch is sized to keep the frequency error below ``0.25 * min_support``.
    Filtering at ``0.75 * min_support`` therefore gives no false negatives and excludes every tag
    below ``0.5 * min_support``.
    """
    is_road = (F.col("osm_type") == "way") & F.try_element_at(
        "tags", F.lit("highway")
    ).isNotNull()
    tags = (
        elements.filter(is_road)
        .select(F.explode("tags"))
        .filter(F.col("value").isNotNull())
    )
    items = tags.select(
        F.concat_ws(":", F.length("key"), F.concat("key", "value")).alias("item"),
        (F.spark_partition_id() % _MERGE_BUCKETS).alias("merge_group"),
    )
    max_items_tracked = math.ceil(12 / min_support)
    top_k = math.ceil(2 / min_support)
    partial_sketches = items.groupBy("merge_group").agg(
        F.expr(f"approx_top_k_accumulate(item, {max_items_tracked})").alias("sketch"),
        F.count("*").alias("tags"),
    )
    # Group by a constant so that empty input yields no rows; a global aggregate would fail.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("tags").alias("total_tags"),
    )
    top_items = merged_sketch.select(
        F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")), "total_tags"
    )
    key_length = F.substring_index("item", ":", 1).cast("int")
    tag_text = F.substr("item", F.instr("item", ":") + 1)
    return top_items.filter(
        F.col("count") >= 0.75 * min_support * F.col("total_tags")
    ).select(
        F.left(tag_text, key_length).alias("tag_key"),
        F.substr(tag_text, key_length + 1).alias("tag_value"),
        F.col("count").alias("approx_count"),
        "total_tags",
    )
