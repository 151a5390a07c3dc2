"""Mix sources to target weights, sampling whole documents to meet exact token budgets.

Every document in a source is included once per full pass that fits in the source's target. The
remainder is a subset-sum problem over the source's document length histogram, which ``knapsack``
solves. A task holds only that histogram for a source, and n tokens yield fewer than sqrt(2n)
distinct lengths. A seeded hash (``draw``) then determines which documents of each length are sampled.

Only the cutoff hash for each length is joined back, and every row compares its own hash with it.
Documents are therefore not shuffled unless the cutoff table is too large to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarline.llm.columns import unique_column_name
from tarline.llm.knapsack import fit_budget
from tarline.operators.scale import number_rows, materialize_join_side
from tarline.runtime import materialize, ship_package

MAX_PASSES = 3
# Hashes are bucketed by this many leading bits, so only one bucket per length needs sorting.
BUCKET_BITS = 10

_LENGTH_KEY = ["source", "size"]


def cyclic_weights(
    documents: DataFrame, pattern: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling ``pattern`` over sorted sources, nulls last."""
    sources = documents.select(F.col(source).alias("source")).distinct()
    numbered = number_rows(sources, [], [F.asc_nulls_last("source")])
    pattern_index = ((F.col("place") - 1) % len(pattern)).cast("int")
    return numbered.select(
        "source",
        F.lit([float(weight) for weight in pattern])[pattern_index].alias("weight"),
    )


def _compute_targets(sources: DataFrame, share: float, max_passes: int) -> Column:
    """Split the budget by weight, iteratively capping sources and redistributing the excess."""
    cap = max_passes * F.col("source_size")
    weight = F.col("weight")
    target, prev_num_capped = F.lit(0.0), None
    while True:
        is_capped = target >= cap
        num_capped, remaining_budget, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            share * F.sum("source_size") - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or (
            prev_num_capped is not None and num_capped <= prev_num_capped
        ):
            return F.least(target, cap.cast("double"))
        target = remaining_budget * weight / uncapped_weight
        prev_num_capped = num_capped


def _compute_source_budgets(
    lengths: DataFrame, weights: DataFrame, share: float, max_passes: int
) -> DataFrame:
    """Return each source's ``source_size``, ``target``, full ``passes`` and remainder ``rest``."""
    is_valid_weight = (F.col("weight") > 0) & (F.col("weight") < float("inf"))
    weights_by_source = weights.filter(is_valid_weight).groupBy(
        F.struct("source").alias("source")
    )
    total_tokens = F.sum(F.col("size") * F.col("count"))
    source_sizes = lengths.groupBy("source").agg(total_tokens.alias("source_size"))
    source_weights = weights_by_source.agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = materialize(
        source_sizes.join(source_weights, "source", "left").fillna({"weight": 0.0})
    )
    targets = sources.withColumn(
        "target", _compute_targets(sources, share, max_passes)
    ).drop("weight")
    budget = F.bround("target").cast("long")
    size = F.greatest("source_size", F.lit(1))
    passes = F.call_function("div", budget, size)
    return targets.withColumns({"passes": passes, "rest": budget % size})


def _fit_source(lengths: pa.Table) -> pa.Table:
    lengths = lengths.sort_by([("size", "descending")])
    sizes = lengths["size"].to_numpy()
    counts = lengths["count"].to_numpy()
    sample_counts = fit_budget(sizes, counts, lengths["rest"][0].as_py())
    return lengths.select(_LENGTH_KEY).append_column(
        "picks", pa.array(sample_counts, pa.int64())
    )


def _compute_sample_counts(lengths: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute ``picks``, the number of documents per source and size that get an extra copy."""
    with_remainder = lengths.filter("size > 0").join(
        sources.filter("rest > 0"), "source"
    )
    schema = lengths.select(
        *_LENGTH_KEY, F.lit(None).cast("long").alias("picks")
    ).schema
    return (
        with_remainder.groupBy("source")
        .applyInArrow(_fit_source, schema)
        .filter("picks > 0")
    )


def _find_cutoff_runs(runs: DataFrame, order: str) -> DataFrame:
    """Return each length's last sampled run of ``count`` rows, with the ``picks`` left for it."""
    cumulative_count = F.sum("count").over(
        Window.partitionBy(_LENGTH_KEY).orderBy(order)
    )
    remaining = runs.withColumn(
        "picks", F.col("picks") - cumulative_count + F.col("count")
    )
    return remaining.filter(F.col("picks").between(1, F.col("count")))


def _compute_sample_cutoffs(hashes: DataFrame, sample_counts: DataFrame) -> DataFrame:
    """Return each length's cutoff ``draw``, with the ``count`` and ``picks`` of rows tied at it."""
    bucketed = hashes.withColumn("bucket", F.shiftright("draw", 64 - BUCKET_BITS))
    bucket_counts = (
        bucketed.groupBy(*_LENGTH_KEY, "bucket")
        .count()
        .join(sample_counts, _LENGTH_KEY)
    )
    cutoff_buckets = _find_cutoff_runs(bucket_counts, "bucket").drop("count")
    candidates = bucketed.join(cutoff_buckets, [*_LENGTH_KEY, "bucket"]).groupBy(
        *_LENGTH_KEY, "picks", "draw"
    )
    return _find_cutoff_runs(candidates.count(), "draw")


def _flag_sampled_rows(df: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add the ``picked`` flag. Row numbers are only needed to break ties at a cutoff."""
    quota = F.nullif(F.col("picks"), F.col("count")).alias("quota")
    cutoff_lookup = materialize_join_side(
        cutoffs.select(*_LENGTH_KEY, F.col("draw").alias("last"), quota)
    )
    is_sampled = (F.col("draw") <= F.col("last")).eqNullSafe(True)
    flagged = df.join(cutoff_lookup, _LENGTH_KEY, "left").withColumn(
        "picked", is_sampled
    )
    if cutoff_lookup.filter(F.isnotnull("quota")).isEmpty():
        return flagged
    is_tied = F.isnotnull("quota") & F.col("draw").eqNullSafe(F.col("last"))
    ties = number_rows(flagged.filter(is_tied), _LENGTH_KEY)
    resolved_ties = ties.withColumn("picked", F.col("place") <= F.col("quota")).drop(
        "place"
    )
    return flagged.filter(~is_tied).unionByName(resolved_ties)


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    *,
    key: str = "doc_id",
    source: str = "source",
    size: str = "size",
    share: float = 1.0,
    max_passes: int = MAX_PASSES,
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``source_size``, its source's ``target``, and its number of ``copies``.

    The budget is ``share`` of the total size, split by ``weights`` (source, weight). Each target is
    capped at ``max_passes`` times the source's size, and the excess is redistributed by weight.
    Each source then meets its rounded target exactly, or as closely as whole documents allow.

    Null is treated as a regular source. A source without a positive weight is not sampled, and one
    with several weights uses the largest. A null or negative size counts as 0, and such rows are
    never sampled. Rows with the same source and size are selected by a hash of ``seed`` and
    ``key``. Duplicate rows and rows with a null key each count but are interchangeable: only their
    total number of copies is deterministic.
    """
    ship_package(documents.sparkSession)
    keyed = documents.select(
        F.struct("*").alias("row"),
        F.struct(F.col(source).alias("source")).alias("source"),
        F.greatest(F.col(size).cast("long"), F.lit(0)).alias("size"),
        F.xxhash64(F.lit(seed), key).alias("draw"),
    )
    hashes = materialize(keyed.drop("row"))
    lengths = materialize(hashes.groupBy(_LENGTH_KEY).count())
    sources = materialize_join_side(
        _compute_source_budgets(lengths, weights, share, max_passes)
    )
    cutoffs = _compute_sample_cutoffs(hashes, _compute_sample_counts(lengths, sources))
    flagged = _flag_sampled_rows(keyed, cutoffs).join(sources, "source")

    copies = F.when(
        F.col("size") > 0, F.col("passes") + F.col("picked").cast("long")
    ).otherwise(0)
    plan_struct = F.struct("source_size", "target", copies.alias("copies"))
    plan_col = unique_column_name(documents, "plan")
    with_plan = flagged.select("row.*", plan_struct.alias(plan_col))
    new_columns = {
        name: F.col(plan_col)[name] for name in ("source_size", "target", "copies")
    }
    return with_plan.withColumns(new_columns).drop(plan_col)


def replicate_rows(df: DataFrame) -> DataFrame:
    """Repeat each row the number of times given by its ``copies`` column."""
    copy_col = unique_column_name(df, "copy")
    repeats = F.array_repeat(F.lit(0), F.col("copies").cast("int"))
    return df.withColumn(copy_col, F.explode(repeats)).drop(copy_col)
