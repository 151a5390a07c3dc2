"""Exact near-duplicate clustering by Jaccard similarity of word shingles, via a grouped prefix join.

Follows Bouros, Ge and Mamoulis (2012), adapted so that candidate pairs are never shuffled:

1. Documents with the same prefix and size form a group, whose prefix is indexed once.
2. All groups that share a prefix shingle are assigned to one *canopy*, keyed by their minimum group
   number. Near duplicates share most shingles, so they land in one canopy rather than in hundreds.
3. A task reads a canopy's texts, filters candidate group pairs, expands them to document pairs and
   verifies those. It returns a spanning forest of the links (pairs that meet the threshold).

A canopy too large for one task is split into blocks, and its most typical member (the *anchor*) is
replicated to each. This connects a large cluster of near duplicates in linear time. Members outside
the anchor's component are then compared with all blocks, so no connection is missed. All pairs of
blocks are compared only when counting links. A *tile* is one unit of work: a block or a block pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarline.batches import group_batches_by_key
from tarline.graph.components import find_component_roots
from tarline.llm.arrays import (
    as_binary,
    as_lists,
    get_lengths,
    split_into_slices,
    sum_runs,
)
from tarline.llm.columns import unique_column_name, with_arrow_columns
from tarline.llm.linking import with_component_id
from tarline.llm.prefix_filter import (
    PrefixFilter,
    compute_fingerprints,
    grouped_join,
    intersection_sizes,
)
from tarline.llm.shingles import HASH_BITS, ShingleOrder, compute_shingle_order
from tarline.llm.words import Bags
from tarline.operators.scale import (
    prefilter_by_keys,
    materialize_join_side,
    prepare_for_skew_join,
)
from tarline.runtime import materialize

WIDTH = 5
THRESHOLD = 0.8
BLOCK_ROWS = 512
# When sizing blocks, a long document counts as one row per this many shingles.
SHINGLES_PER_ROW = 1000

# A shingle set's size, content fingerprint, group fingerprint, prefix, minimum prefix overlap
# required for a match, and typicality (how common its prefix shingles are).
_SIGNATURE_SCHEMA = "size long, content binary, group binary, prefix array<long>, need long, typical double"


def _compute_signatures(
    order: ShingleOrder, rule: PrefixFilter, texts: pa.Array
) -> pa.StructArray:
    sets = order.sets(texts)
    prefixes = rule.prefixes(sets)
    offsets = 16 * np.arange(len(texts) + 1)
    rank_sums = sum_runs(prefixes.items >> HASH_BITS, prefixes.lengths)
    fields = {
        "size": sets.lengths,
        "content": as_binary(
            compute_fingerprints(sets, sets.lengths).view(np.uint8), offsets
        ),
        "group": as_binary(
            compute_fingerprints(prefixes, sets.lengths).view(np.uint8), offsets
        ),
        "prefix": as_lists(prefixes.items.view(np.int64), prefixes.lengths),
        "need": rule.least_shared(sets.lengths),
        "typical": rank_sums / np.maximum(prefixes.lengths, 1),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _assign_canopies(signatures: DataFrame) -> DataFrame:
    """Return (``group``, ``canopy``) rows such that any two linked groups share a canopy.

    Linked groups share at least ``need`` prefix shingles. A group can therefore skip the canopies
    where it has the fewest shingles, as long as those shingles total less than half of ``need``.
    """
    groups = signatures.groupBy("group").agg(
        F.first("prefix").alias("prefix"),
        F.first("need").alias("need"),
        (F.min("content") != F.max("content")).alias("is_mixed"),
    )
    groups = materialize(groups.withColumn("number", F.monotonically_increasing_id()))
    postings = groups.select("number", "is_mixed", F.explode("prefix").alias("token"))
    token_stats = postings.groupBy("token").agg(
        F.min("number").alias("canopy"),
        F.sum(1 + F.col("is_mixed").cast("int")).alias("sets"),
    )
    shared_tokens = prepare_for_skew_join(token_stats.filter("sets > 1").drop("sets"))
    shingle_counts = (
        postings.join(shared_tokens, "token").groupBy("number", "canopy").count()
    )

    # Window partitions are bounded: a group has at most one canopy per prefix shingle.
    group_window = Window.partitionBy("number")
    with_totals = shingle_counts.join(
        groups.select("number", "group", "need"), "number"
    ).withColumns(
        {
            "total": F.sum("count").over(group_window),
            "so_far": F.sum("count").over(
                group_window.orderBy("count", F.desc("canopy"))
            ),
        }
    )
    return with_totals.filter("total >= need AND 2 * so_far >= need").select(
        "group", "canopy"
    )


def _to_bags(lists: pa.Array) -> Bags:
    return Bags(lists.flatten().to_numpy(), get_lengths(lists))


def _count_tile_links(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the rows linked to each member, skipping pairs marked as counted in another tile."""
    counts = np.zeros(len(tile), np.int64)
    if "elsewhere" in tile.schema.names:
        should_count = intersection_sizes(_to_bags(tile["elsewhere"]))[left, right] == 0
        for src, dst in (
            (left[should_count], right[should_count]),
            (right[should_count], left[should_count]),
        ):
            np.add.at(counts, src, tile["rows"].to_numpy()[dst])
    return counts


def _join_tiles(
    order: ShingleOrder, rule: PrefixFilter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield members' component roots and link counts per tile. Input must be sorted by tile, id."""

    def with_shingle_sets() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in split_into_slices(batch["text"]):
                sets = order.sets(batch["text"][row_slice])
                yield batch[row_slice].append_column(
                    "set", as_lists(sets.items, sets.lengths)
                )

    for _, tile_batches in group_batches_by_key(with_shingle_sets(), "tile"):
        tile = pa.concat_batches(list(tile_batches))
        ids = tile["id"].to_numpy()
        pairs = grouped_join(_to_bags(tile["set"]), rule)
        roots = ids[find_component_roots(len(ids), *pairs)]
        link_counts = _count_tile_links(tile, *pairs)
        if (is_linked := (ids != roots) | (link_counts > 0)).any():
            columns = {
                "id": ids,
                "version": tile["version"],
                "other": roots,
                "links": link_counts,
            }
            yield pa.record_batch(columns).filter(is_linked)


def _find_links(
    tiles: DataFrame, texts: DataFrame, order: ShingleOrder, rule: PrefixFilter
) -> DataFrame:
    """Look up the texts of each canopy's tiles and run a similarity self-join within each tile."""
    candidate_texts = prefilter_by_keys(texts, tiles.select("id")).dropDuplicates(
        ["id", "version"]
    )
    with_text = tiles.join(candidate_texts, ["id", "version"])
    keyed = with_text.withColumn("tile", F.xxhash64("canopy", "tile")).drop("canopy")
    partitioned = keyed.repartition("tile").sortWithinPartitions("tile", "id")
    schema = "id long, version long, other long, links long"
    return materialize(
        partitioned.mapInArrow(partial(_join_tiles, order, rule), schema)
    )


def _count_blocks(condition: Column, block_rows: int) -> Column:
    """Return the number of blocks needed for the canopy members that match ``condition``."""
    row_weight = F.least(F.ceil(F.col("size") / SHINGLES_PER_ROW), F.lit(block_rows))
    return F.ceil(F.sum(F.when(condition, row_weight).otherwise(0)) / block_rows)


def _assign_block(num_blocks: Column | str) -> Column:
    return F.pmod(F.xxhash64("canopy", "id", "version"), num_blocks)


def _build_anchored_tiles(members: DataFrame, block_rows: int) -> DataFrame:
    """Hash-partition each canopy into blocks and replicate its anchor to every block."""
    member_key = F.struct("id", "version")
    canopies = members.groupBy("canopy").agg(
        F.count("*").alias("members"),
        _count_blocks(F.lit(True), block_rows).alias("blocks"),
        F.max_by(member_key, F.struct("typical", "id", "version")).alias("anchor"),
    )
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    tiles = F.when(member_key == F.col("anchor"), all_blocks).otherwise(
        F.array(_assign_block("blocks"))
    )
    joined = members.join(
        prepare_for_skew_join(canopies.filter("members > 1")), "canopy"
    )
    return joined.select(
        "canopy",
        "id",
        "version",
        "size",
        "blocks",
        "anchor",
        F.explode(tiles).alias("tile"),
    )


def _build_remaining_tiles(
    split_canopies: DataFrame, links: DataFrame, block_rows: int
) -> DataFrame:
    """Pair blocks of the members not yet connected to the anchor with all blocks of a canopy."""
    labelled = materialize(
        with_component_id(split_canopies.drop("tile").distinct(), links)
    )
    is_anchor = F.struct("id", "version") == F.col("anchor")
    anchor_components = labelled.filter(is_anchor).select(
        "canopy", F.col("component_id").alias("crowd")
    )
    members = labelled.join(anchor_components, "canopy")
    is_unresolved = F.col("component_id") != F.col("crowd")
    block_counts = (
        prepare_for_skew_join(members)
        .groupBy("canopy")
        .agg(
            _count_blocks(is_unresolved, block_rows).alias("open"),
            _count_blocks(~is_unresolved, block_rows).alias("settled"),
        )
    )
    unresolved_canopies = anchor_components.join(
        block_counts.filter("open > 0"), "canopy"
    )

    block = F.when(is_unresolved, _assign_block("open")).otherwise(
        F.col("open") + _assign_block("settled")
    )
    num_pairs = F.when(is_unresolved, F.col("open") + F.col("settled")).otherwise(
        F.col("open")
    )
    tile_ids = F.transform(
        F.sequence(F.lit(0), num_pairs - 1),
        lambda other_block: F.greatest(block, other_block) * F.col("open")
        + F.least(block, other_block),
    )
    joined = labelled.join(prepare_for_skew_join(unresolved_canopies), "canopy")
    return joined.select("canopy", "id", "version", F.explode(tile_ids).alias("tile"))


def _build_counting_tiles(members: DataFrame, block_rows: int) -> DataFrame:
    """Build a tile for every block pair in a canopy, with markers to prevent double counting.

    Two members share a marker if they share an earlier canopy, or a block with a separate tile.
    """
    member_canopies = F.collect_list("canopy").over(Window.partitionBy("id", "version"))
    block_counts = members.groupBy("canopy").agg(
        _count_blocks(F.lit(True), block_rows).alias("blocks")
    )
    paired = members.withColumn("canopies", member_canopies).join(
        prepare_for_skew_join(block_counts), "canopy"
    )
    paired = paired.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )

    block = _assign_block("blocks")
    other_block = F.col("partner")
    earlier_canopies = F.filter("canopies", lambda canopy: canopy < F.col("canopy"))
    markers = F.when(block == other_block, earlier_canopies).otherwise(
        F.array_append(earlier_canopies, -1 - block)
    )
    tile = (
        F.greatest(block, other_block) * F.col("blocks") + F.least(block, other_block)
    ).alias("tile")
    return paired.select(
        "canopy", "id", "version", "rows", tile, markers.alias("elsewhere")
    )


def _find_spanning_links(
    members: DataFrame, find_links: Callable[[DataFrame], DataFrame], block_rows: int
) -> DataFrame:
    """Find enough links to produce the same connected components as the full set of links."""
    tiles = materialize(_build_anchored_tiles(members, block_rows))
    links = find_links(tiles.select("canopy", "id", "version", "tile"))
    if (split_canopies := tiles.filter("blocks > 1")).isEmpty():
        return links
    remaining_tiles = materialize(
        _build_remaining_tiles(split_canopies, links, block_rows)
    )
    return (
        links
        if remaining_tiles.isEmpty()
        else links.unionByName(find_links(remaining_tiles))
    )


def cluster_near_duplicates(
    documents: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    width: int = WIDTH,
    threshold: float = THRESHOLD,
    count_links: bool = False,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and ``component_id`` (its cluster's minimum id).

    Text is split on ASCII whitespace and A-Z is lowercased. A document is represented by the set
    of ``width``-word shingles in its full text, or by a single shingle if it has fewer words. Two
    documents are linked if their Jaccard similarity is at least ``threshold``, and clusters are
    the connected components. Shingles are compared by a 54-bit hash; everything else is exact.
    ``count_links`` adds ``n_links``, the number of other rows directly linked to each row, at a
    cost quadratic in the size of a cluster of near duplicates.

    Texts that are null or have no words are never linked. Neither are rows with a null id, which
    get a null component. Rows that share an id are versions of one document: each has its own
    ``n_shingles``, and a link to one connects them all. No other input column is returned.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be at least 1, and threshold above 0 and at most 1."
        )
    texts = documents.select(
        F.col(key).cast("long"), F.xxhash64(text), F.make_valid_utf8(text)
    ).toDF("id", "version", "text")
    order = compute_shingle_order(texts, width)
    rule = PrefixFilter(Fraction(threshold).limit_denominator(10**6))
    with_signatures = with_arrow_columns(
        texts,
        partial(_compute_signatures, order, rule),
        _SIGNATURE_SCHEMA,
        F.col("text"),
    )
    signatures = materialize(with_signatures.drop("text"))
    valid_signatures = signatures.filter("size > 0 AND id IS NOT NULL")

    representative = F.min(F.struct("id", "version", "size", "typical", "group")).alias(
        "first"
    )
    deduplicated = valid_signatures.groupBy("content").agg(
        representative, F.count("*").alias("rows")
    )
    distinct_sets = materialize(deduplicated.select("content", "rows", "first.*"))
    members = materialize(
        distinct_sets.drop("content")
        .join(_assign_canopies(valid_signatures), "group")
        .drop("group")
    )
    find_links = partial(_find_links, texts=texts, order=order, rule=rule)
    if count_links:
        links = find_links(materialize(_build_counting_tiles(members, block_rows)))
    else:
        links = _find_spanning_links(members, find_links, block_rows)

    representative_ids = distinct_sets.select("content", F.col("id").alias("other"))
    exact_links = (
        valid_signatures.select("content", "id")
        .join(representative_ids, "content")
        .drop("content")
    )
    all_links = links.select("id", "other").unionByName(exact_links)
    clustered = with_component_id(signatures.select("id", "size", "content"), all_links)
    output_columns = [
        F.col("id").alias(key),
        F.col("size").alias("n_shingles"),
        "component_id",
    ]
    if not count_links:
        return clustered.select(output_columns)

    links_by_content = distinct_sets.join(links, ["id", "version"], "left").groupBy(
        "content", "rows"
    )
    link_counts = links_by_content.agg(
        (F.col("rows") - 1 + F.nvl(F.sum("links"), F.lit(0))).alias("links")
    )
    n_links = F.nvl(F.when(F.isnotnull("id"), F.col("links")), F.lit(0)).alias(
        "n_links"
    )
    return clustered.join(link_counts, "content", "left").select(
        *output_columns, n_links
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    width: int = WIDTH,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Keep the rows of the minimum-id document in each cluster from ``cluster_near_duplicates``.

    Rows are returned unchanged and deduplicated on id and text. All rows with a null id are kept.
    """
    clusters = cluster_near_duplicates(
        documents, key=key, text=text, width=width, threshold=threshold
    )
    keep_col = unique_column_name(documents, "stays")
    key_counts = clusters.groupBy(
        key, (F.col(key) == F.col("component_id")).alias(keep_col)
    ).count()
    duplicate_keys = materialize_join_side(
        key_counts.filter(~F.col(keep_col) | (F.col("count") > 1)).select(key, keep_col)
    )

    repeated_key_rows = documents.join(
        duplicate_keys.filter(F.col(keep_col)), key, "left_semi"
    )
    dedup_window = Window.partitionBy(key, text).orderBy(F.struct("*").cast("string"))
    deduplicated = repeated_key_rows.withColumn(
        keep_col, F.row_number().over(dedup_window)
    ).filter(F.col(keep_col) == 1)
    result = documents.join(duplicate_keys, key, "left_anti").unionByName(
        deduplicated.drop(keep_col)
    )
    return documents.limit(0).unionByName(result)
