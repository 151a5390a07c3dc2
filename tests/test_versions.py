"""Tests for atomic overwrites and upserts on versioned tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tarline import versions
from tarline.versions import Table
from tests.comparing import assert_rows_equal


def pairs(spark, *rows):
    return spark.createDataFrame(list(rows), "key string, value int")


def test_partition_columns_preserve_order_and_string_values(spark, tmp_path):
    table = Table(spark, tmp_path, partition_by=["key"])
    assert_rows_equal(
        table.replace(pairs(spark, ("007", 1), ("NA", 2), (None, 3))),
        [("007", 1), ("NA", 2), (None, 3)],
    )
    assert table.replace(pairs(spark)).collect() == []
    assert len(table.unused_versions()) == 1


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = Table(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(pairs(spark, ("a", 1)))
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            pairs(spark, ("a", 2)).withColumn(
                "value", F.raise_error("stopped").cast("int")
            ),
            ["key"],
        )
    assert_rows_equal(table.read(), [("a", 1)])


def test_upserts_replace_all_rows_per_key_and_are_compacted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "MAX_UPSERTS", 2)
    table = Table(spark, tmp_path)
    initial_df = table.replace(pairs(spark, ("a", 1), ("a", 1), ("b", 1), ("c", 1)))
    table.upsert(pairs(spark, ("a", 2), ("d", 2)), ["key"])
    table.upsert(pairs(spark, ("d", 3), ("d", 3), ("b", None)), ["key"])
    upserted_rows = [("a", 2), ("b", None), ("d", 3), ("d", 3)]
    assert_rows_equal(table.read(), [*upserted_rows, ("c", 1)])
    table.upsert(pairs(spark, ("c", 4)), ["key"], {"batch": 3})
    assert_rows_equal(table.read(), [*upserted_rows, ("c", 4)])
    assert (len(table.state()["versions"]), table.notes(), initial_df.count()) == (
        1,
        {"batch": 3},
        4,
    )


def test_parquet_reader_sees_only_latest_committed_version(spark, tmp_path):
    table = Table(spark, tmp_path, partition_by=["key"])
    table.replace(pairs(spark, ("a", 1), ("b", 2)))
    table.replace(pairs(spark, ("a", 3)))
    table.stage(pairs(spark, ("unfinished", 4)))
    for path in (tmp_path, tmp_path / "current"):
        assert_rows_equal(spark.read.parquet(str(path)), [(3, "a")])
