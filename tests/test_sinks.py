"""Verify sink output using the standard library's JSON, CSV, SQLite and ZIP modules."""

from __future__ import annotations

import csv
import json
import sqlite3
from contextlib import closing
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from tarline import storage
from tarline.operators.exports import select_export_roads
from tarline.runtime import BATCH_BYTES
from tarline.sinks import geopackage, road_files
from tarline.sinks.reports import write_csv, write_lists
from tarline.sinks.road_files import FileLayout, replace_road_files, write_road_files
from tarline.sources.folders import list_files, locate_files
from tarline.versions import VersionedFolder
from tests import plain_readers
from tests.awkward import NAMES
from tests.building import exports, line, road
from tests.comparing import assert_rows_equal, collect_rows

GEOMETRIES = [
    line((1.23456789, 2), (3, 4)),
    "MULTILINESTRING Z ((0 0 1, 1 1 2), (-5 9 3, 6 6 4))",
    "LINESTRING EMPTY",
    "MULTILINESTRING EMPTY",
    "POINT (99 99)",
    None,
    line((1, 1, 1), (2, 2, 2)),
    "LINESTRING (1",
]


def read_folder_contents(folder) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in Path(folder).iterdir()}


def make_numbered_roads(spark, **counts: int):
    countries = [country for country, count in counts.items() for _ in range(count)]
    return select_export_roads(
        exports(
            spark,
            *[road(-index, None, country) for index, country in enumerate(countries)],
        )
    )


@pytest.fixture
def tiny_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("zipped", [False, True])
def test_roads_round_trip_through_geojson_and_geopackage(
    spark, tmp_path, tiny_batches, zipped
):
    rows = [
        road(index, None, country, name=name, geometry=wkt, crs="EPSG:4258")
        for country in "abcdefghijkl"
        for index, (name, wkt) in enumerate(zip(NAMES, GEOMETRIES))
    ]
    roads = select_export_roads(exports(spark, *rows)).withColumn(
        "when", F.lit("2024-03-10 02:30:00").cast("timestamp_ntz")
    )
    written = write_road_files(
        roads, str(tmp_path), ["feature_id", "name", "when"], FileLayout(zipped=zipped)
    )

    files = read_folder_contents(tmp_path)
    assert_rows_equal(
        written.select("file_name", "features", "rejected_geometries"),
        [(name, 8, 2) for name in files],
    )
    assert len(files) == 24
    expected = [
        (
            {"feature_id": index, "name": name, "when": "2024-03-10T02:30:00"},
            plain_readers.parse_wkt_lines(wkt) if index in (0, 1, 6) else [],
        )
        for index, (name, wkt) in enumerate(zip(NAMES, GEOMETRIES))
    ]
    for name, data in files.items():
        crs, _, features = plain_readers.read(name, files)
        assert crs == "EPSG:4258"
        assert_rows_equal([feature[1:] for feature in features], expected)
        assert not zipped or list(plain_readers.unzip(data)) == [
            name.removesuffix(".zip")
        ]


def test_files_conform_to_format_specs(spark, tmp_path):
    roads = select_export_roads(
        exports(
            spark,
            *[road(index, None, geometry=wkt) for index, wkt in enumerate(GEOMETRIES)],
        )
    )
    write_road_files(roads, str(tmp_path), ["feature_id"])

    collection = json.loads(
        (tmp_path / "pub_ken_roadsurface_lines.geojson").read_bytes()
    )
    assert "crs" not in collection
    features = sorted(
        collection["features"], key=lambda feature: feature["properties"]["feature_id"]
    )
    geometries = [feature["geometry"] for feature in features[2:6]]
    assert geometries == [
        {"type": "LineString", "coordinates": []},
        {"type": "MultiLineString", "coordinates": []},
        None,
        None,
    ]
    expected = {
        "PRAGMA application_id": [(int.from_bytes(b"GPKG"),)],
        "PRAGMA foreign_key_check": [],
        "SELECT srs_id FROM gpkg_spatial_ref_sys": [(-1,), (0,), (4326,)],
        "SELECT data_type, srs_id, min_x, min_y, max_x, max_y FROM gpkg_contents": [
            ("features", 4326, -5, 0, 6, 9)
        ],
        "SELECT hex(geom) FROM pub_ken_roadsurface_lines WHERE feature_id = 2": [
            ("47500011E6100000010200000000000000",)
        ],
    }
    with closing(sqlite3.connect(tmp_path / "pub_ken_roadsurface_lines.gpkg")) as conn:
        assert {query: conn.execute(query).fetchall() for query in expected} == expected


def test_geopackage_renames_only_conflicting_columns(tmp_path):
    attributes = pa.StructArray.from_arrays([["a"], [7]], ["name", "fid"])
    batch = pa.record_batch(
        {
            "attributes": attributes,
            "extra_values": [["b", "2"]],
            "geometry_type": ["LineString"],
            "lines": [[[[1.0, 2.0], [3.0, 4.0]]]],
        }
    )
    fragment = geopackage.pack(batch, -1, {"Name": "text", "name_1": "integer"})
    geopackage.write_geopackage(
        [fragment], str(tmp_path / "a.gpkg"), "roads", None, None
    )
    feature = (
        0,
        {"name": "a", "fid": 7, "Name_1_1": "b", "name_1": 2},
        [[(1, 2), (3, 4)]],
    )
    assert plain_readers.read("a.gpkg", read_folder_contents(tmp_path)) == (
        None,
        list(feature[1]),
        [feature],
    )


def test_remote_geopackage_write_requires_mounted_work_dir(
    spark, tmp_path, monkeypatch
):
    fake_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setattr(
        storage, "_remote_root", lambda scheme, authority: (fake_fs, authority)
    )
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert road_files._get_work_folder(spark, "s3a://bucket/out").startswith(
        checkpoint_dir
    )
    monkeypatch.setattr(road_files, "intermediate_path", lambda _: "s3a://bucket/work")
    with pytest.raises(ValueError, match="mounted"):
        write_road_files(
            make_numbered_roads(spark, ken=1), "s3a://bucket/out", ["feature_id"]
        )
    assert not list(tmp_path.iterdir())


def test_small_geopackage_is_written_without_temp_file(tmp_path):
    extra_values = [["-7", "1.0E-5", "true", ""], [None] * 4]
    lines = [[[[1.0, 2.0], [3.0, 4.0]]]] * 2
    batch = pa.record_batch(
        {
            "extra_values": extra_values,
            "geometry_type": ["LineString"] * 2,
            "lines": lines,
        }
    )
    content = geopackage.pack(
        batch, -1, {"i": "integer", "r": "real", "b": "boolean", "t": "text"}
    )
    fragment = {
        "file_name": "a.gpkg",
        "crs": None,
        "crs_definition": None,
        "content": content,
    }
    counts = {"features": 2, "rejected_geometries": 0}
    road_files._assemble_file(
        iter([fragment | counts]), str(tmp_path), str(tmp_path / "work"), False
    )
    assert [path.name for path in tmp_path.iterdir()] == ["a.gpkg"]
    with closing(sqlite3.connect(tmp_path / "a.gpkg")) as conn:
        rows = conn.execute("SELECT i, r, b, t FROM a").fetchall()
    assert rows == [(-7, 1e-5, 1, ""), (None,) * 4]


def test_large_country_is_planned_as_one_file_by_default(spark):
    roads = spark.range(20_000_000).withColumn("export_country", F.lit("USA"))
    plan = road_files._plan_files(roads, "export_country", None, FileLayout())
    assert_rows_equal(plan.select("roads", "pieces"), [(20_000_000, 1)])


def test_rerun_overwrites_only_countries_in_input(spark, tmp_path):
    layout = FileLayout(("geojson",))
    write_road_files(
        make_numbered_roads(spark, ken=3, tza=2), str(tmp_path), ["feature_id"], layout
    )
    write_road_files(
        make_numbered_roads(spark, ken=1), str(tmp_path), ["feature_id"], layout
    )
    feature_counts = {
        name[4:7]: len(json.loads(data)["features"])
        for name, data in read_folder_contents(tmp_path).items()
    }
    assert feature_counts == {"ken": 1, "tza": 2}


def test_rows_per_file_splits_countries_into_part_files(spark, tmp_path):
    layout = FileLayout(("geojson",), rows_per_file=4)
    write_road_files(
        make_numbered_roads(spark, ken=10, tza=4), str(tmp_path), ["feature_id"], layout
    )
    files = read_folder_contents(tmp_path)
    features_by_file = {
        name.removesuffix(".geojson"): json.loads(data)["features"]
        for name, data in files.items()
    }
    expected_counts = {
        "pub_ken_roadsurface_lines_1": 4,
        "pub_ken_roadsurface_lines_2": 4,
        "pub_ken_roadsurface_lines_3": 2,
        "pub_tza_roadsurface_lines": 4,
    }
    assert {
        name: len(features) for name, features in features_by_file.items()
    } == expected_counts
    assert sorted(
        feature["properties"]["feature_id"]
        for features in features_by_file.values()
        for feature in features
    ) == list(range(-13, 1))


def test_new_version_contains_no_stale_files(spark, tmp_path):
    layout = FileLayout(("gpkg",), zipped=True, rows_per_file=4)
    replace_road_files(
        make_numbered_roads(spark, ken=10, tza=1), str(tmp_path), ["feature_id"], layout
    )
    replace_road_files(
        make_numbered_roads(spark, ken=2), str(tmp_path), ["feature_id"], layout
    )
    for release_dir in (VersionedFolder(tmp_path).current(), tmp_path / "current"):
        assert list(read_folder_contents(release_dir)) == [
            "pub_ken_roadsurface_lines.gpkg.zip"
        ]


def test_failed_write_raises_and_removes_temp_file(spark, tmp_path):
    (tmp_path / "pub_ken_roadsurface_lines.gpkg" / "in the way").mkdir(parents=True)
    with pytest.raises(Exception, match="pub_ken_roadsurface_lines.gpkg"):
        write_road_files(
            make_numbered_roads(spark, ken=1),
            str(tmp_path),
            ["feature_id"],
            FileLayout(("gpkg",)),
        )
    assert [path.name for path in tmp_path.iterdir()] == [
        "pub_ken_roadsurface_lines.gpkg"
    ]


def test_interrupted_write_preserves_existing_file(tmp_path):
    (tmp_path / "a").write_bytes(b"old")
    with pytest.raises(KeyboardInterrupt), storage.create_file(
        str(tmp_path / "a")
    ) as stream:
        stream.write(b"half")
        raise KeyboardInterrupt
    assert read_folder_contents(tmp_path) == {"a": b"old"}


def test_list_files_ignores_uncommitted_temp_files(spark, tmp_path):
    with storage.create_file(str(tmp_path / "a")):
        assert len(read_folder_contents(tmp_path)) == 1
        assert list_files(spark, str(tmp_path)).count() == 0


def test_locate_files_matches_directory_listing(spark, tmp_path):
    written = replace_road_files(
        make_numbered_roads(spark, ken=2, tza=1), str(tmp_path), ["feature_id"]
    )
    assert_rows_equal(
        locate_files(written, str(tmp_path)),
        collect_rows(list_files(spark, str(tmp_path))),
    )


def test_write_lists_sorts_rows_and_writes_header_when_empty(
    spark, tmp_path, tiny_batches
):
    codes = ["b", 'a,"x"', None, "NA", " c "]
    lists_df = spark.createDataFrame(
        [("full", code) for code in codes], "list_name string, code string"
    )
    write_lists(
        lists_df, "code", str(tmp_path), {"full": "full.csv", "none": "none.csv"}
    )
    assert read_folder_contents(tmp_path) == {
        "full.csv": b'code\n""\n c \nNA\n"a,""x"""\nb\n',
        "none.csv": b"code\n",
    }


def test_csv_distinguishes_null_from_zero(spark, tmp_path):
    write_csv(
        spark.createDataFrame(
            [("npl", None), ("hti", 0.0)], "country string, km double"
        ),
        str(tmp_path / "s.csv"),
    )
    assert list(csv.reader((tmp_path / "s.csv").read_text().splitlines())) == [
        ["country", "km"],
        ["hti", "0.0"],
        ["npl", ""],
    ]


def test_large_file_is_streamed_to_writer_task_in_bounded_batches(
    spark, tmp_path, monkeypatch
):
    original_write, sizes = road_files._write, []

    def get_batch_sizes(batches):
        yield from (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    def spy_write(fragments, *args):
        sizes.extend(
            size
            for (size,) in fragments.mapInArrow(get_batch_sizes, "size long").collect()
        )
        return original_write(fragments, *args)

    monkeypatch.setattr(road_files, "_write", spy_write)
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    values = {
        "export_country": "KEN",
        "name": "x" * 4000,
        "geometry": line((0, 0), (1, 1)),
    }
    roads = spark.range(10_000).withColumns(
        {name: F.lit(value) for name, value in values.items()}
    )
    written = write_road_files(roads, str(tmp_path), ["name"], FileLayout(zipped=True))
    assert_rows_equal(written.select("features"), [(10_000,)] * 2)
    assert max(sizes) < 2 * BATCH_BYTES < sum(sizes) / 4
