"""Tests for reading folders and archives. All corrupt files are synthetic."""

from __future__ import annotations

import io
import json
import tracemalloc
import zipfile
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from tarline.schemas import EXPORT_ARCHIVES, PUBLISHED_FILES
from tarline.sources import geojson, geopackage
from tarline.sources.archives import unpack_apart, unpack_together
from tarline.sources.decoding import decode_slice
from tarline.sources.exports import scan_export_folder
from tarline.sources.folders import list_files, list_tree
from tarline.sources.road_file import RoadFile
from tarline.sources.scan import scan_archives, scan_files
from tests import sample_files
from tests.building import make_dataframe
from tests.comparing import assert_rows_equal, collect_rows
from tests.plain_readers import parse_wkt_lines
from tests.sample_files import POINT, export_files, zipped

FORMATS = ("geojson", "gpkg", "shp", "kml")
SHAPES = [
    [[(1.5, -2.0), (1e-07, 4.0)]],
    [[(0.0, 0.0, 5.0), (1.0, 1.0, 6.0)], [(2.0, 2.0, 7.0), (3.0, 3.0, 8.0)]],
    [],
    None,
    POINT,
]
FEATURES = [
    (
        {"osm_id": number, "name:en": f'{{"type": "Feature"é{number}', "surface": None},
        SHAPES[number % 5],
    )
    for number in range(150)
]


def populate_folder(folder: Path, files: dict[str, bytes]) -> str:
    for name, data in files.items():
        (folder / name).write_bytes(data)
    return str(folder)


def group_by_file(features_df) -> dict[str, list]:
    features_by_file = {}
    for row in features_df.orderBy("position").collect():
        features_by_file.setdefault(row.file_name, []).append(
            (row.position, row.attributes, parse_wkt_lines(row.geometry))
        )
    return features_by_file


def expected_features(deleted=()) -> list[tuple]:
    return [
        (
            position,
            {"osm_id": str(position), "name:en": attributes["name:en"]},
            geometry if isinstance(geometry, list) else [],
        )
        for position, (attributes, geometry) in enumerate(FEATURES)
        if position not in deleted
    ]


@pytest.mark.parametrize("slice_bytes", [10**9, 1500], ids=["whole", "sliced"])
def test_all_formats_yield_identical_features(spark, tmp_path, slice_bytes):
    files = {
        name: data
        for fmt in FORMATS
        for name, data in export_files("ken", fmt, FEATURES).items()
    }
    files["export_big endian #1.GPKG"] = sample_files.geopackage(FEATURES, order=">")
    files["export_indented.geojson"] = b"\xef\xbb\xbf" + sample_files.geojson(
        FEATURES, indent=2
    )
    collection = json.loads(sample_files.geojson(FEATURES))
    files["export_sorted.geojson"] = json.dumps(collection, sort_keys=True).encode()
    files["other.geojson"] = sample_files.geojson(FEATURES)
    scan = scan_export_folder(
        spark, populate_folder(tmp_path, files), slice_bytes=slice_bytes
    ).stored()

    assert list(group_by_file(scan.features()).values()) == [expected_features()] * 7
    assert_rows_equal(
        scan.files().select("error", "crs", "features", "non_line_features"),
        [(None, "EPSG:4326", 150, 30)] * 7,
    )
    max_parts = scan.rows.groupBy("file_name").max("part").collect()
    assert all((max_part > 2) == (slice_bytes == 1500) for _, max_part in max_parts)


def test_large_archives_and_binary_columns_are_staged_and_sliced(spark, tmp_path):
    contents = {fmt: zipped(export_files("ken", fmt, FEATURES)) for fmt in FORMATS}
    contents["small"] = zipped(export_files("ken", "kml", FEATURES[:1]))
    scan = scan_archives(archives(spark, contents), FORMATS, slice_bytes=5000)
    features_df = scan.features().withColumnRenamed("download_url", "file_name")
    assert group_by_file(features_df) == {
        **dict.fromkeys(FORMATS, expected_features()),
        "small": expected_features()[:1],
    }
    assert scan.rows.filter("part = 1 AND summary IS NOT NULL").count() == 4

    files = {
        "a.gpkg.zip": contents["gpkg"],
        "b.geojson": sample_files.geojson(FEATURES),
        "c.geojson.zip": contents["geojson"].replace(b"osm_id", b"OSM_ID"),
    }
    published_df = make_dataframe(
        spark,
        PUBLISHED_FILES,
        [{"file_name": name, "content": data} for name, data in files.items()],
    )
    for source_df in (
        published_df,
        list_files(spark, populate_folder(tmp_path, files)),
    ):
        scan = scan_files(source_df, slice_bytes=5000)
        assert group_by_file(scan.features()) == dict.fromkeys(
            ["a.gpkg.zip", "b.geojson"], expected_features()
        )
        assert_rows_equal(scan.errors().select("file_name"), [("c.geojson.zip",)])


def test_unsplittable_files_are_read_whole(spark, tmp_path):
    placemarks = [sample_files.placemark(*feature) for feature in FEATURES]
    nested = json.loads(sample_files.geojson(FEATURES))
    for feature in nested["features"]:
        feature["parts"] = [{"type": "Feature", "properties": {}}] * 3
    files = {
        "export_nested.geojson": json.dumps(nested).encode(),
        "export_folders.kml": "".join(
            [
                "<kml>",
                *placemarks[:50],
                "<Folder>",
                *placemarks[50:99],
                "</Folder>",
                *placemarks[99:],
                "</kml>",
            ]
        ).encode(),
        "export_comment.kml": "".join(
            [
                "<kml>",
                *placemarks[:50],
                "<!--",
                *placemarks,
                "-->",
                *placemarks[50:],
                "</kml>",
            ]
        ).encode(),
    }
    scan = scan_export_folder(spark, populate_folder(tmp_path, files), slice_bytes=1500)
    assert group_by_file(scan.features()) == dict.fromkeys(files, expected_features())


@pytest.mark.parametrize("slice_bytes", [10**9, 1500], ids=["whole", "sliced"])
def test_corrupt_files_yield_no_features(spark, tmp_path, slice_bytes):
    files = {
        "export_zero.gpkg": b"",
        "export_feature.geojson": b'{"type": "Feature", "features": []}',
    }
    for fmt in FORMATS:
        files |= {
            name: data[:-7] if name.endswith(fmt) else data
            for name, data in export_files("cut", fmt, FEATURES).items()
        }
    files |= {
        name: data
        for name, data in export_files("bare", "shp", FEATURES).items()
        if not name.endswith("dbf")
    }
    files["export_twice.geojson"] = sample_files.geojson(FEATURES) * 2
    scan = scan_export_folder(
        spark, populate_folder(tmp_path, files), slice_bytes=slice_bytes
    ).stored()
    assert scan.features().count() == 0
    assert scan.errors().count() == scan.files().count() == 8


def test_scan_propagates_storage_errors(spark, tmp_path):
    listing_df = spark.createDataFrame(
        [("a.geojson", str(tmp_path / "gone"), 9)],
        "file_name string, path string, size long",
    )
    with pytest.raises(PythonException, match="FileNotFoundError"):
        scan_files(listing_df).files().collect()


def test_shapefile_sidecar_files(spark, tmp_path):
    files = sample_files.shapefile(
        "export_a", FEATURES, deleted={0, 77, 149}, encoding="ISO-8859-1"
    )
    files["export_a.DBF"] = files.pop("export_a.dbf")
    del files["export_a.shx"], files["export_a.prj"]
    scan = scan_export_folder(spark, populate_folder(tmp_path, files), slice_bytes=1500)
    assert group_by_file(scan.features()) == {
        "export_a.shp": expected_features(deleted={0, 77, 149})
    }
    assert_rows_equal(
        scan.files().select("crs", "columns"),
        [(None, ["osm_id", "name:en", "surface"])],
    )


def test_attributes_are_cast_to_strings_and_crs_is_preserved(spark, tmp_path):
    attributes = {
        "whole": 12.0,
        "real": 0.1,
        "flag": True,
        "list": [1, "é"],
        "empty": "",
        "nan": float("nan"),
    }
    named_crs = {"type": "name", "properties": {"name": "urn:ogc:def:crs:EPSG::4258"}}
    files = {
        "export_a.geojson": sample_files.geojson(
            [(attributes, [[[1, 2], ["x"]]]), (None, [[[1, 2], [3, 4, 5]]])],
            crs=named_crs,
        ),
        "export_b.gpkg": sample_files.geopackage([({"a": 2**62}, None)], epsg=None),
    }
    features_df = (
        scan_export_folder(spark, populate_folder(tmp_path, files))
        .features()
        .select("crs", "attributes", "geometry")
    )
    expected_attributes = [
        ("whole", "12"),
        ("real", "0.1"),
        ("flag", "true"),
        ("list", '[1, "é"]'),
        ("empty", ""),
    ]
    expected = [
        ("EPSG:4258", expected_attributes, None),
        ("EPSG:4258", [], "LINESTRING Z (1.0 2.0 0.0, 3.0 4.0 5.0)"),
        (None, [("a", str(2**62))], None),
    ]
    assert_rows_equal(features_df, expected)


@pytest.mark.parametrize("chunk", [1, 7, 64])
def test_geojson_parsing_is_independent_of_chunk_size(monkeypatch, chunk):
    content = sample_files.geojson(
        FEATURES[:20], indent=1, count=1234567.5e3, flag=False
    )
    expected = list(geojson.read(RoadFile("a", lambda: io.BytesIO(content))))
    monkeypatch.setattr(geojson, "_CHUNK_CHARS", chunk)
    assert list(geojson.read(RoadFile("a", lambda: io.BytesIO(content)))) == expected


def archives(spark, contents: dict):
    return make_dataframe(
        spark,
        EXPORT_ARCHIVES,
        [{"download_url": url, "content": data} for url, data in contents.items()],
    )


def read_files_recursively(folder: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }


def test_unpack_prevents_path_traversal(spark, tmp_path):
    members = [
        ("../../up.shp", b"1"),
        ("/root.shp", b"2"),
        ("d/a", b"old"),
        ("d/a", b"new"),
        ("n.txt", b""),
        ("i.zip", b""),
    ]
    corrupt_archive = zipped({"good": b"fine", "bad": b"payload"}).replace(
        b"payload", b"PAYLOAD"
    )
    manifest_df = unpack_apart(
        archives(spark, {"../one": zipped(members), "two": corrupt_archive}),
        str(tmp_path / "out"),
    )
    expected = [
        ("../one", "../../up.shp", "ok", 1),
        ("../one", "/root.shp", "ok", 1),
        ("../one", "d/a", "ok", 3),
        ("two", None, "bad_archive", None),
    ]
    assert_rows_equal(
        manifest_df.select("download_url", "member", "status", "bytes"), expected
    )
    (folder,) = (tmp_path / "out").iterdir()
    assert read_files_recursively(folder) == {
        "up.shp": b"1",
        "root.shp": b"2",
        "d/a": b"new",
    }
    assert len(read_files_recursively(tmp_path)) == 3


def test_first_url_takes_precedence_on_member_name_collision(spark, tmp_path):
    populate_folder(
        tmp_path, {"b": zipped({"x": b"b", "y": b"b"}), "a": zipped({"x": b"a"})}
    )
    archives_df = spark.createDataFrame(
        [(name, str(tmp_path / name)) for name in "abc"],
        "download_url string, path string",
    )
    manifest_df = unpack_together(archives_df, str(tmp_path / "out"))
    assert read_files_recursively(tmp_path / "out") == {"x": b"a", "y": b"b"}
    assert ("c", "missing") in collect_rows(
        manifest_df.select("download_url", "status")
    )


def test_list_tree_includes_empty_folders(spark, tmp_path):
    (tmp_path / "continent=Africa" / "country=NA").mkdir(parents=True)
    (tmp_path / "_SUCCESS").touch()
    expected = [
        ("_SUCCESS", False),
        ("continent=Africa", True),
        ("continent=Africa/country=NA", True),
    ]
    assert_rows_equal(list_tree(spark, tmp_path.as_uri()), expected)


def make_corrupt_bzip2_archive(member_name: str) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_BZIP2) as archive:
        archive.writestr(member_name, sample_files.geojson(FEATURES))
    return buffer.getvalue().replace(b"1AY&SY", b"broken")


@pytest.mark.parametrize("slice_bytes", [10**9, 1500], ids=["whole", "sliced"])
def test_corrupt_bzip2_member_does_not_affect_other_files(spark, slice_bytes):
    contents = {
        "bad": make_corrupt_bzip2_archive("a.geojson"),
        "good": zipped({"a.kml": sample_files.kml([])}),
    }
    scan = scan_archives(archives(spark, contents), FORMATS, slice_bytes=slice_bytes)
    assert_rows_equal(scan.errors().select("download_url"), [("bad",)])
    assert scan.files().count() == 2


@pytest.mark.parametrize("unpack", [unpack_apart, unpack_together])
def test_unpack_handles_conflicting_and_overlong_member_names(spark, tmp_path, unpack):
    names = [
        "a",
        "a/b",
        "../c.kml",
        "c.kml",
        "c~1.kml",
        "é" * 300 + ".kml",
        "d/" * 3000 + "e",
    ]
    contents = {
        "odd": zipped({name: name.encode() for name in names}),
        "bad": make_corrupt_bzip2_archive("a.geojson"),
        "other": zipped({"a/b/c": b"a/b/c"}),
    }
    manifest_df = unpack(archives(spark, contents), str(tmp_path))
    expected = [("odd", name, "ok") for name in names]
    expected += [("bad", None, "bad_archive"), ("other", "a/b/c", "ok")]
    assert_rows_equal(manifest_df.select("download_url", "member", "status"), expected)
    output_paths = {
        data.decode(): path for path, data in read_files_recursively(tmp_path).items()
    }
    assert sorted(output_paths) == sorted([*names, "a/b/c"])
    assert output_paths["c.kml"].endswith("c.kml") and output_paths[
        "../c.kml"
    ].endswith("c~2.kml")


def test_unpack_propagates_storage_errors(spark, tmp_path):
    (tmp_path / "out").touch()
    with pytest.raises(PythonException, match="Error"):
        unpack_apart(
            archives(spark, {"a": zipped({"a": b""})}), str(tmp_path / "out" / "below")
        )


def test_large_geopackage_requires_mounted_path(monkeypatch, tmp_path):
    path = tmp_path / "roads.gpkg"
    size = path.write_bytes(sample_files.geopackage(FEATURES))
    monkeypatch.setattr(geopackage, "MAX_UNMOUNTED_BYTES", size - 1)
    file = RoadFile(path.name, lambda: path.open("rb"))
    with pytest.raises(OSError, match="roads.gpkg is too large"):
        list(decode_slice(file))

    file.mounted_path = str(path)
    assert len(list(geopackage.read(file))) == len(FEATURES)


def test_text_slice_is_not_fully_loaded_into_memory(tmp_path):
    feature = {"type": "Feature", "properties": {"name": "x" * 4000}, "geometry": None}
    path = tmp_path / "a.geojson"
    path.write_text(
        json.dumps({"type": "FeatureCollection", "features": [feature] * 12_000})
    )
    slices = [
        RoadFile(path.name, lambda: path.open("rb"), part=part, parts=2)
        for part in (0, 1)
    ]
    tracemalloc.start()
    try:
        feature_count = sum(
            row[1] is not None for file in slices for row in decode_slice(file)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert feature_count == 12_000
    assert peak_bytes < path.stat().st_size / 3
