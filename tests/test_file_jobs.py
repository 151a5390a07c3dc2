"""Tests for converting, comparing and describing road files. All test files are synthetic."""

from __future__ import annotations

import json

import pytest

from tarline.plans.files import convert_files
from tarline.queries import files
from tarline.sources.exports import scan_export_archives
from tarline.sources.inputs import Inputs
from tests import plain_readers, sample_files
from tests.building import write_tables
from tests.comparing import assert_rows_equal

LINE = [[(1.123456789012, 2.0), (3.0, -4e-9)]]
LOCAL_GRID_WKT = 'PROJCS["Local grid",GEOGCS["Old datum"],UNIT["metre",1]]'
KML_SCHEMA = (
    b'<Schema><SimpleField name="lanes" type="int"/><SimpleField name="width" type="double"/>'
    b'<SimpleField name="lit" type="bool"/></Schema><Folder>'
)

EXPORTS = {
    "aaa": sample_files.export_files(
        "aaa",
        "geojson",
        [
            (
                {
                    "lanes": 2,
                    "width": 3,
                    "lit": True,
                    "surface_1": "007",
                    "unused": None,
                },
                LINE,
            ),
            ({"lanes": 1, "width": 4.0, "lit": False, "surface_1": 7}, None),
        ],
    ),
    "bbb": {
        "export_bbb_roads_lines_gpkg.gpkg": sample_files.geopackage(
            [
                ({"lanes": 2, "lit": 1, "ref": 5}, LINE),
                ({"lanes": "2;3", "lit": 0}, None),
            ],
            epsg=4258,
            types={"lanes": "MEDIUMINT", "lit": "BOOLEAN", "ref": "TEXT(9)"},
        )
    },
    "ccc": sample_files.export_files(
        "ccc", "shp", [({"lanes": 4, "name:en": "12"}, LINE)]
    )
    | {"export_ccc_roads_lines_shp.prj": f" {LOCAL_GRID_WKT}\n".encode()},
    "ddd": {
        "export_ddd_roads_lines_kml.kml": sample_files.kml(
            [({"lanes": "", "width": "1e-7", "lit": "1"}, LINE)]
        ).replace(b"<Folder>", KML_SCHEMA)
    },
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    resources = [
        {
            "name": f"export_{code}_roads_lines_a",
            "created": "2024-1-2T3:4:5",
            "download_url": code,
        }
        for code in EXPORTS
    ]
    return write_tables(
        tmp_path_factory.mktemp("typed"),
        dataset_catalog=[{"dataset_index": 0, "resources": resources}],
        export_archives=[
            {"download_url": code, "content": sample_files.zipped(members)}
            for code, members in (EXPORTS | {"again": EXPORTS["ccc"]}).items()
        ],
    )


def test_conversion_preserves_column_names_and_types(spark, data_dir):
    columns = [
        ("aaa", "lanes", "integer", 2, 3.0),
        ("aaa", "width", "real", 2, 7.0),
        ("aaa", "lit", "boolean", 2, None),
        ("aaa", "surface_1", "text", 2, None),
        ("bbb", "lanes", "text", 2, None),
        ("bbb", "lit", "boolean", 2, None),
        ("bbb", "ref", "text", 1, None),
        *[(url, "lanes", "integer", 1, 4.0) for url in ("ccc", "again")],
        *[(url, "name:en", "text", 1, None) for url in ("ccc", "again")],
        ("ddd", "lanes", "text", 1, None),
        ("ddd", "width", "real", 1, 1e-7),
        ("ddd", "lit", "boolean", 1, None),
    ]
    expected = [
        (url, fmt, *rest) for url, *rest in columns for fmt in ("gpkg", "geojson")
    ]
    assert_rows_equal(
        files.convert_road_files(spark, data_dir).drop("file_name"), expected
    )


def test_converted_files_preserve_typed_values_and_exact_coordinates(
    spark, data_dir, tmp_path
):
    archives_df = (
        Inputs.in_folder(spark, data_dir)
        .export_archives()
        .filter("download_url = 'aaa'")
    )
    convert_files([scan_export_archives(archives_df)], str(tmp_path))
    outputs = {
        path.name: path.read_bytes() for path in (tmp_path / "current").iterdir()
    }
    actual = {}
    for name in outputs:
        _, values, lines = max(
            plain_readers.read(name, outputs)[2], key=lambda feature: feature[2]
        )
        actual[name.rpartition(".")[2]] = json.dumps(list(values.values())), lines
    assert actual == {
        "geojson": ('[2, 3.0, true, "007", null]', LINE),
        "gpkg": ('[2, 3.0, 1, "007", null]', LINE),
    }


def test_release_preserves_schema_and_crs(spark, data_dir):
    expected = [
        (
            "AAA",
            2,
            "EPSG:4326",
            None,
            "lanes=integer,lit=boolean,surface_1=text,width=real",
        ),
        ("BBB", 2, "EPSG:4258", None, "lanes=text,lit=boolean,ref=text"),
        ("CCC", 1, None, LOCAL_GRID_WKT, "lanes=integer,name:en=text"),
        ("DDD", 1, "EPSG:4326", None, "lanes=text,lit=boolean,width=real"),
    ]
    assert_rows_equal(
        files.describe_release(spark, data_dir).drop("file_name"), expected
    )


def test_compares_format_variants_feature_by_feature(spark, tmp_path):
    road = ({"osm_length": 2000, "name": "a"}, LINE)
    no_geometry = ({"osm_length": 0.5}, None)
    reordered = [
        ({"name": None, "osm_length": 0.5}, []),
        ({"name": "a", "osm_length": 2e3}, LINE),
    ]
    shifted_road = (road[0], [[(1.123456789013, 2.0), (3.0, -4e-9)]])
    published = {
        "ken_roadsurface_lines.geojson": sample_files.geojson([road, no_geometry]),
        "ken_roadsurface_lines.gpkg": sample_files.geopackage(reordered),
        "ken_roadsurface_lines.gpkg.zip": b"",
        "tza_roadsurface_lines_1.geojson": sample_files.geojson([road, road, road]),
        "tza_roadsurface_lines_1.gpkg": sample_files.geopackage([road, shifted_road]),
        "tza_roadsurface_lines_2.gpkg": b"no twin",
    }
    rows = [
        {"file_name": f"pub_{name}", "content": data}
        for name, data in published.items()
    ]
    actual_df = files.compare_format_twins(
        spark, write_tables(tmp_path, published_files=rows)
    )
    expected = [
        ("ken", None, "equal", 0, 0, 2.0005, 2.0005),
        ("ken", None, "unreadable", None, None, 2.0005, None),
        ("tza", "1", "different", 2, 1, 6.0, 4.0),
    ]
    assert_rows_equal(actual_df.drop("twin_file", "counted_file"), expected)
