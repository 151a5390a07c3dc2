"""Edge-case input tables with nulls, duplicates, ties and malformed values.

All values, including the deliberately corrupted files, are synthetic test data.
"""

from __future__ import annotations

import math
import random
from datetime import datetime
from pathlib import Path

from tarline.functions.surface import SURFACE_TAGS
from tests import sample_files
from tests.building import line, write_tables

CLASSES = ["paved", "paved", "unpaved", "unpaved", None, None, "Paved", ""]
SURFACES = [
    None,
    None,
    "asphalt",
    "dirt",
    "Asphalt",
    " gravel; dirt;",
    "sett;mud",
    "",
    ";",
    "é",
]
HIGHWAYS = [None, "", "track", "primary"]
LENGTHS = [None, math.nan, 0.0, -0.0, -1.0, 10.5, 10.5, 250.25, 1000.0, 1e9]
NAMES = [None, "", 'a "b"', "two\nlines", "back\\slash}", "道路 🚧", " padded ", "NA"]
TIMES = [
    None,
    datetime(1970, 1, 1),
    datetime(2023, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 2, 30, 0, 1),
    datetime(2024, 6, 8, 2, 30),
]
GEOMETRIES = [
    None,
    "",
    "LINESTRING EMPTY",
    "multilinestring z empty",
    "POINT (1 2)",
    "LINESTRING (1 2)",
    "LINESTRING (1 2, 3",
    "LINESTRING Z (1 2, 3 4)",
    "LINESTRING (1 2, 3 4 5)",
    " linestring\t( +1. .5 ,\n1e0 -0.0 ) ",
    "LINESTRING Z (0 0 1.0000005, 1 1 1.0000015)",
    "LINESTRING(0 1 5,2 2 6)",
    "LINESTRING (179.9 -0.0000004, 180.5 89)",
    "MULTILINESTRING((0 0,1 0),(2 2,3 2,3 3))",
    "MULTILINESTRING ((5 5, 6 6))",
    "MULTILINESTRING ((0 0, 1 0), (2 2))",
]


def _generate_geometry(rng: random.Random) -> str | None:
    x, y = rng.randrange(9), rng.randrange(9)
    return (
        rng.choice(GEOMETRIES)
        if rng.random() < 0.4
        else line((x, y), (x + rng.randrange(2), y + 1))
    )


def _generate_predictions(rng: random.Random) -> list[dict]:
    id_templates = ["way/{}"] * 8 + [
        "relation/{}",
        "way/0{}",
        "{}",
        "way/{}\n",
        "way/",
        "way/-{}",
        "way/99999999999999999999{}",
    ]
    choices = {
        "continent": ["Africa", "North America", "", None, "a=b/c"],
        "country": ["KE", "KE", "TZ", "NA", "ke", "US", "TJ", "XK", "", None, "007"],
        "country_iso_a3": [
            "KEN",
            "KEN",
            "ken",
            "KEN,TZA",
            "[TZA, KEN, NAM]",
            "KEN1KEN",
            "TJK",
            "-99",
            "",
            None,
            ' "x" ',
        ],
        "urban": [1, 1, 0, None, 2],
        "urban_area": ["A", "a", "B", "", None],
        "osm_tags_highway": HIGHWAYS,
        "osm_tags_surface": SURFACES,
        "osm_surface_class": CLASSES,
        "pred_class": CLASSES,
        "pred_label": [0, 1, None],
        "combined_surface_osm_priority": CLASSES,
        "combined_surface_dl_priority": CLASSES,
        "changeset_timestamp": TIMES,
        "mean_timestamp": TIMES,
        "length": LENGTHS,
        "predicted_length": LENGTHS,
        "n_of_predictions_used": [None, 0, 3, -1],
        "source_file": [
            *["predictions_updated_1.parquet", "predictions_updated_.parquet"] * 3,
            *[
                "predictions_1.parquet",
                "predictions_updated.parquet",
                "predictionsXupdatedX1.parquet",
                "predictions_updated_1.parquet.tmp",
            ],
        ],
        "delivered_at": TIMES[2:],
    }
    rows = [
        {
            **{name: rng.choice(values) for name, values in choices.items()},
            "osm_id": (
                rng.choice(id_templates).format(rng.randrange(150))
                if rng.random() < 0.95
                else None
            ),
            "geometry": _generate_geometry(rng),
        }
        for _ in range(500)
    ]
    near_duplicates = [
        {**row, name: rng.choice(choices[name])}
        for row in rows[:60]
        for name in rng.sample(sorted(choices), 1)
    ]
    late_arriving_row = {
        **rows[0],
        "country_iso_a3": "HTI",
        "source_file": "predictions_updated_9.parquet",
        "delivered_at": TIMES[-1],
    }
    return [*rows, *near_duplicates, *rows[40:80], *[rows[41]] * 5, late_arriving_row]


def _generate_exports(rng: random.Random) -> list[dict]:
    id_templates = ["{}"] * 6 + [
        "{}.0",
        "{}.5",
        " {} ",
        "00{}",
        "-{}.5",
        "+{}",
        "w{}",
        "",
        "\t{}",
        "99999999999999999999{}",
    ]
    countries = [
        "ken",
        "ken",
        "ken",
        "KEN",
        "tza",
        "tza",
        "hti",
        "tjk",
        "usa_west",
        "nam",
        "",
    ]
    name_templates = ["export_{}_roads_lines_a.GPKG"] * 6 + [
        "export_{}_roads_lines_b.shp",
        "export_{}_roads_lines.shp",
        "export_{}_roads_lines_0.csv",
    ]
    return [
        {
            "feature_id": (index - 100) * 10**15,
            "file_name": rng.choice(name_templates).format(rng.choice(countries)),
            "crs": rng.choice(["EPSG:4326"] * 9 + ["EPSG:4258", "local", None]),
            "osm_id": (
                rng.choice(id_templates).format(rng.randrange(170))
                if index % 17
                else None
            ),
            "highway": rng.choice(HIGHWAYS),
            "surface": rng.choice(SURFACES),
            "name": rng.choice(NAMES),
            "width": rng.choice([None, "", "3 m"]),
            "geometry": _generate_geometry(rng),
        }
        for index in range(400)
    ]


def _generate_elements(rng: random.Random) -> list[dict]:
    def generate_tags() -> list[tuple] | None:
        values = {
            "highway": HIGHWAYS,
            "surface": SURFACES,
            "name": NAMES,
            "Name": NAMES,
            "1:x": ["2", None],
        }
        return [
            (key, rng.choice(values[key]))
            for key in rng.sample(sorted(values), rng.randrange(5))
        ]

    id_templates = ["way/{}"] * 5 + ["relation/{}", "WAY/{}", "way/0{}"]
    rows = [
        {
            "osm_id": rng.choice(id_templates).format(rng.randrange(170)),
            "osm_type": rng.choice(["way", "way", "node", None]),
            "tags": generate_tags(),
        }
        for _ in range(250)
    ]
    return [*rows, *rows[:20], {"osm_id": "way/1"}, {}]


def _generate_features(rng: random.Random, count: int, **columns: list) -> list[tuple]:
    geometries = [
        None,
        [],
        sample_files.POINT,
        [[[1.5, 2, 3], [4, 5, 6]]],
        [[[0, 0], [1e-07, 1]], [[2, 2], [3, 3], [4, 4]]],
    ]
    return [
        (
            {
                "osm_id": rng.randrange(170),
                **{name: rng.choice(values) for name, values in columns.items()},
            },
            rng.choice([*geometries, *[[[[rng.random(), 1], [2, 3]]]] * 5]),
        )
        for _ in range(count)
    ]


def _generate_archives(rng: random.Random) -> dict[str, bytes | None]:
    def generate_files(country: str, file_format: str) -> dict[str, bytes]:
        extra_columns = {
            "name": NAMES,
            "name:en": NAMES,
            "source:max_speed": ["sign", None],
        }
        return sample_files.export_files(
            country,
            file_format,
            _generate_features(rng, 25, surface=SURFACES, **extra_columns),
        )

    formats = {"ken": "geojson", "tza": "gpkg", "nam": "shp", "bol": "kml"}
    archives = {
        country: sample_files.zipped(
            {**generate_files(country, fmt), "README.txt": b"x", "NOTES.TXT": b"y"}
        )
        for country, fmt in formats.items()
    }
    for fmt in formats.values():
        truncated_files = {
            name: data[: len(data) // 2 + 1]
            for name, data in generate_files(f"cut{fmt}", fmt).items()
        }
        archives[f"cut{fmt}"] = sample_files.zipped(truncated_files)
    return {
        **archives,
        "KEN": sample_files.zipped(generate_files("ken", "geojson")),
        "deep": sample_files.zipped(
            {
                "d/": b"",
                **{
                    f"d/{name}": data
                    for name, data in generate_files("deep", "kml").items()
                },
            }
        ),
        "none": sample_files.zipped(
            {"export_tjk_roads_lines_x.geojson": sample_files.geojson([])}
        ),
        "notes": sample_files.zipped({"README.txt": b""}),
        "null": None,
        "zero": b"",
        "html": b"<html>not found</html>",
    }


def _generate_catalog(rng: random.Random, countries: list[str]) -> list[dict]:
    valid_timestamps = [
        "2024-01-02T03:04:05",
        "2024-1-2T3:4:5",
        "2024-03-10T02:30:00.5",
        "0999-01-02T03:04:05.000001",
    ]
    invalid_timestamps = [
        None,
        "",
        "2024-02-30T00:00:00",
        "2024-01-02T03:04:05Z",
        "2024-01-02 03:04:05",
        "2025-01-02T03:04:05\n",
    ]

    def generate_resource() -> dict | None:
        country = rng.choice([*countries, "lost", ""])
        name = rng.choice(
            [f"export_{country}_roads_lines_x.zip"] * 8 + ["other", "", None]
        )
        url = rng.choice([f"https://files.invalid/{country}"] * 8 + ["", None])
        return (
            {
                "name": name,
                "created": rng.choice(valid_timestamps * 3 + invalid_timestamps),
                "download_url": url,
            }
            if rng.random() < 0.95
            else None
        )

    rows = [
        {
            "dataset_index": 40 - index,
            "resources": [generate_resource() for _ in range(rng.randrange(9))],
        }
        for index in range(60)
    ]
    return [*rows, {"dataset_index": 99}]


def _generate_published_files(rng: random.Random) -> dict[str, bytes | None]:
    lengths = [None, 10.5, 250, 1000.0]
    columns = {
        "surface": SURFACES,
        "name": NAMES,
        "combined_surface_DL_priority": CLASSES,
        "osm_length": lengths,
        "predicted_length": lengths,
    }

    def make_features(
        *excluded_columns: str, timestamp_column: str = "DL_mean_timestamp"
    ) -> list[tuple]:
        included_columns = {
            name: values
            for name, values in columns.items()
            if name not in excluded_columns
        }
        return _generate_features(
            rng,
            20,
            **included_columns,
            **{
                timestamp_column: [
                    None,
                    "2024-03-10T02:30:00",
                    "2024-01-01T00:00:00.5Z",
                ]
            },
        )

    return {
        "pub_ken_roadsurface_lines.geojson.zip": sample_files.zipped(
            {"a.geojson": sample_files.geojson(make_features())}
        ),
        "pub_ken_roadsurface_lines.gpkg": sample_files.geopackage(make_features()),
        "pub_KEN_roadsurface_lines_02.gpkg.zip": sample_files.zipped(
            {
                "a.gpkg": sample_files.geopackage(
                    make_features(timestamp_column="dl_mean_timestamp")
                )
            }
        ),
        "pub_ken_roadsurface_lines_2.geojson": sample_files.geojson(
            make_features("surface")
        ),
        "pub_tza_roadsurface_lines.geojson": sample_files.geojson(make_features())[:-9],
        "pub_tza_roadsurface_lines.gpkg": sample_files.geopackage(make_features()),
        "pub_tjk_roadsurface_lines.gpkg": sample_files.geopackage(
            make_features("combined_surface_DL_priority")
        ),
        "pub_nam_roadsurface_lines.gpkg": sample_files.geopackage([], list(columns)),
        "pub_hti_roadsurface_lines.geojson": sample_files.geojson([]),
        "pub_usa_roadsurface_lines_1.gpkg": None,
        "pub_usa_roadsurface_lines_2.gpkg": b"",
        "pub_usa_roadsurface_lines_3.qml": b"<style/>",
        "pub_usa_roadsurface_lines_4.geojson": sample_files.geojson(
            make_features("osm_length")
        ),
        "log.csv": b"a,b",
    }


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    """Write all input tables to ``data_dir`` and return its path."""
    rng = random.Random(seed)
    archives = _generate_archives(rng)
    folders = [
        "a",
        "a/country=KE",
        "a/country=na",
        "a/x=y=TJ",
        "a/XK",
        "b/country=XK",
        "b/country=KE",
        "a/country=KE/d",
        "b/country=",
    ]
    files = [
        "a/country=US",
        "a/country=KE/1",
        "b/country=KE/1",
        "a/country=KE/d/1",
        "c/country=KE/1",
    ]
    alpha2_to_alpha3 = {
        "KE": "KEN",
        "TZ": "TZA",
        "NA": "NAM",
        "US": "USA",
        "TJ": "TJK",
        "HT": "HTI",
    }
    return write_tables(
        data_dir,
        predictions=_generate_predictions(rng),
        road_exports=_generate_exports(rng),
        osm_elements=_generate_elements(rng),
        dataset_catalog=_generate_catalog(rng, list(archives)),
        export_archives=[
            {"download_url": f"https://files.invalid/{name}", "content": data}
            for name, data in archives.items()
        ],
        published_files=[
            {"file_name": name, "content": data}
            for name, data in _generate_published_files(rng).items()
        ],
        folder_entries=[
            {"entry_path": path, "is_dir": path in folders} for path in folders + files
        ],
        country_codes=[
            {"alpha2": alpha2, "alpha3": alpha3}
            for alpha2, alpha3 in alpha2_to_alpha3.items()
        ],
        surface_classes=[
            {"surface": tag, "surface_class": label}
            for label, tags in SURFACE_TAGS.items()
            for tag in tags
        ],
    )
