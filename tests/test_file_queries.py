"""Validate archive and published-file queries against a pure-Python reference on the same input."""

from __future__ import annotations

import hashlib
import json
import re
from collections import Counter, defaultdict
from datetime import datetime
from pathlib import Path

import pytest

from tarline.queries import (
    catalog,
    coverage,
    enrichment,
    exports,
    releases,
    statistics,
    streams,
)
from tarline.queries.common import ENRICHED, COUNTRY_PREDICTIONS
from tests import plain_readers
from tests.building import read_rows, write_tables
from tests.comparing import assert_rows_equal, collect_rows, run_sql

LABEL_COLUMN = "combined_surface_DL_priority"
READERS = {
    "geojson": exports.read_geojson,
    "gpkg": exports.read_gpkg,
    "shp": exports.read_shapefile,
    "kml": exports.read_kml,
}


@pytest.fixture(params=["awkward_tables", "large_tables"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def expected_members(data_dir: str) -> dict[str, dict | str]:
    archives = {}
    for row in read_rows(data_dir, "export_archives"):
        members = plain_readers.unzip(row["content"])
        if members is None:
            archives[row["download_url"]] = (
                "missing" if row["content"] is None else "bad_archive"
            )
        else:
            archives[row["download_url"]] = {
                name: data
                for name, data in members.items()
                if not name.endswith((".txt", ".zip"))
            }
    return archives


def read_archived_features(data_dir: str, file_format: str):
    for url, members in expected_members(data_dir).items():
        for name in members if isinstance(members, dict) else []:
            if re.fullmatch(rf"export_[^/]*\.(?i:{file_format})", name):
                crs, _, features = plain_readers.read(name, members) or (None, None, [])
                for position, values, lines in features:
                    attrs = {
                        key: str(value)
                        for key, value in values.items()
                        if value is not None
                    }
                    yield url, name, position, attrs, crs, lines


def read_deduplicated_files(data_dir: str) -> list[tuple]:
    files = {
        row["file_name"]: row["content"]
        for row in read_rows(data_dir, "published_files")
    }
    first_file_by_key = {}
    for name in sorted(files):
        if match := re.match(r"pub_(.*?)_roadsurface_lines(?:_([0-9]+))?", name):
            first_file_by_key.setdefault((match[1].lower(), match[2]), name)
    return [
        (name, *key, plain_readers.read(name, files))
        for key, name in first_file_by_key.items()
    ]


def expected_file_metrics(data_dir: str) -> list[tuple]:
    file_metrics = []
    for name, country, part, content in read_deduplicated_files(data_dir):
        _, columns, features = content or (None, [], [])
        metrics = []
        for sum_col, filter_col, filter_value in [
            ("osm_length", None, None),
            ("osm_length", LABEL_COLUMN, "unpaved"),
            ("osm_length", LABEL_COLUMN, "paved"),
            ("osm_length", LABEL_COLUMN, None),
            ("predicted_length", "surface", None),
        ]:
            if not {sum_col, filter_col or sum_col} <= set(columns):
                break
            metrics.append(
                sum(
                    row.get(sum_col) or 0
                    for _, row, _ in features
                    if row.get(filter_col) == filter_value
                )
                / 1000
            )
        status = (
            "unreadable"
            if content is None
            else "ok" if len(metrics) == 5 else "missing_column"
        )
        file_metrics.append(
            (
                name,
                country,
                part,
                status,
                content and len(features),
                *metrics,
                *[None] * (5 - len(metrics)),
            )
        )
    return file_metrics


def expected_country_metrics(data_dir: str) -> list[tuple]:
    by_country = defaultdict(list)
    for row in expected_file_metrics(data_dir):
        by_country[row[1]].append(row)
    return [
        (
            country,
            len(rows),
            sum(row[3] == "unreadable" for row in rows),
            *[
                (
                    sum(values)
                    if (values := [row[i] for row in rows if row[i] is not None])
                    else None
                )
                for i in range(5, 10)
            ],
        )
        for country, rows in by_country.items()
    ]


def test_archive_extract(spark, data_dir):
    expected = []
    for url, members in expected_members(data_dir).items():
        if isinstance(members, str) or not members:
            expected.append((url, None, members or "no_members", None, None))
        else:
            expected += [
                (url, name, "ok", len(data), hashlib.sha256(data).hexdigest())
                for name, data in members.items()
            ]
    assert_rows_equal(catalog.archive_extract(spark, data_dir), expected)


def test_ingest_catalog(spark, data_dir):
    archives = expected_members(data_dir)
    expected = []
    for *resource, _ in collect_rows(run_sql(catalog.LATEST_RESOURCE_SQL, data_dir)):
        members = archives.get(resource[4], "missing")
        outcome = (
            (members, 0, 0)
            if isinstance(members, str)
            else ("ok", len(members), sum(map(len, members.values())))
        )
        expected.append((*resource, *outcome))
    assert_rows_equal(catalog.ingest_catalog(spark, data_dir), expected)


@pytest.mark.parametrize("file_format", READERS)
def test_reads_each_file_format(spark, data_dir, file_format):
    expected = []
    for url, name, position, attrs, crs, lines in read_archived_features(
        data_dir, file_format
    ):
        selected_values = map(
            attrs.get, ["osm_id", "highway", "surface", "name", "name:en"]
        )
        endpoints = (*lines[0][0][:2], *lines[-1][-1][:2]) if lines else [None] * 4
        expected.append(
            (
                url,
                name,
                position,
                *selected_values,
                len(attrs),
                crs,
                len(lines),
                sum(map(len, lines)),
                *endpoints,
                lines or None,
            )
        )
    actual = collect_rows(READERS[file_format](spark, data_dir))
    assert expected
    assert_rows_equal(
        [(*row, wkt and plain_readers.parse_wkt_lines(wkt)) for *row, wkt in actual],
        expected,
    )


def test_union_exports(spark, data_dir):
    entries_by_column = defaultdict(list)
    for file_format in READERS:
        for url, name, _, attrs, _, _ in read_archived_features(data_dir, file_format):
            for key, value in attrs.items():
                entries_by_column[file_format, key].append(((url, name), value))
    expected = []
    for key, entries in entries_by_column.items():
        files, attrs = zip(*entries)
        expected.append(
            (*key, len(set(files)), len(attrs), len(set(attrs)), max(map(len, attrs)))
        )
    assert_rows_equal(exports.union_exports(spark, data_dir), expected)


def test_geometry_to_wkt(spark, awkward_tables):
    expected = [
        (
            url,
            name,
            position,
            [
                [tuple(round(coord, 6) for coord in point) for point in points]
                for points in lines
            ],
        )
        for file_format in READERS
        for url, name, position, _, _, lines in read_archived_features(
            awkward_tables, file_format
        )
    ]
    actual = collect_rows(exports.geometry_to_wkt(spark, awkward_tables))
    assert_rows_equal(
        [(*row, plain_readers.parse_wkt_lines(wkt)) for *row, wkt in actual], expected
    )


def test_geometry_to_geojson(spark, data_dir):
    wkt_by_id = {
        row["feature_id"]: row["geometry"]
        for row in read_rows(data_dir, "road_exports")
    }
    for row in exports.geometry_to_geojson(spark, data_dir).toArrow().to_pylist():
        assert (row["geojson"] is not None) == (row["status"] == "ok")
        if row["geojson"]:
            lines = [
                list(map(list, points))
                for points in plain_readers.parse_wkt_lines(
                    wkt_by_id[row["feature_id"]]
                )
            ]
            coordinates = (
                lines if row["geometry_type"] == "MultiLineString" else lines[0]
            )
            assert json.loads(row["geojson"]) == {
                "type": row["geometry_type"],
                "coordinates": coordinates,
            }


def test_enrich_export_files(spark, data_dir, tmp_path: Path):
    archives = expected_members(data_dir)
    extracted_files = {}
    for url in sorted(
        run_sql(catalog.LATEST_RESOURCE_SQL, data_dir)["download_url"].to_pylist(),
        reverse=True,
    ):
        extracted_files |= archives[url] if isinstance(archives.get(url), dict) else {}
    file_by_country = {}
    for name in sorted(extracted_files):
        if match := re.fullmatch(
            r"export_([^/]+?)_roads_lines_[^/]*\.(?i:geojson|gpkg|shp|kml)", name
        ):
            file_by_country.setdefault(
                match[1].upper(), (name, plain_readers.read(name, extracted_files))
            )
    roads = [
        {
            "file_name": name,
            **{
                key: str(values[key])
                for key in ("osm_id", "surface")
                if values.get(key) is not None
            },
        }
        for name, content in file_by_country.values()
        for _, values, _ in (content[2] if content else [])
    ]
    source_tables = {
        name: read_rows(data_dir, name) for name in ("predictions", "surface_classes")
    }
    decoded_dir = write_tables(tmp_path, road_exports=roads, **source_tables)
    sql = f"""SELECT export_country, count(*), count(country_iso_a3),
        count(*) FILTER ({LABEL_COLUMN} = 'paved'),
        coalesce(sum(osm_length), 0) / 1000 FROM {ENRICHED} GROUP BY 1"""
    country_metrics = {
        country: metrics
        for country, *metrics in collect_rows(run_sql(sql, decoded_dir))
    }
    covered_countries = set(
        run_sql(f"SELECT export_country FROM {COUNTRY_PREDICTIONS}", decoded_dir)[
            0
        ].to_pylist()
    )
    expected = []
    for country, (name, content) in file_by_country.items():
        status = (
            "unreadable"
            if content is None
            else "merged" if country in covered_countries else "no_predictions"
        )
        expected.append(
            (
                country,
                name,
                status,
                len(content[2]) if content else 0,
                *country_metrics.get(country, (0, 0, 0, 0.0)),
            )
        )
    assert_rows_equal(enrichment.enrich_export_files(spark, data_dir), expected)


def test_scan_published(spark, data_dir):
    expected = []
    for name, country, part, content in read_deduplicated_files(data_dir):
        for position, row, _ in content[2] if content else []:
            lengths = [
                None if row.get(key) is None else float(row[key])
                for key in ("osm_length", "predicted_length")
            ]
            timestamp = row.get("DL_mean_timestamp") or row.get("dl_mean_timestamp")
            values = map(row.get, ["osm_id", "surface", "name", LABEL_COLUMN])
            expected.append(
                (
                    name,
                    position,
                    country,
                    part,
                    *values,
                    *lengths,
                    timestamp
                    and datetime.fromisoformat(timestamp).replace(tzinfo=None),
                )
            )
    assert_rows_equal(statistics.scan_published(spark, data_dir), expected)


def test_file_stats(spark, data_dir):
    assert_rows_equal(
        statistics.file_stats(spark, data_dir), expected_file_metrics(data_dir)
    )


@pytest.mark.parametrize(
    ("query", "metrics"),
    [
        (statistics.total_length, slice(5, 6)),
        (statistics.length_by_class, slice(6, 9)),
        (statistics.provided_length, slice(9, 10)),
    ],
)
def test_individual_metric_queries(spark, awkward_tables, query, metrics):
    assert_rows_equal(
        query(spark, awkward_tables),
        [row[1:3] + row[metrics] for row in expected_file_metrics(awkward_tables)],
    )


def test_country_stats(spark, data_dir):
    assert_rows_equal(
        statistics.country_stats(spark, data_dir),
        [row[:1] + row[3:] for row in expected_country_metrics(data_dir)],
    )


@pytest.mark.parametrize(
    "query", [statistics.country_rollup, streams.stream_published_stats]
)
def test_country_metrics_in_batch_and_streaming(spark, data_dir, query):
    assert_rows_equal(query(spark, data_dir), expected_country_metrics(data_dir))


def test_coverage_audit(spark, data_dir):
    alpha2_to_alpha3 = {
        row["alpha2"]: row["alpha3"].lower()
        for row in read_rows(data_dir, "country_codes")
    }
    folders = [
        row["entry_path"]
        for row in read_rows(data_dir, "folder_entries")
        if row["is_dir"]
    ]
    codes = [
        re.split("[/=]", path)[-1].upper() for path in folders if path.count("/") == 1
    ]
    covered_countries = set(map(alpha2_to_alpha3.get, codes))
    expected = [
        ("without_alpha3", code.lower())
        for code in codes
        if code not in alpha2_to_alpha3
    ]
    for country, _, _, total_km, *_ in expected_country_metrics(data_dir):
        checks = {
            "without_predictions": country not in covered_countries,
            "wo_info": total_km == 0,
            "with_predictions_wo_info": total_km == 0 and country in covered_countries,
        }
        expected += [(name, country) for name, applies in checks.items() if applies]
    assert_rows_equal(coverage.coverage_audit(spark, data_dir), expected)


def test_release_diff(spark, data_dir):
    labels = defaultdict(lambda: (set(), set()))
    for _, country, _, content in read_deduplicated_files(data_dir):
        for _, row, _ in content[2] if content else []:
            labels[country, row.get("osm_id")][0].add(row.get(LABEL_COLUMN))
    for country, osm_id, label in collect_rows(
        run_sql(
            f"SELECT country, osm_id, {LABEL_COLUMN} FROM {releases.RELEASE_ROADS}",
            data_dir,
        )
    ):
        labels[country, osm_id][1].add(label)

    def resolve_label(road_labels: set) -> str:
        classes = road_labels & {"paved", "unpaved"}
        return (
            "conflict"
            if len(classes) == 2
            else min(classes, default="none" if road_labels else "absent")
        )

    counts = Counter(
        (country, *map(resolve_label, release_labels))
        for (country, osm_id), release_labels in labels.items()
        if osm_id is not None
    )
    assert_rows_equal(
        releases.release_diff(spark, data_dir),
        [(*key, count) for key, count in counts.items()],
    )
