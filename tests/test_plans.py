"""End-to-end job tests covering outputs, idempotency and recovery after interruption."""

from __future__ import annotations

import csv
import json
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tarline import cli, schemas
from tarline.operators.enrich import enrich_roads
from tarline.operators.exports import select_export_roads
from tarline.operators.predictions import (
    current,
    filter_previous_runs,
    split_off_last_delivery,
)
from tarline.operators.shapes import with_published_geometry
from tarline.plans import maintain
from tarline.plans.backfill import publish_backfill
from tarline.plans.coverage import audit_stats_file, report_country_stats
from tarline.plans.enrich import enrich_export_files, publish_enriched
from tarline.plans.ingest import ingest_catalog
from tarline.plans.quarantine import validate_predictions
from tarline.plans.release import run_release
from tarline.plans.resume import ResumablePublication
from tarline.settings import Backfill, Settings
from tarline.sources.deliveries import read_prediction_files
from tarline.sources.inputs import Inputs
from tarline.sources.published import read_published
from tarline.versions import Table, VersionedFolder
from tests import plain_readers, sample_files
from tests.building import (
    make_arrow_table,
    make_dataframe,
    line,
    prediction,
    predictions,
    write_tables,
)
from tests.comparing import assert_rows_equal


@pytest.fixture
def inputs(spark, awkward_tables) -> Inputs:
    return Inputs.in_folder(spark, awkward_tables)


def enrich_all_roads(inputs: Inputs):
    roads = select_export_roads(inputs.road_exports())
    return with_published_geometry(
        enrich_roads(roads, current(inputs.predictions()), inputs.surface_classes())
    )


def published(folder: Path, name: str) -> tuple:
    return plain_readers.read(
        name, {name: Path(VersionedFolder(folder).current(), name).read_bytes()}
    )


def snapshot_mtimes(folder: Path) -> dict:
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def write_site_inputs(folder: Path) -> None:
    """Write a JSON catalog and raw input files for a site with custom file prefixes."""
    coordinates = [[[1.23456789, 2], [3, 4]]]
    archive_members = {
        "ken": {
            "in_ken_roads_lines_a.gpkg": sample_files.geopackage(
                [
                    (
                        {
                            "osm_id": 1,
                            "source:max_speed": "sign",
                            "urban": "x",
                            "unused": None,
                        },
                        coordinates,
                    )
                ],
                epsg=4258,
            )
        },
        "hti": {
            "in_hti_roads_lines_a.geojson": sample_files.geojson(
                [({"osm_id": "2", "name:en": "é"}, coordinates)]
            )
        },
        "nam": {"in_nam_roads_lines_a.geojson": sample_files.geojson([])},
        "npl": {"in_npl_roads_lines_a.kml": b"<kml>"},
    }
    write_tables(
        folder,
        export_archives=[
            {"download_url": code, "content": sample_files.zipped(files)}
            for code, files in archive_members.items()
        ],
        osm_elements=[
            {"osm_id": "way/3", "osm_type": "way", "tags": [("name", "High Street")]}
        ],
    )
    resources = [
        {
            "name": f"in_{code}_roads_lines_a.zip",
            "created": "2024-1-2T3:4:5",
            "download_url": code,
        }
        for code in archive_members
    ]
    (folder / "catalog.json").write_text(
        json.dumps({"dataset_index": 0, "resources": resources})
    )
    rows = [
        prediction(
            "way/1",
            continent="Africa",
            pred_class="paved",
            length=2000.0,
            predicted_length=500.0,
        ),
        prediction(
            "way/3",
            continent="Asia",
            country="TJ",
            length=750.0,
            geometry=line((1, 2), (3, 4)),
        ),
    ]
    delivery = make_arrow_table(rows, schemas.PREDICTIONS).drop_columns(
        ["source_file", "delivered_at"]
    )
    (folder / "model").mkdir()
    pq.write_table(
        delivery.set_column(2, "country_iso_a3", pa.array([["KEN", "TZA"], ["TJK"]])),
        folder / "model" / "predictions_updated_1.parquet",
    )
    (folder / "model" / "predictions_updated_2.parquet.tmp").write_text("unfinished")


def test_cli_runs_pipeline_from_ingest_to_audit(spark, tmp_path, monkeypatch):
    write_site_inputs(tmp_path)
    settings = {
        "inputs": {
            "catalog_json": "catalog.json",
            "export_archives": "export_archives.parquet",
            "osm_elements": "osm_elements.parquet",
            "prediction_files": "model",
            "published_folder": "out/enriched/files",
            "prediction_tree": "out/prediction_tree",
        },
        "output": "out",
        "naming": {
            "export_prefix": "in_",
            "export_pattern": "^in_(.*?)_roads_lines_",
            "published_template": "%s_roads",
            "published_pattern": r"^(\w+?)_roads(?:_(\d+))?",
        },
        "backfills": [{"countries": {"TJ": "TJK"}}],
        "report_names": {"wo_info": "empty.csv"},
    }
    (tmp_path / "settings.json").write_text(json.dumps(settings))
    monkeypatch.setattr(cli, "session_builder", lambda name: spark.builder)
    for job in (
        "ingest",
        "validate",
        "partition",
        "enrich",
        "backfill",
        "stats",
        "audit",
    ):
        cli.main([job, "--config", str(tmp_path / "settings.json")])

    out = tmp_path / "out"
    expected_manifest_entry = {
        "url": "hti",
        "timestamp": "2024-01-02T03:04:05",
        "dataset": 0,
        "resources": 1,
        "name": "in_hti_roads_lines_a.zip",
    }
    assert (
        json.loads((out / "country_data.json").read_text())["hti"]
        == expected_manifest_entry
    )
    for suffix in ("geojson.zip", "gpkg.zip"):
        crs, _, [(_, values, lines)] = published(
            out / "enriched" / "files", f"ken_roads.{suffix}"
        )
        assert (crs, lines) == ("EPSG:4258", [[(1.234568, 2), (3, 4)]])
        assert list(values) == [
            *schemas.CORE_COLUMNS,
            "source:max_speed",
            "urban_1",
            "unused",
        ]
        assert (values["osm_id"], values["osm_length"], values["source:max_speed"]) == (
            1,
            2000.0,
            "sign",
        )
        _, _, [(_, values, _)] = published(
            out / "enriched" / "files", f"hti_roads.{suffix}"
        )
        assert list(values.items())[20:] == [("name:en", "é")]
        assert published(out / "enriched" / "files", f"nam_roads.{suffix}")[2] == []
    assert (
        published(out / "backfilled", "tjk_roads.gpkg")[2][0][1]["name"]
        == "High Street"
    )
    assert (
        out / "enriched" / "export_only.csv"
    ).read_text() == "country_iso_a3\nHTI\nNAM\n"
    stats = list(csv.reader((out / "new_country_stats.csv").read_text().splitlines()))
    assert stats[1:] == [
        ["hti", *["0.0"] * 5],
        ["ken", "2.0", "0.0", "2.0", "0.0", "0.5"],
        ["nam", *[""] * 5],
    ]
    assert (out / "audit" / "empty.csv").read_text() == "country\nhti\n"
    assert (
        out / "audit" / "without_predictions.csv"
    ).read_text() == "country\nhti\nnam\n"


def test_ingest_limit_caps_extraction_but_writes_full_manifest(inputs, tmp_path):
    args = (
        inputs.export_archives(),
        str(tmp_path / "downloads"),
        str(tmp_path / "manifest.json"),
    )
    assert ingest_catalog(inputs.dataset_catalog(), *args, limit=2).count() == 2
    assert len(json.loads((tmp_path / "manifest.json").read_text())) > 10
    assert ingest_catalog(inputs.dataset_catalog().limit(0), *args).count() == 0
    assert json.loads((tmp_path / "manifest.json").read_text()) == {}


def test_enriched_files_match_returned_rows(inputs, tmp_path, caplog):
    roads = publish_enriched(
        inputs.road_exports(),
        inputs.predictions(),
        inputs.surface_classes(),
        str(tmp_path),
    )
    columns = [*schemas.CORE_COLUMNS, *schemas.EXPORT_EXTRAS]
    expected = [
        (
            *[
                row[name].isoformat() if isinstance(row[name], datetime) else row[name]
                for name in columns
            ],
            plain_readers.parse_wkt_lines(row["geometry"]),
        )
        for row in roads.filter("export_country = 'TZA'").toArrow().to_pylist()
    ]
    for suffix in ("geojson.zip", "gpkg.zip"):
        _, _, features = published(
            tmp_path / "files", f"pub_tza_roadsurface_lines.{suffix}"
        )
        assert list(features[0][1]) == columns
        assert_rows_equal(
            [(*values.values(), lines) for _, values, lines in features], expected
        )
    assert "malformed or non-line geometry" in caplog.text.lower()


def test_backfill_warns_and_skips_country_without_predictions(inputs, tmp_path, caplog):
    publish_backfill(
        inputs.predictions(),
        inputs.osm_elements(),
        Backfill({"TJ": "TJK", "FR": "FRA"}),
        str(tmp_path),
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "pub_tjk_roadsurface_lines.geojson",
        "pub_tjk_roadsurface_lines.gpkg",
    ]
    assert "FRA has no predictions" in caplog.text


def test_no_statistics_are_written_without_published_files(inputs, tmp_path):
    unrelated_files = inputs.published_files().filter("file_name = 'log.csv'")
    assert (
        report_country_stats(unrelated_files, str(tmp_path / "stats.csv")).count() == 0
    )
    assert not list(tmp_path.iterdir())


def test_audit_accepts_custom_column_names(inputs, tmp_path):
    (tmp_path / "s.csv").write_text("km.total,iso\n0.0,NAM\n,ken\n")
    audit_lists = audit_stats_file(
        str(tmp_path / "s.csv"),
        inputs.folder_entries(),
        inputs.country_codes(),
        str(tmp_path),
        country_column="iso",
        total_column="km.total",
    )
    assert_rows_equal(
        audit_lists.filter("list_name != 'without_alpha3'"),
        [("wo_info", "NAM"), ("with_predictions_wo_info", "NAM")],
    )


def test_release_is_idempotent(spark, inputs, tmp_path):
    settings = Settings(inputs.paths, str(tmp_path))
    assert_rows_equal(
        run_release(spark, settings).toArrow(), run_release(spark, settings)
    )
    assert len(list(tmp_path.rglob("*.csv"))) == 8


def test_release_validates_inputs_before_writing(spark, inputs, tmp_path):
    invalid_df = (
        inputs.predictions()
        .drop("pred_class")
        .withColumn("length", F.col("length").cast("string"))
    )
    invalid_df.write.parquet(str(tmp_path / "changed"))
    settings = Settings(
        {**inputs.paths, "predictions": str(tmp_path / "changed")},
        str(tmp_path / "out"),
    )
    with pytest.raises(
        schemas.SchemaError, match="pred_class is absent; length is string, not double"
    ):
        run_release(spark, settings)
    assert not (tmp_path / "out").exists()
    with pytest.raises(ValueError, match="Unknown inputs: prediction"):
        Settings({"prediction": "x"}, "out")


def test_resumed_publication_matches_uninterrupted_run(spark, inputs, tmp_path):
    sources = (inputs.road_exports(), inputs.predictions(), inputs.surface_classes())
    interrupted = ResumablePublication(spark, str(tmp_path))
    assert next(interrupted.steps(*sources, countries_per_commit=2)) == ["HTI", "KEN"]
    committed_mtimes = snapshot_mtimes(Path(interrupted.table.current()))
    interrupted.table.stage(
        enrich_all_roads(inputs).filter("export_country = 'NAM'").limit(3)
    )

    resumed = ResumablePublication(spark, str(tmp_path))
    assert resumed.run(*sources, countries_per_commit=3) == [
        "NAM",
        "TJK",
        "TZA",
        "USA_WEST",
    ]
    assert_rows_equal(resumed.table.read(), enrich_all_roads(inputs))
    final_mtimes = snapshot_mtimes(tmp_path)
    assert committed_mtimes.items() <= final_mtimes.items()
    assert resumed.run(*sources) == []
    assert snapshot_mtimes(tmp_path) == final_mtimes


def test_merge_is_idempotent_and_order_independent(spark, inputs, tmp_path):
    updates = current(inputs.predictions())
    first, second = (
        updates.filter(F.col("source_file").contains("1") == flag)
        for flag in (True, False)
    )
    results = []
    for index, deliveries in enumerate(
        [[updates], [first, second, first], [second, first]]
    ):
        table = Table(spark, tmp_path / str(index))
        maintain.init_prediction_table(
            table, filter_previous_runs(inputs.predictions())
        )
        results.append([maintain.merge_predictions(table, df) for df in deliveries][-1])
    assert_rows_equal(results[1], results[0])
    assert_rows_equal(results[2], results[0])


def test_apply_delivery_is_idempotent_and_matches_full_refresh(spark, inputs, tmp_path):
    table = Table(spark, tmp_path)
    roads = select_export_roads(inputs.road_exports())
    previous, delivery = split_off_last_delivery(current(inputs.predictions()))
    maintain.init_enriched_table(table, roads, previous, inputs.surface_classes())
    for _ in range(2):
        affected = maintain.apply_delivery(
            table, roads, previous, delivery, inputs.surface_classes()
        )
        assert_rows_equal(table.read(), enrich_all_roads(inputs))
    assert 0 < affected.count() < roads.count()


def test_validation_preserves_all_rows_and_columns(spark, tmp_path):
    valid = prediction("way/1", length=5.0, geometry="g")
    invalid = prediction("way/2", length=0.0)
    df = predictions(spark, valid, valid, valid, invalid, invalid)
    counts = validate_predictions(df, str(tmp_path))
    assert_rows_equal(
        counts.drop("source_file"), [("ok", 1), ("repeat", 2), ("bad_length", 2)]
    )
    accepted, quarantined = (
        Table(spark, tmp_path / name).read().select(df.columns)
        for name in ("accepted", "quarantine")
    )
    assert_rows_equal(accepted.union(quarantined), df)
    with pytest.raises(schemas.SchemaError, match="osm_id is absent"):
        validate_predictions(df.drop("osm_id"), str(tmp_path))


def test_second_ingest_supersedes_previous_export(spark, inputs, tmp_path):
    download_dir = str(tmp_path / "downloads")
    for fmt in ("geojson", "kml"):
        name = f"export_ken_roads_lines_{fmt}.zip"
        resource = {"name": name, "created": "2024-1-2T3:4:5", "download_url": name}
        content = sample_files.zipped(
            sample_files.export_files("ken", fmt, [({"a": 1}, None)])
        )
        ingest_catalog(
            make_dataframe(
                spark,
                schemas.DATASET_CATALOG,
                [{"dataset_index": 0, "resources": [resource]}],
            ),
            make_dataframe(
                spark,
                schemas.EXPORT_ARCHIVES,
                [{"download_url": name, "content": content}],
            ),
            download_dir,
            str(tmp_path / "manifest.json"),
        )
    statuses = enrich_export_files(
        download_dir,
        inputs.predictions(),
        inputs.surface_classes(),
        str(tmp_path / "out"),
    )
    assert_rows_equal(
        statuses.select("file_name"), [("export_ken_roads_lines_kml.kml",)]
    )


def test_persisted_reports_list_all_unreadable_files(spark, tmp_path, caplog):
    names = [(f"pub_c{index}_roadsurface_lines.geojson",) for index in range(20)]
    rows = [{"file_name": name, "content": b"{"} for (name,) in names]
    files = make_dataframe(spark, schemas.PUBLISHED_FILES, rows)
    report_country_stats(files, str(tmp_path / "stats.csv"))
    statuses = Table(spark, tmp_path / "stats.csv.files").read()
    assert_rows_equal(
        statuses.filter("status = 'unreadable'").select("file_name"), names
    )

    read_published(files)
    _, _, path = caplog.messages[-1].partition("all 20 are listed in ")
    assert_rows_equal(spark.read.parquet(path).select("file_name"), names)


def test_deliveries_with_different_schemas_load_as_one_table(spark, tmp_path):
    table = make_arrow_table([prediction("way/1", urban=1)], schemas.PREDICTIONS)
    base = table.drop_columns(["source_file", "delivered_at"])
    drifted = base.set_column(2, "country_iso_a3", pa.array([["KEN", "TZA"]]))
    drifted = drifted.set_column(3, "urban", pa.array([0], pa.int64()))
    pq.write_table(base, tmp_path / "predictions_1.parquet")
    pq.write_table(drifted, tmp_path / "predictions_2.parquet")
    loaded = read_prediction_files(spark, str(tmp_path), "predictions_*")
    assert_rows_equal(
        loaded.select("country_iso_a3", "urban"), [("KEN", 1), ("[KEN, TZA]", 0)]
    )
    pq.write_table(base.drop_columns("length"), tmp_path / "predictions_3.parquet")
    with pytest.raises(
        schemas.SchemaError, match="predictions_3.parquet lacks the columns length"
    ):
        read_prediction_files(spark, str(tmp_path), "predictions_*")
