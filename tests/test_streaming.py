"""Streaming jobs across stops, replayed batches and late files."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from tarline.queries import streams
from tarline.sources.inputs import TABLES, Inputs
from tarline.streaming import jobs
from tarline.streaming.arrivals import read_parquet_stream, replay
from tarline.versions import Table, VersionedFolder
from tests import sample_files
from tests.comparing import assert_rows_equal, run_sql

CASES = {
    "enrich_arrivals": ("road_exports", streams.STREAM_ENRICH_ROADS_SQL),
    "track_country_totals": ("predictions", streams.STREAM_COUNTRY_STATS_SQL),
    "track_newest_resources": ("dataset_catalog", streams.STREAM_LATEST_RESOURCE_SQL),
    "track_latest_predictions": ("predictions", streams.STREAM_CURRENT_SURFACE_SQL),
    "track_imagery_months": ("predictions", streams.STREAM_MONTHLY_IMAGERY_SQL),
}


@pytest.mark.parametrize("job", CASES)
def test_a_stop_between_table_and_checkpoint_doubles_nothing(
    spark, awkward_tables, tmp_path, monkeypatch, job
):
    name, sql = CASES[job]
    inputs = Inputs.in_folder(spark, awkward_tables)
    landing = tmp_path / "landing"
    landing.mkdir()
    rows = pq.read_table(inputs.paths[name])
    for part in range(3):
        pq.write_table(
            rows.take(list(range(part, rows.num_rows, 3))), landing / f"{part}.parquet"
        )
    standing = (
        (inputs.predictions(), inputs.surface_classes())
        if job == "enrich_arrivals"
        else ()
    )

    def run() -> None:
        stream = read_parquet_stream(
            spark, str(landing), TABLES[name], files_per_batch=1
        )
        getattr(jobs, job)(
            stream, *standing, str(tmp_path / "table")
        ).awaitTermination()

    commit, commits = VersionedFolder.commit, []

    def commit_then_stop(*arguments, **details) -> None:
        commits.append(commit(*arguments, **details))
        if len(commits) == 2:
            raise InterruptedError("stopped")

    monkeypatch.setattr(VersionedFolder, "commit", commit_then_stop)
    with pytest.raises(Exception, match="stopped"):
        run()
    run()

    stored = Table(spark, tmp_path / "table").read()
    expected = run_sql(sql, awkward_tables)
    result = (
        jobs.surface_totals(stored) if job == "track_latest_predictions" else stored
    )
    assert_rows_equal(result.select(expected.column_names), expected)


@pytest.mark.parametrize("broken", [b"{", b""], ids=["cut off", "empty"])
def test_a_twin_that_lands_later_but_sorts_first_replaces_the_figures(
    spark, tmp_path, broken
):
    landing = tmp_path / "landing"
    landing.mkdir()
    values = {
        "osm_length": 2000,
        "combined_surface_DL_priority": "paved",
        "surface": None,
        "predicted_length": 1,
    }

    def land(name: str, content: bytes):
        (landing / name).write_bytes(content)
        jobs.track_published_folder(
            spark, str(landing), str(tmp_path / "table")
        ).awaitTermination()
        return jobs.published_totals(Table(spark, tmp_path / "table").read()).select(
            "files", "unreadable_files", "total_paved_length"
        )

    assert_rows_equal(
        land(
            "pub_ken_roadsurface_lines.gpkg", sample_files.geopackage([(values, None)])
        ),
        [(1, 0, 2.0)],
    )
    assert_rows_equal(land("pub_ken_roadsurface_lines.geojson", broken), [(1, 1, None)])
    assert Table(spark, tmp_path / "table").read().count() == 2


def test_a_replay_comes_in_several_batches(spark, awkward_tables, tmp_path):
    stream = replay(
        spark,
        os.path.join(awkward_tables, "predictions.parquet"),
        TABLES["predictions"],
    )
    query = jobs.track_imagery_months(stream, str(tmp_path))
    query.awaitTermination()
    assert sum(progress.numInputRows > 0 for progress in query.recentProgress) == 3


def test_state_that_grows_with_the_rows_stays_off_the_heap(
    spark, awkward_tables, tmp_path
):
    def state_of(job) -> list:
        table = os.path.join(awkward_tables, "predictions.parquet")
        query = job(
            replay(spark, table, TABLES["predictions"], 1), str(tmp_path / job.__name__)
        )
        query.awaitTermination()
        return query.lastProgress.stateOperators

    fingerprints = state_of(jobs.track_country_totals)[-1]
    assert any(name.startswith("rocksdb") for name in fingerprints.customMetrics)
    assert state_of(jobs.track_latest_predictions) == []
