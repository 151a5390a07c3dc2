"""Tests for storage path handling, using a local folder to simulate remote storage."""

from __future__ import annotations

from pathlib import Path

from pyarrow import fs

from tarline import storage
from tarline.settings import DEFAULT_BACKFILLS, Settings


def test_remote_paths_preserve_special_characters(tmp_path, monkeypatch):
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setattr(
        storage, "_remote_root", lambda scheme, authority: (remote_fs, authority)
    )
    path = storage.join("s3a://bucket/a folder", "100%20 #1?.json")
    storage.write_json(path, [1])
    assert (tmp_path / "bucket" / "a folder" / "100%20 #1?.json").exists()
    assert (storage.read_json(path), storage.mounted_path(path)) == ([1], None)


def test_mounted_path_accepts_local_paths_and_file_uris():
    assert {
        storage.mounted_path(path) for path in ("/a/b", "file:/a/b", "file:///a/b")
    } == {"/a/b"}


def test_temporary_folder_cleanup_preserves_sibling_files(tmp_path):
    (tmp_path / "kept").touch()
    with storage.temporary_folder(str(tmp_path)) as folder:
        storage.write_json(storage.join(folder, "inner", "a.json"), {})
    assert [path.name for path in tmp_path.iterdir()] == ["kept"]


def test_example_settings_resolve_paths_relative_to_settings_file(spark):
    project_root = Path(__file__).parents[1]
    settings = Settings.from_file(spark, str(project_root / "settings.example.json"))
    assert (settings.output, settings.backfills) == (
        str(project_root / "output"),
        DEFAULT_BACKFILLS,
    )
