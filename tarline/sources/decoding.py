"""Executor-side scan logic: open the files referenced by a row and decode one slice."""

from __future__ import annotations

import shutil
import uuid
import zipfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import BinaryIO
from xml.etree.ElementTree import ParseError

import pyarrow as pa

from tarline import storage
from tarline.sources import geojson, geopackage, kml, shapefile
from tarline.sources.archives import (
    has_content,
    is_corruption_error,
    list_members,
    open_content,
)
from tarline.sources.attributes import well_formed
from tarline.sources.road_file import Feature, RoadFile, UnreadableFileError
from tarline.sources.text_slices import read_slice

_SUMMARY_COLUMNS = {
    "records": pa.int64(),
    "crs": pa.string(),
    "crs_definition": pa.string(),
    "columns": pa.list_(pa.string()),
    "types": pa.map_(pa.string(), pa.string()),
    "error": pa.string(),
}
# Each row is either a feature (non-null position) or the summary of its slice.
SLICE_COLUMNS = {
    "part": pa.int32(),
    "position": pa.int64(),
    "attributes": pa.map_(pa.string(), pa.string()),
    "geometry_type": pa.string(),
    "lines": pa.list_(pa.list_(pa.list_(pa.float64()))),
    "summary": pa.struct(_SUMMARY_COLUMNS),
}

_DECODERS = {"geojson": geojson, "gpkg": geopackage, "shp": shapefile, "kml": kml}


def _is_decode_error(error: Exception) -> bool:
    return is_corruption_error(error) or isinstance(error, (ParseError, LookupError))


def _get_extension(name: str) -> str:
    return name.rpartition(".")[2].lower()


def _get_stem(name: str) -> str:
    return name.rpartition(".")[0]


def single_file(row: dict) -> Iterator[tuple[dict, RoadFile]]:
    """Yield the row and a ``RoadFile`` backed by its ``content`` or ``path``."""
    path = row.get("path")

    def open_companion(extension: str) -> BinaryIO | None:
        for case_variant in (extension, extension.upper(), extension.title()):
            if (
                storage.file_size(companion_path := f"{_get_stem(path)}.{case_variant}")
                is not None
            ):
                return storage.open_file(companion_path)
        return None

    file = RoadFile(path or row.get("file_name", ""), partial(open_content, row))
    if path:
        file.open_companion, file.mounted_path = open_companion, storage.mounted_path(
            path
        )
        file.part, file.parts = row.get("part", 0), row.get("parts", 1)
    yield row, file


def archived_files(
    row: dict, prefix: str, formats: Sequence[str]
) -> Iterator[tuple[dict, RoadFile]]:
    """Yield the row, with ``member`` added, and a ``RoadFile`` per matching top-level ZIP member.

    Unreadable archives are skipped.
    """
    if not has_content(row):
        return
    with open_content(row) as stream:
        try:
            archive = zipfile.ZipFile(stream)
        except Exception as error:
            if not is_corruption_error(error):
                raise
            return
        members = {
            (_get_stem(name), _get_extension(name)): name
            for name in list_members(archive)
        }

        def open_companion(stem: str, extension: str) -> BinaryIO | None:
            return (
                archive.open(members[stem, extension])
                if (stem, extension) in members
                else None
            )

        for name in list_members(archive):
            if (
                name.startswith(prefix)
                and "/" not in name
                and _get_extension(name) in formats
            ):
                companion = partial(open_companion, _get_stem(name))
                yield row | {"member": name}, RoadFile(
                    name, partial(archive.open, name), companion
                )


@contextmanager
def _unwrap_zip(file: RoadFile) -> Iterator[None]:
    """If ``file`` is a ZIP, update it in place to point to the archive's only member."""
    if _get_extension(file.name) != "zip":
        yield
        return
    with file.open() as stream, zipfile.ZipFile(stream) as archive:
        members = list_members(archive)
        if len(members) != 1:
            raise UnreadableFileError("the archive does not hold exactly one file")
        file.name, file.mounted_path = members[0], None
        file.open = partial(archive.open, file.name)
        yield


def _detect_format(file: RoadFile) -> str:
    if _get_extension(file.name) in _DECODERS:
        return _get_extension(file.name)
    with file.open() as stream:
        header = stream.read(len(geopackage.SIGNATURE))
    return "gpkg" if header == geopackage.SIGNATURE else "geojson"


def _read_features(file: RoadFile) -> Iterator[Feature | None]:
    with _unwrap_zip(file):
        decoder = _DECODERS[_detect_format(file)]
        if file.parts > 1 and decoder in (geojson, kml):
            yield from read_slice(file, decoder.read, decoder.FEATURE_START)
        else:
            yield from decoder.read(file)


def decode_slice(file: RoadFile) -> Iterator[tuple]:
    """Yield a ``SLICE_COLUMNS`` tuple per feature, with raw attributes, then a summary tuple."""
    record_count, error_message = 0, None
    try:
        for record_count, feature in enumerate(_read_features(file), 1):
            if feature is not None:
                file.columns.update(feature.attributes)
                yield file.part, record_count - 1, feature.attributes, *feature.shape, None
    except Exception as error:
        if not _is_decode_error(error):
            raise
        error_message = str(error) or type(error).__name__
    columns = list(map(well_formed, file.columns))
    types = {well_formed(name): data_type for name, data_type in file.types.items()}
    summary = (
        record_count,
        file.crs,
        file.crs_definition,
        columns,
        list(types.items()),
        error_message,
    )
    yield file.part, None, {}, None, None, summary


def extract_file(file: RoadFile, folder: str) -> str | None:
    """Extract a file and its companion files. Return its new path, or None if it is unreadable."""
    stem = storage.join(folder, uuid.uuid4().hex)
    try:
        with _unwrap_zip(file):
            file_format = _detect_format(file)
            for extension in (
                file_format,
                *(shapefile.COMPANIONS if file_format == "shp" else ()),
            ):
                if source := (
                    file.open()
                    if extension == file_format
                    else file.open_companion(extension)
                ):
                    with source, storage.create_file(f"{stem}.{extension}") as target:
                        shutil.copyfileobj(source, target, storage.READ_BUFFER_BYTES)
    except Exception as error:
        if not _is_decode_error(error):
            raise
        return None
    return f"{stem}.{file_format}"
