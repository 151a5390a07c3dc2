"""File I/O on shared storage, for formats that Spark cannot read or write.

Paths follow Spark's conventions: ``s3a://bucket/x``, ``hdfs://host/x``, ``gs://bucket/x``,
``file:/x``, or a path without a scheme for a folder mounted on every node.
"""

from __future__ import annotations

import errno
import io
import json
import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from typing import Any, BinaryIO

from pyarrow import fs

READ_BUFFER_BYTES = 2**20

_URI = re.compile(r"([a-z][a-z0-9]*):(?://([^/]*))?(/.*)?", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_NO_LINKS = (errno.EPERM, errno.ENOSYS, errno.EOPNOTSUPP)


@cache
def _remote_root(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )


def _resolve(path: str) -> tuple[fs.FileSystem, str]:
    if local_path := mounted_path(path):
        return fs.LocalFileSystem(), local_path
    uri = _URI.fullmatch(path)
    filesystem, root = _remote_root(uri[1], uri[2] or "")
    return filesystem, root.rstrip("/") + (uri[3] or "")


def has_scheme(path: str) -> bool:
    """Return whether the path has a URI scheme."""
    return _URI.fullmatch(path) is not None


def join(folder: str, *names: str) -> str:
    """Join ``folder`` and ``names`` into a single path."""
    return "/".join([str(folder).rstrip("/"), *names])


def mounted_path(path: str) -> str | None:
    """Return the absolute local path, or None if the path is on remote storage."""
    uri = _URI.fullmatch(path)
    if uri is None or uri[1] == "file":
        return os.path.abspath(uri[3] if uri else path)
    return None


def file_size(path: str) -> int | None:
    """Return the file size in bytes, or None if the file does not exist."""
    filesystem, resolved = _resolve(path)
    return filesystem.get_file_info(resolved).size


def list_folder(folder: str, *, missing_ok: bool = False) -> list[fs.FileInfo]:
    """List the files and folders directly inside ``folder``, including empty ones."""
    filesystem, resolved = _resolve(folder)
    return filesystem.get_file_info(
        fs.FileSelector(resolved, allow_not_found=missing_ok)
    )


def make_folder(folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, resolved = _resolve(folder)
    filesystem.create_dir(resolved)


def open_file(path: str) -> BinaryIO:
    """Open a file for reading, with random access."""
    filesystem, resolved = _resolve(path)
    return io.BufferedReader(filesystem.open_input_file(resolved), READ_BUFFER_BYTES)


def open_output(path: str) -> BinaryIO:
    """Open a new file for writing. Use ``create_file`` if there may be concurrent readers."""
    filesystem, resolved = _resolve(path)
    return filesystem.open_output_stream(resolved, compression=None)


def move(source_path: str, path: str) -> None:
    """Move a completed file to ``path`` on the same filesystem."""
    make_folder(posixpath.dirname(path) or ".")
    filesystem, destination = _resolve(path)
    filesystem.move(_resolve(source_path)[1], destination)


@contextmanager
def draft_beside(path: str) -> Iterator[str]:
    """Yield a hidden temporary path next to ``path``, deleting any file left there on exit."""
    folder = posixpath.dirname(path) or "."
    make_folder(folder)
    temp_path = join(folder, f".draft-{uuid.uuid4().hex}")
    try:
        yield temp_path
    finally:
        if file_size(temp_path) is not None:
            filesystem, resolved = _resolve(temp_path)
            filesystem.delete_file(resolved)


@contextmanager
def create_file(path: str) -> Iterator[BinaryIO]:
    """Write a file atomically, moving it to ``path`` only once it is complete.

    Each attempt writes its own temporary file, so a lost, retried or speculative task cannot leave
    a partial file at the final path or interfere with another attempt.
    """
    with draft_beside(path) as temp_path:
        with open_output(temp_path) as stream:
            yield stream
        move(temp_path, path)


def create_symlink(path: str, target: str) -> None:
    """Atomically point a symlink at a relative ``target``, if the filesystem supports symlinks."""
    if not mounted_path(path):
        return
    with draft_beside(path) as temp_path:
        try:
            os.symlink(target, mounted_path(temp_path))
        except OSError as error:
            if error.errno not in _NO_LINKS:
                raise
        else:
            os.replace(mounted_path(temp_path), mounted_path(path))


@contextmanager
def temporary_folder(parent: str) -> Iterator[str]:
    """Create a temporary folder under ``parent`` and delete it on exit."""
    folder = join(parent, f"intermediate-{uuid.uuid4().hex}")
    filesystem, resolved = _resolve(folder)
    filesystem.create_dir(resolved)
    try:
        yield folder
    finally:
        if filesystem.get_file_info(resolved).type == fs.FileType.Directory:
            filesystem.delete_dir(resolved)


def read_json(path: str) -> Any:
    """Read and parse a small JSON file."""
    with open_file(path) as stream:
        return json.load(stream)


def write_json(path: str, value: Any) -> None:
    """Write a small JSON file atomically."""
    with create_file(path) as stream:
        stream.write(json.dumps(value, indent=2).encode())
