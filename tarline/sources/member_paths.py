"""Map arbitrary archive member names to safe, unique extraction paths."""

from __future__ import annotations

import hashlib
import posixpath
from collections.abc import Sequence
from itertools import accumulate, count

MAX_NAME_BYTES = 240
MAX_PATH_BYTES = 700


def _truncate_name(name: str) -> str:
    """Truncate a name to fit file system limits.

    Truncated names with a common stem, such as a Shapefile's components, still share a stem.
    """
    if len(name.encode()) <= MAX_NAME_BYTES:
        return name
    stem, extension = posixpath.splitext(name)
    prefix = stem.encode()[:150].decode(errors="ignore")
    return f"{prefix}~{hashlib.sha256(stem.encode()).hexdigest()[:16]}{extension[:16]}"


def _sanitize_path(member: str) -> str:
    """Sanitize a member's path to prevent path traversal outside the target folder."""
    parts = [
        part
        for part in member.replace("\\", "_").split("/")
        if part not in ("", ".", "..")
    ]
    path = "/".join(map(_truncate_name, parts)) or "_"
    return (
        path
        if len(path.encode()) <= MAX_PATH_BYTES
        else _truncate_name("_".join(parts))
    )


def resolve_target_paths(members: Sequence[str]) -> dict[str, str]:
    """Map each member to a relative path that collides with no other member's path or folders.

    Members keep their own paths where possible. Collisions are resolved by inserting ``~1``,
    ``~2``, etc. before the extension.
    """
    sanitized_paths = {member: _sanitize_path(member) for member in members}
    used = {
        folder
        for path in sanitized_paths.values()
        for folder in accumulate(path.split("/")[:-1], posixpath.join)
    }
    reserved = used | set(sanitized_paths.values())
    target_paths = {}
    for member in sorted(members, key=lambda name: name != sanitized_paths[name]):
        path = sanitized_paths[member]
        if path in used:
            stem, extension = posixpath.splitext(path)
            candidates = (f"{stem}~{suffix}{extension}" for suffix in count(1))
            path = next(p for p in candidates if p not in used and p not in reserved)
        used.add(path)
        target_paths[member] = path
    return target_paths
