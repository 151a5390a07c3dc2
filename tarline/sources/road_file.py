"""Shared types and helpers for the four format decoders."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from typing import Any, BinaryIO, NamedTuple

Lines = list[list[list[float]]]
Shape = tuple[str | None, Lines | None]

NO_SHAPE: Shape = (None, None)
OTHER_SHAPE: Shape = ("Other", None)

INTEGER = "integer"
REAL = "real"
BOOLEAN = "boolean"
TEXT = "text"


class UnreadableFileError(ValueError):
    """Raised when a file's content is invalid for its format."""


class Feature(NamedTuple):
    """A feature's attributes, keyed by source column name, and its geometry type and lines."""

    attributes: dict[str, Any]
    shape: Shape


@dataclass
class RoadFile:
    """One slice of a file, at index ``part`` out of ``parts`` slices.

    Decoders populate the ``crs`` code, the ``crs_definition`` if the file includes one, and the
    declared ``columns`` and their ``types`` (integer, real, boolean or text).
    """

    name: str
    open: Callable[[], BinaryIO]
    open_companion: Callable[[str], BinaryIO | None] = lambda extension: None
    mounted_path: str | None = None
    part: int = 0
    parts: int = 1
    with_geometry: bool = True
    crs: str | None = None
    crs_definition: str | None = None
    columns: dict[str, Any] = field(default_factory=dict)
    types: dict[str, str] = field(default_factory=dict)

    def share_of(self, count: int) -> range:
        """Return the offset range assigned to this slice out of ``count`` records or bytes."""
        return range(
            count * self.part // self.parts, count * (self.part + 1) // self.parts
        )


def parse_line_shape(lines: Iterable[Sequence[Sequence]], *, multi: bool) -> Shape:
    """Parse loosely typed line coordinates into a shape, or return ``OTHER_SHAPE`` if invalid.

    Empty lines are dropped. If any point has a Z coordinate, 2D points are padded with Z = 0.
    """
    try:
        parsed = [
            [list(map(float, point[:3])) for point in line] for line in lines if line
        ]
    except (TypeError, ValueError, KeyError, OverflowError):
        return OTHER_SHAPE
    points = [point for line in parsed for point in line]
    dimensions = set(map(len, points))
    if not dimensions <= {2, 3} or not math.isfinite(sum(map(sum, points))):
        return OTHER_SHAPE
    if len(dimensions) > 1:
        parsed = [[[*point, 0.0][:3] for point in line] for line in parsed]
    return ("MultiLineString" if multi else "LineString"), parsed
