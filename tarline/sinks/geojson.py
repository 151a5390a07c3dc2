"""Write a GeoJSON FeatureCollection from features that Spark has already serialized."""

from __future__ import annotations

import json
from collections.abc import Iterable
from typing import BinaryIO

import pyarrow as pa

from tarline.functions.geometry import WGS84

_SEPARATOR = b",\n"


def pack(roads: pa.RecordBatch) -> bytes:
    """Concatenate the ``feature`` column into one FeatureCollection fragment."""
    return _SEPARATOR.join(
        roads["feature"].cast(pa.binary()).to_numpy(zero_copy_only=False)
    )


def write_feature_collection(
    fragments: Iterable[bytes], stream: BinaryIO, name: str, crs: str | None
) -> None:
    """Write the fragments as a FeatureCollection, declaring the CRS unless it is the default."""
    members = {"type": "FeatureCollection", "name": name}
    if crs not in (None, WGS84):
        urn = "urn:ogc:def:crs:" + crs.replace(":", "::")
        members["crs"] = {"type": "name", "properties": {"name": urn}}
    stream.write(json.dumps(members).removesuffix("}").encode() + b', "features": [')
    for index, fragment in enumerate(filter(None, fragments)):
        stream.write(_SEPARATOR if index else b"\n")
        stream.write(fragment)
    stream.write(b"\n]}\n")
