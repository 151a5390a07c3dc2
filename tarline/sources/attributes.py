"""Convert feature attributes to an Arrow column of string maps, one value type at a time."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from itertools import chain
from types import NoneType

import numpy as np
import pyarrow as pa

_to_json = partial(json.dumps, ensure_ascii=False)


def _to_object_array(values: Iterable) -> np.ndarray:
    return np.fromiter(values, object)


def _vectorize(formatter: Callable) -> Callable[[np.ndarray], np.ndarray]:
    return lambda values: _to_object_array(map(formatter, values))


def _format_floats(values: np.ndarray) -> np.ndarray:
    """Format floats as strings, with whole numbers as integers and NaN as null."""
    numbers = values.astype(np.float64)
    texts = _to_object_array(map(repr, values))
    is_integer = np.isfinite(numbers) & (numbers == np.floor(numbers))
    texts[is_integer] = _to_object_array(map(str, map(int, values[is_integer])))
    texts[np.isnan(numbers)] = None
    return texts


_FORMATTERS = {
    int: _vectorize(str),
    float: _format_floats,
    bytes: _vectorize(bytes.hex),
}


def well_formed(text: str | None) -> str | None:
    """Replace unpaired surrogates, which JSON can encode but Spark strings cannot store."""
    return text and text.encode(errors="replace").decode()


def _to_string_array(texts: np.ndarray) -> pa.Array:
    try:
        return pa.array(texts, pa.string())
    except UnicodeEncodeError:
        return pa.array(map(well_formed, texts), pa.string())


def build_attribute_maps(
    features: Sequence[dict], columns: Sequence[str] | None
) -> pa.MapArray:
    """Build a string map of each feature's non-null attributes, limited to ``columns`` if given."""
    if columns is None:
        counts = np.fromiter(map(len, features), np.int64)
        names = _to_object_array(chain.from_iterable(features))
        values = _to_object_array(chain.from_iterable(map(dict.values, features)))
    else:
        counts = np.full(len(features), len(columns))
        names = np.tile(_to_object_array(columns), len(features))
        values = _to_object_array(
            chain.from_iterable(map(feature.get, columns) for feature in features)
        )

    value_types = _to_object_array(map(type, values))
    for value_type in set(value_types) - {str, NoneType}:
        mask = value_types == value_type
        values[mask] = _FORMATTERS.get(value_type, _vectorize(_to_json))(values[mask])

    texts = _to_string_array(values)
    not_null = texts.is_valid().to_numpy(zero_copy_only=False)
    offsets = np.append(0, not_null.cumsum())[np.append(0, counts.cumsum())].astype(
        np.int32
    )
    return pa.MapArray.from_arrays(
        offsets, _to_string_array(names[not_null]), texts.drop_null()
    )
