"""Helpers for streaming a task's Arrow batches, keeping only one in memory at a time."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, converting one at a time because a row may contain an entire file."""
    for batch in batches:
        for index in range(batch.num_rows):
            yield from batch.slice(index, 1).to_pylist()


def group_batches_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[tuple[str, Iterator[pa.RecordBatch]]]:
    """Yield each value of column ``key`` with its batch slices. Input must be sorted by ``key``."""

    def iter_slices() -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            runs, start = pc.run_end_encode(batch[key]), 0
            for value, stop in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                yield value, batch.slice(start, stop - start)
                start = stop

    for value, group in groupby(iter_slices(), itemgetter(0)):
        yield value, map(itemgetter(1), group)
