"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = ["ba", "ke", "li", "mo", "nu", "ra", "se", "ti", "vo", "dan", "pel", "gor"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "123 456 !!!",
    "a",
    "  two  words  ",
    "naïve 漢字 🙂 ▁marked é \x00 İß nbsp next",
    "x" * 3000,
]

# Names that the operators use for their temporary and output columns.
CONFLICTING_COLUMN_NAMES = (
    "id size score predicted computed Computed_ cell plan copy copies rules document stays place"
    " count key line label draw vector content weight site_key boilerplate turns first row"
).split()


def generate_text(num_words: int, seed: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate deterministic text with ``num_words`` words built from random syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edited(text: str, num_edits: int, seed: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Split the text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame, adding a dummy column for each conflicting name not in ``schema_ddl``."""
    schema = StructType.fromDDL(schema_ddl)
    row_dicts = [dict(zip(schema.names, row)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )
    extra_columns = {
        name: F.lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in schema.names
    }
    return df.coalesce(3).withColumns(extra_columns)


def records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame into a list of plain dictionaries."""
    return df.toArrow().to_pylist()


def min_id_by_component(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the minimum ID in its connected component."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}
