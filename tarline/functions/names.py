"""Parse file names for export countries, published part numbers and prediction versions."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

EXPORT_FORMATS = ("geojson", "gpkg", "shp", "kml")


@dataclass(frozen=True)
class NamingConvention:
    """File naming convention for a deployment. Patterns are Java regular expressions.

    ``export_pattern`` captures the country; ``published_pattern`` captures the country and then
    the part number; ``published_template`` takes the lower-case country. The two globs match
    prediction files from the current model and from any model run, respectively.
    """

    export_prefix: str = "export_"
    export_pattern: str = r"(?s)^export_(.*?)_roads_lines_"
    published_pattern: str = r"^pub_(.*?)_roadsurface_lines(?:_([0-9]+))?"
    published_template: str = "pub_%s_roadsurface_lines"
    current_predictions: str = "predictions_updated_*.parquet"
    all_predictions: str = "predictions_*.parquet"

    def resource_country(self, name: Column) -> Column:
        """Extract the country from an export name, preserving case; null if missing or empty."""
        return _extract_group(name, self.export_pattern, 1)

    def export_format(self, name: Column) -> Column:
        """Return the lower-case extension of a supported export file, otherwise null."""
        extension = _extract_group(name, rf"(?i)\.({'|'.join(EXPORT_FORMATS)})\z", 1)
        return F.when(name.startswith(self.export_prefix), F.lower(extension))

    def export_country(self, name: Column) -> Column:
        """Return the upper-case country of a supported export file, otherwise null."""
        return F.when(
            self.export_format(name).isNotNull(), F.upper(self.resource_country(name))
        )

    def published_country(self, name: Column) -> Column:
        """Return the lower-case country of a published file; null for any other file."""
        country = F.lower(F.regexp_extract(name, self.published_pattern, 1))
        return F.when(name.rlike(self.published_pattern), country)

    def published_piece(self, name: Column) -> Column:
        """Return a published file's part number as a string; null for a single-file country."""
        return _extract_group(name, self.published_pattern, 2)

    def published_stem(
        self, country: Column, part_number: Column | None = None
    ) -> Column:
        """Build a published file name without its extension, omitting a null part number."""
        stem = F.format_string(self.published_template, F.lower(country))
        return (
            stem
            if part_number is None
            else F.concat_ws("_", stem, part_number.cast("string"))
        )


DEFAULT_NAMING = NamingConvention()


def _extract_group(text: Column, pattern: str, group: int) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def matches_glob(name: Column, glob: str) -> Column:
    """Match a name against a ``*``/``?`` glob. The literal prefix is pushed down to Parquet."""
    prefix, *rest = re.split(r"[*?]", glob)
    if len(rest) == 1 and "*" in glob:
        has_min_length = F.octet_length(name) >= len(glob.encode()) - 1
        return name.startswith(prefix) & name.endswith(rest[0]) & has_min_length
    like_pattern = (
        re.sub(r"([%_\\])", r"\\\1", glob).replace("*", "%").replace("?", "_")
    )
    return name.startswith(prefix) & name.like(like_pattern)


def quoted(column_name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + column_name.replace("`", "``") + "`")


def lookup_in_mapping(key: Column, mapping: Mapping[str, str]) -> Column:
    """Look up a key in a small configured mapping; null if the key is missing."""
    lookup_map = F.create_map(
        *[F.lit(text) for pair in mapping.items() for text in pair]
    )
    return F.try_element_at(lookup_map.cast("map<string,string>"), key)
