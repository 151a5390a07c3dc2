"""Read road exports in any of the four supported formats into a single table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarline.functions.names import DEFAULT_NAMING, EXPORT_FORMATS, NamingConvention
from tarline.runtime import materialize
from tarline.schemas import EXPORT_ATTRIBUTES, EXPORT_EXTRAS
from tarline.sources.folders import list_files
from tarline.sources.scan import SLICE_BYTES, Scan, attribute, scan_archives, scan_files


def scan_export_folder(
    spark: SparkSession,
    folder: str,
    formats: Sequence[str] = EXPORT_FORMATS,
    naming: NamingConvention = DEFAULT_NAMING,
    slice_bytes: int = SLICE_BYTES,
) -> Scan:
    """Scan the export files at the top level of a folder."""
    files = list_files(spark, folder).filter(
        naming.export_format(F.col("file_name")).isin(*formats)
    )
    return scan_files(files, slice_bytes=slice_bytes)


def scan_export_archives(
    archives: DataFrame,
    formats: Sequence[str] = EXPORT_FORMATS,
    naming: NamingConvention = DEFAULT_NAMING,
) -> Scan:
    """Scan the export files at the top level of every readable archive."""
    return scan_archives(archives, formats, prefix=naming.export_prefix)


def to_export_table(features: DataFrame) -> DataFrame:
    """Project a folder's features onto the ``road_exports`` schema and assign each a new ID.

    The result is materialized eagerly because the generated IDs are not stable until then.
    """
    tag_columns = [
        F.coalesce(attribute(name), attribute(name.replace("_", ":"))).alias(name)
        for name in EXPORT_ATTRIBUTES + EXPORT_EXTRAS
    ]
    feature_id = F.monotonically_increasing_id().alias("feature_id")
    return materialize(
        features.select(feature_id, "file_name", "crs", *tag_columns, "geometry")
    )


def to_roads(features: DataFrame) -> DataFrame:
    """Extract the attributes needed for enrichment into columns; put the rest in ``extra_tags``."""
    extra_tags = F.map_filter(
        "attributes", lambda name, _: ~name.isin(*EXPORT_ATTRIBUTES)
    )
    columns = {name: attribute(name) for name in EXPORT_ATTRIBUTES}
    return features.withColumns({**columns, "extra_tags": extra_tags}).drop(
        "attributes"
    )
