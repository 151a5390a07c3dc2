"""File-level jobs: convert road files, compare format variants and extract release metadata."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarline.functions import geometry
from tarline.functions.measures import km
from tarline.functions.names import DEFAULT_NAMING, NamingConvention
from tarline.operators.scale import pin
from tarline.reporting import warn_about_rows
from tarline.schemas import CORE_COLUMNS
from tarline.sinks.road_files import FileLayout, replace_road_files
from tarline.sources.published import deduplicate_file_names, file_key_columns
from tarline.sources.scan import Scan, attribute, scan_files

_CONVERTED_LAYOUT = FileLayout(naming=NamingConvention(published_template="%s"))


def _with_stem(scan: Scan) -> DataFrame:
    """Key a scan's rows by ``stem``: the sanitized file name plus a hash of its source location."""
    *archive_keys, file_name = map(F.col, scan.keys)
    source = F.struct(
        (archive_keys[0] if archive_keys else F.lit(None).cast("string")).alias(
            "download_url"
        ),
        file_name.alias("file_name"),
    )
    sanitized_name = F.lower(
        F.regexp_replace(F.left(file_name, F.lit(100)), r"\W", "_")
    )
    stem = F.concat_ws(
        "_", sanitized_name, F.left(F.sha2(F.to_json(source), 256), F.lit(24))
    )
    return (
        scan.stored()
        .rows.withColumns({"stem": stem, "source": source})
        .drop(*scan.keys)
    )


def convert_files(scans: Sequence[Scan], output_dir: str) -> DataFrame:
    """Convert every readable file in ``scans`` to both GeoPackage and GeoJSON.

    Column names, types, line coordinates and the CRS are preserved. Unreadable files are logged.
    Returns each ``converted`` file name with its source ``download_url`` (null unless the source
    came from an archive) and ``file_name``.
    """
    rows = reduce(DataFrame.unionByName, map(_with_stem, scans))
    scan = Scan(rows, ("stem", "source"), is_stored=True)
    files = pin(scan.headers())
    warn_about_rows(
        files.filter("error IS NOT NULL").select("source.*", "error"),
        "Files not converted",
    )

    headers = files.filter("error IS NULL").withColumnRenamed(
        "columns", "extra_columns"
    )
    features = scan.features().withColumnRenamed("attributes", "extra_tags")
    written_files = replace_road_files(
        features, output_dir, (), _CONVERTED_LAYOUT, country="stem", headers=headers
    )
    converted_files = written_files.select(
        F.col("country").alias("stem"), F.col("file_name").alias("converted")
    )
    return converted_files.join(files, "stem").select("converted", "source.*")


def _feature_digest() -> Column:
    """Hash a feature's attributes and vertices, ignoring attribute order."""
    lines = F.nvl(geometry.coordinates(F.col("geometry")), F.array())
    # Adding zero normalizes -0.0 to 0.0.
    vertices = F.transform(
        lines,
        lambda line: F.transform(
            line, lambda point: F.transform(point, lambda x: x + 0.0)
        ),
    )
    sorted_attributes = F.sort_array(F.map_entries("attributes"))
    return F.unhex(F.sha2(F.to_json(F.struct(sorted_attributes, vertices)), 256))


def compare_format_variants(
    files: DataFrame, naming: NamingConvention = DEFAULT_NAMING
) -> DataFrame:
    """Compare each format variant (``twin_file``) with its country and piece's ``counted_file``.

    ``only_in_counted`` and ``only_in_twin`` count the features left unmatched after pairing
    identical ones. ``status`` is ``equal`` if all features match, ``unreadable`` if either file
    cannot be read, and ``different`` otherwise.
    """
    keyed_files = files.select("file_name").withColumns(file_key_columns(naming))
    join_key = F.struct("country", "piece").alias("place")
    counted_files = deduplicate_file_names(files, naming).select(
        join_key, F.col("file_name").alias("counted_file")
    )
    variant_files = keyed_files.select(join_key, F.col("file_name").alias("twin_file"))
    file_pairs = pin(
        variant_files.join(counted_files, "place").filter("twin_file != counted_file")
    )

    files_to_scan = file_pairs.select(
        F.explode(F.array("counted_file", "twin_file")).alias("file_name")
    )
    scan = scan_files(files.join(files_to_scan, "file_name", "left_semi")).stored()
    is_readable = F.col("error").isNull()
    file_metrics = scan.files(
        km(attribute("osm_length").try_cast("double")).alias("km")
    ).select(
        "file_name",
        F.when(is_readable, F.col("features")),
        F.when(is_readable & F.array_contains("columns", "osm_length"), F.col("km")),
    )
    features = scan.rows.filter("position IS NOT NULL")
    digest_counts = features.groupBy(
        "file_name", _feature_digest().alias("digest")
    ).count()
    matched_counts = (
        digest_counts.toDF("twin_file", "digest", "in_twin")
        .join(file_pairs, "twin_file")
        .join(
            digest_counts.toDF("counted_file", "digest", "in_counted"),
            ["counted_file", "digest"],
        )
        .groupBy("twin_file")
        .agg(F.sum(F.least("in_twin", "in_counted")).alias("paired"))
    )

    comparison = (
        file_pairs.join(
            file_metrics.toDF("counted_file", "counted", "counted_km"), "counted_file"
        )
        .join(file_metrics.toDF("twin_file", "twin", "twin_km"), "twin_file")
        .join(matched_counts, "twin_file", "left")
    )
    both_readable = F.col("counted").isNotNull() & F.col("twin").isNotNull()
    unmatched_counts = {
        side: F.when(both_readable, F.col(side) - F.nvl("paired", F.lit(0)))
        for side in ("counted", "twin")
    }
    status = F.when(
        unmatched_counts["counted"] + unmatched_counts["twin"] == 0, "equal"
    ).when(both_readable, "different")
    return comparison.select(
        "twin_file",
        "counted_file",
        "place.*",
        status.otherwise("unreadable").alias("status"),
        *[count.alias(f"only_in_{side}") for side, count in unmatched_counts.items()],
        "counted_km",
        "twin_km",
    )


def describe_files(files: DataFrame) -> DataFrame:
    """Return catalog metadata per published file: ``features``, ``crs`` and ``crs_definition``.

    ``extra_columns`` lists the populated non-core columns as name=type, sorted by name.
    """
    scan = scan_files(files, geometry=False).stored()
    populated_columns = scan.column_profile().filter("filled > 0")
    extra_columns = populated_columns.filter(~F.col("attribute").isin(*CORE_COLUMNS))
    sorted_columns = F.sort_array(F.collect_list(F.array("attribute", "value_type")))
    formatted_columns = F.array_join(
        F.transform(sorted_columns, lambda pair: F.array_join(pair, "=")), ","
    )
    file_metadata = scan.files().select(
        "file_name", "features", "crs", "crs_definition"
    )
    columns_by_file = extra_columns.groupBy("file_name").agg(
        formatted_columns.alias("extra_columns")
    )
    return file_metadata.join(columns_by_file, "file_name", "left").fillna(
        {"extra_columns": ""}
    )
