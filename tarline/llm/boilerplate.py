"""Remove boilerplate lines that appear on a large fraction of a site's pages.

Lines are counted by 64-bit hash and partially aggregated before the shuffle, so large sites and
common lines do not cause skew. Page text is shuffled only if the combined boilerplate of all sites
is too large to broadcast, in which case adaptive query execution splits the skewed partitions of
large sites.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarline.llm.columns import let, unique_column_name
from tarline.operators.scale import materialize_join_side
from tarline.runtime import materialize

MAX_RATIO = 0.05
MIN_PAGES = 3


def _hash_line(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(" \t\r")))


def _split_lines(text: str) -> Column:
    return F.split(text, "\n")


def find_boilerplate_lines(
    pages: DataFrame,
    *,
    site: str = "host",
    text: str = "text",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Return each boilerplate ``line`` hash per ``site``, with its ``pages`` count and ``ratio``."""
    line_hashes = F.array_remove(
        F.transform(_split_lines(text), _hash_line), _hash_line(F.lit(""))
    )
    # Add one null sentinel per page, so the count of nulls is the site's page count.
    with_sentinel = F.array_union(F.nvl(line_hashes, F.array()), F.array(F.lit(None)))
    page_lines = pages.select(
        F.struct(F.col(site).alias("site")), F.explode(with_sentinel)
    ).toDF("key", "line")
    counts = page_lines.groupBy("key", "line").agg(F.count("*").alias("pages"))
    recurring = materialize(counts.filter(F.col("pages") >= min_pages))

    site_totals = recurring.filter(F.isnull("line")).select(
        "key", F.col("pages").alias("site_pages")
    )
    lines = recurring.filter(F.isnotnull("line")).join(site_totals, "key")
    ratio = F.col("pages") / F.col("site_pages")
    return lines.filter(ratio > max_ratio).select(
        "key.site", "line", "pages", ratio.alias("ratio")
    )


def _remove_lines(lines: Column, boilerplate_hashes: Column) -> Column:
    """Return a struct of the cleaned text and the kept and removed line counts.

    Each line is checked only against the boilerplate hashes that occur on its own page.
    """

    def build_result(kept_lines: Column) -> Column:
        return F.struct(
            F.array_join(kept_lines, "\n").alias("text"),
            F.array_size(kept_lines).alias("lines_kept"),
            (F.array_size(lines) - F.array_size(kept_lines)).alias("lines_removed"),
        )

    def filter_lines(line_hashes: Column) -> Column:
        return let(
            F.array_intersect(line_hashes, boilerplate_hashes),
            lambda matches: F.filter(
                lines, lambda _, i: ~F.array_contains(matches, line_hashes[i])
            ),
        )

    return let(let(F.transform(lines, _hash_line), filter_lines), build_result)


def drop_boilerplate(
    pages: DataFrame,
    *,
    site: str = "host",
    text: str = "text",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove boilerplate from ``text``, and add ``lines_kept`` and ``lines_removed``.

    A line is boilerplate if it appears on strictly more than ``max_ratio`` of a site's pages and on
    at least ``min_pages`` of them. The minimum prevents small sites from losing all their text. A
    line counts once per page, and duplicate rows count as separate pages. Lines are compared after
    trimming spaces, tabs and carriage returns, and blank lines are preserved. Pages with a null
    site are grouped as one site.

    No rows are dropped. Null text stays null with zero line counts, and a page containing only
    boilerplate gets an empty string.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError("max_ratio must be above 0 and at most 1.")
    boilerplate = find_boilerplate_lines(
        pages, site=site, text=text, max_ratio=max_ratio, min_pages=min_pages
    )
    join_key = unique_column_name(pages, "site_key")
    temp_col = unique_column_name(pages, "boilerplate")
    # Each list is bounded by the site's average lines per page divided by max_ratio.
    hashes_by_site = boilerplate.groupBy(F.struct("site").alias(join_key)).agg(
        F.collect_list("line").alias(temp_col)
    )

    keyed_pages = pages.withColumn(join_key, F.struct(F.col(site).alias("site")))
    joined = keyed_pages.join(materialize_join_side(hashes_by_site), join_key, "left")
    boilerplate_hashes = F.nvl(F.col(temp_col), F.array())
    cleaned = joined.withColumn(
        temp_col,
        let(_split_lines(text), lambda lines: _remove_lines(lines, boilerplate_hashes)),
    )
    counts = {
        name: F.nvl(F.col(temp_col)[name], F.lit(0)).cast("long")
        for name in ("lines_kept", "lines_removed")
    }
    return cleaned.withColumns({text: F.col(temp_col)["text"], **counts}).drop(
        join_key, temp_col
    )
