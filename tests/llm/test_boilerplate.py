"""Tests for boilerplate removal and for host and text extraction. All pages are synthetic."""

from __future__ import annotations

from collections import Counter

from tarline.llm.boilerplate import drop_boilerplate
from tarline.llm.pages import extract_host, extract_visible_text
from tarline.llm.queries import cleaned_pages
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_dataframe

PAGES_SCHEMA = "host string, text string"
RESULT_COLUMNS = ["host", "text", "lines_kept", "lines_removed"]


def brute_force_remove_boilerplate(
    pages: list[tuple], max_ratio: float, min_pages: int = 3
) -> list[tuple]:
    pages_per_host = Counter(host for host, _ in pages)
    pages_per_line = Counter(
        (host, line)
        for host, text in pages
        for line in {raw_line.strip(" \t\r") for raw_line in (text or "").split("\n")}
        - {""}
    )
    boilerplate = {
        key
        for key, n in pages_per_line.items()
        if n >= min_pages and n / pages_per_host[key[0]] > max_ratio
    }
    cleaned = []
    for host, text in pages:
        lines = [] if text is None else text.split("\n")
        content_lines = [
            line for line in lines if (host, line.strip(" \t\r")) not in boilerplate
        ]
        cleaned.append(
            (
                host,
                text and "\n".join(content_lines),
                len(content_lines),
                len(lines) - len(content_lines),
            )
        )
    return cleaned


def test_max_ratio_is_applied_per_host(spark):
    small_site = [("small", f"Menu\nstory {n}") for n in range(3)]
    large_site = [
        ("large", f"Menu\nstory {n}" if n < 4 else f"story {n}") for n in range(8)
    ]
    tiny_site = [("tiny", "Menu\nMenu\nMenu")] * 2
    result_df = drop_boilerplate(
        make_dataframe(spark, small_site + large_site + tiny_site, PAGES_SCHEMA),
        max_ratio=0.5,
    )
    expected = [("small", f"story {n}") for n in range(3)] + large_site + tiny_site
    assert_rows_equal(result_df.select("host", "text"), expected)


def test_edge_cases_match_brute_force(spark):
    long_text = "\n".join(f"line {n}" for n in range(30_000)) + "\nFooter"
    pages = [(host, text) for host in (None, "", "a") for text in EDGE_CASE_TEXTS]
    pages += [
        (host, f" Footer\r\n\nbody {n}\nFooter")
        for host in (None, "a")
        for n in range(5)
    ]
    pages += [
        ("a", long_text),
        ("a", "Footer"),
        ("", "Footer"),
        *[("b", "same row")] * 3,
    ]
    result_df = drop_boilerplate(
        make_dataframe(spark, pages, PAGES_SCHEMA), max_ratio=0.3
    )
    assert_rows_equal(
        result_df.select(RESULT_COLUMNS), brute_force_remove_boilerplate(pages, 0.3)
    )
    assert_rows_equal(
        result_df.select("site_key", "boilerplate").distinct(), [("extra", "extra")]
    )


def test_empty_table(spark):
    assert_rows_equal(drop_boilerplate(make_dataframe(spark, [], PAGES_SCHEMA)), [])


def test_extract_host(spark):
    expected_hosts = {
        "https://User:pw@WWW.Example.com.:8080/a?b=c@d#e": "www.example.com",
        "//cdn.example.org": "cdn.example.org",
        "example.net:80/path": "example.net",
        "http://[::1]:80/": "[::1]",
        "/relative": None,
        None: None,
    }
    urls_df = make_dataframe(spark, [(url,) for url in expected_hosts], "url string")
    assert_rows_equal(
        urls_df.select("url", extract_host("url")), expected_hosts.items()
    )


def test_extract_visible_text(spark):
    expected_texts = {
        '<!DOCTYPE html><P class="x">a <b>bold</b> 1 < 2<br/>b</p>': "a bold 1 < 2\nb",
        "b &amp;lt; c": "b &lt; c",
        '<script>t="</p>"</script><style>p{}</style><!-- <p>no --><li>x</li> <li>y': "x\ny",
        "<picture>kept</picture><script>never closed": "kept",
        None: None,
    }
    pages_df = make_dataframe(
        spark, [(html,) for html in expected_texts], "html string"
    )
    assert_rows_equal(
        pages_df.select("html", extract_visible_text("html")), expected_texts.items()
    )


def test_sample_pages_match_brute_force(spark, sample_tables):
    pages_df = spark.read.parquet(f"{sample_tables}/pages.parquet")
    expected = brute_force_remove_boilerplate(
        collect_rows(
            pages_df.select(extract_host("url"), extract_visible_text("html"))
        ),
        0.05,
    )
    assert_rows_equal(
        cleaned_pages(spark, sample_tables).select(RESULT_COLUMNS), expected
    )
    assert any(lines_removed for *_, lines_removed in expected)
