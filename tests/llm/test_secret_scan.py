"""Tests comparing secret scanning with a brute-force regex scan. All credentials are fake."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tarline.llm.queries import secret_spans
from tarline.llm.secret_scan import (
    RULES,
    SecretRule,
    candidates,
    find_secrets,
    build_trigram_index,
)
from tarline.llm.trigram_query import MATCH_ALL, AllOf, AnyOf, build_trigram_query
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_dataframe, generate_text, records

DOCUMENTS_SCHEMA = "doc_id long, text string"

PLAIN_RULES = [
    SecretRule("assign", RULES[0].pattern, 2, 6, whole_match=True),
    SecretRule("access", "AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", "[0-9a-f]+", min_length=24),
]
FRAGMENTS = [
    *(
        "PassWord",
        "passwd",
        "SECRET",
        "token",
        "toKen",
        "api_key",
        "ApiKey",
        "=",
        ": ",
        '"',
    ),
    *(
        "abc",
        "s3cr3t/+",
        " ",
        "\n",
        "🙂",
        "İ",
        "AKIA",
        "EXAMPLE0",
        "0123456789ab",
        "Bearer ",
    ),
    *("-----BEGIN RSA PRIVATE KEY-----", "eyJ0000000000.", " ghp_" + "x" * 36),
]


def brute_force_scan(text: str | None, rules: list[SecretRule]) -> list[dict]:
    spans = [
        (match.start(span_group), rule_index, match.end(span_group), rule.kind)
        for rule_index, rule in enumerate(rules)
        for span_group in [0 if rule.whole_match else rule.group]
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [
        {"kind": kind, "start": start, "end": end}
        for start, _, end, kind in sorted(spans)
    ]


def matches_query(query, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        matches_query(term, text) for term in query.terms
    )


@pytest.mark.parametrize(
    ("pattern", "query"),
    [
        ("AKIA[A-Z0-9]+", AllOf(frozenset(["aki", "kia"]))),
        ("ab[cd]", AnyOf(frozenset(["abc", "abd"]))),
        ("(abc)+.*xyz?", "abc"),
        ("abc|x", MATCH_ALL),
        ("[0-9a-f]{24,}", MATCH_ALL),
        (r"\p{L}abc", MATCH_ALL),
        ("[a[b]]cd", MATCH_ALL),
    ],
)
def test_builds_trigram_query_from_pattern(pattern, query):
    assert build_trigram_query(pattern) == query


PATTERNS = st.recursive(
    st.sampled_from(["ab", "Cab", "b", "[abc]", "[^a]", ".", "é", r"\d"]),
    lambda inner: st.one_of(
        st.builds("{}{}{}".format, inner, inner, inner),
        st.builds("(?:{}|{})".format, inner, inner),
        st.builds(
            "({}){}".format, inner, st.sampled_from(["?", "*", "+", "{2}", "{0,2}"])
        ),
    ),
    max_leaves=8,
)


@settings(max_examples=150, deadline=None)
@given(st.data(), PATTERNS)
def test_trigram_query_has_no_false_negatives(data, pattern):
    assert matches_query(
        build_trigram_query(pattern), data.draw(st.from_regex(pattern, fullmatch=True))
    )


def test_spans_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=60)) for _ in range(300)
    ] + EDGE_CASE_TEXTS
    texts += [
        "token=token = abcdefg",
        generate_text(50_000, 0) + " token=abcdef" * 5000,
    ]
    rows = [(rng.choice([None, 7, index]), text) for index, text in enumerate(texts)]
    scanned_df = find_secrets(make_dataframe(spark, rows + rows[:5], DOCUMENTS_SCHEMA))
    actual = records(scanned_df)
    rules = [*PLAIN_RULES, *RULES[3:]]
    assert len(actual) == len(rows) + 5
    assert all(row["secrets"] == brute_force_scan(row["text"], rules) for row in actual)
    assert {span["kind"] for row in actual for span in row["secrets"]} == {
        rule.kind for rule in RULES
    }
    assert not re.search(
        "Python|Arrow", scanned_df._jdf.queryExecution().executedPlan().toString()
    )


def test_assignment_span_includes_name_and_value(spark, tmp_path):
    rows = [(1, "🙂 Token = 'abcdef' secret=short"), (2, "api_key:" + "0" * 24)]
    make_dataframe(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [(1, 1, 0, 0, "assign:2:17"), (2, 1, 0, 1, "assign:0:32,hex:8:32")]
    assert_rows_equal(
        secret_spans(spark, str(tmp_path)),
        [
            (*row, hashlib.sha256(spans.encode()).hexdigest(), spans)
            for *row, spans in expected
        ],
    )


def test_full_trigram_index_filters_candidates_and_supports_scanning(spark):
    rows = [(1, "token=abcdefg"), (2, "tok oke ken"), (3, "toke"), (4, None)]
    documents_df = make_dataframe(spark, rows, DOCUMENTS_SCHEMA)
    postings_df = build_trigram_index(documents_df)
    assert_rows_equal(
        candidates(postings_df, {5: build_trigram_query("token")}), [(1, [5]), (2, [5])]
    )
    actual = records(find_secrets(documents_df, RULES[:1], postings=postings_df))
    assert [row["doc_id"] for row in actual if row["secrets"]] == [1]


def test_only_unindexed_rules_and_empty_table(spark):
    (row,) = records(
        find_secrets(
            make_dataframe(spark, [(1, "x" + "a" * 24)], DOCUMENTS_SCHEMA), RULES[2:3]
        )
    )
    assert row["secrets"] == [{"kind": "hex", "start": 1, "end": 25}]
    assert_rows_equal(find_secrets(make_dataframe(spark, [], DOCUMENTS_SCHEMA)), [])


def test_sample_documents_match_brute_force(spark, sample_tables):
    expected = []
    documents_df = spark.read.parquet(f"{sample_tables}/documents.parquet")
    for doc_id, text in collect_rows(documents_df.select("doc_id", "text")):
        spans = brute_force_scan(text, PLAIN_RULES)
        counts = [
            sum(span["kind"] == rule.kind for span in spans) for rule in PLAIN_RULES
        ]
        serialized_spans = ",".join(
            "{kind}:{start}:{end}".format(**span) for span in spans
        )
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    assert_rows_equal(secret_spans(spark, sample_tables).drop("spans"), expected)
