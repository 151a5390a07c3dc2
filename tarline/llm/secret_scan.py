"""Secret scanning with a trigram index, using only built-in Spark functions.

Each rule's regex is compiled to a Boolean trigram query. Intersecting the posting lists yields the
rule's candidate documents, and the regex runs only on those. A rule with no required trigrams runs
on every text.
"""

from __future__ import annotations

import operator
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarline.llm.columns import let, running_totals, unique_column_name
from tarline.llm.trigram_query import (
    MATCH_ALL,
    AllOf,
    Query,
    build_trigram_query,
    trigrams_in,
)
from tarline.operators.scale import materialize_join_side


@dataclass(frozen=True)
class SecretRule:
    """A regex rule whose capture ``group`` holds a secret of at least ``min_length`` characters.

    The reported span covers the group, or the entire match if ``whole_match`` is set. The span must
    end where the match ends, and the pattern must not match an empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
        whole_match=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The documented formats of PEM private keys, bearer credentials, JSON web tokens and GitHub tokens.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("bearer", r"(?<!\w)Bearer ([A-Za-z0-9._~+/-]{20,}=*)", group=1),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]*"),
    SecretRule("github_token", r"(?<!\w)gh[opsu]_[A-Za-z0-9]{36,}"),
)

RULES = BASE_RULES + FORMAT_RULES


def build_trigram_index(
    documents: DataFrame,
    trigrams: Collection[str] | None = None,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Build an inverted index with a row per lowercase ``trigram`` and ``document`` containing it.

    Persist the full index to support rules added later. For a single scan, pass ``trigrams`` to
    build only the posting lists that its queries need.
    """
    lowered = F.lower(text)
    if trigrams is None:
        doc_trigrams = F.array_distinct(
            F.regexp_extract_all(lowered, F.lit("(?s)(?=(...))"))
        )
    else:
        requested = F.lit(sorted(trigrams)).cast("array<string>")
        doc_trigrams = let(
            lowered,
            lambda doc: F.filter(requested, lambda trigram: F.contains(doc, trigram)),
        )
    return documents.select(F.explode(doc_trigrams), key).toDF("trigram", "document")


def _matches_query(query: Query, doc_trigrams: Column) -> Column:
    if isinstance(query, str):
        return F.array_contains(doc_trigrams, query)
    terms = [_matches_query(term, doc_trigrams) for term in query.terms]
    return reduce(operator.and_ if isinstance(query, AllOf) else operator.or_, terms)


def candidates(postings: DataFrame, queries: dict[int, Query]) -> DataFrame:
    """Return each ``document`` that matches any query, with the matching rule ids in ``rules``.

    All posting lists are intersected in a single aggregation, whose per-document state is limited
    to the trigrams that the queries reference.
    """
    query_trigrams = sorted(set().union(*map(trigrams_in, queries.values())))
    query_postings = postings.filter(F.col("trigram").isin(query_trigrams))
    doc_trigrams = query_postings.groupBy("document").agg(
        F.collect_set("trigram").alias("held")
    )
    matched_ids = [
        F.when(_matches_query(query, F.col("held")), rule_id)
        for rule_id, query in queries.items()
    ]
    rules = F.array_compact(F.array(*matched_ids).cast("array<int>"))
    return doc_trigrams.select("document", rules.alias("rules")).filter(
        F.size("rules") > 0
    )


def _find_rule_spans(text: Column, rule: SecretRule, rule_id: int) -> Column:
    """Find one rule's spans. End offsets are the running total of gap and match lengths."""
    pattern = F.lit(rule.pattern)

    def build_span(size: Column, end: Column) -> Column:
        start = (end - size).alias("start")
        rank = F.lit(rule_id).alias("rule")
        fields = start, rank, end.alias("end"), F.lit(rule.kind).alias("kind")
        return F.when(size.isNotNull(), F.struct(*fields))

    def get_span_size(match: Column, secret: Column) -> Column:
        span_text = match if rule.whole_match else secret
        return F.when(F.length(secret) >= rule.min_length, F.length(span_text))

    def locate_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        strides = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        secrets = (
            F.regexp_extract_all(text, pattern, rule.group) if rule.group else matches
        )
        sizes = F.zip_with(matches, secrets, get_span_size)
        spans = F.array_compact(F.zip_with(sizes, running_totals(strides), build_span))
        return F.when(F.array_size(matches) > 0, spans)

    return let(F.regexp_extract_all(text, pattern, 0), locate_spans)


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    *,
    key: str = "doc_id",
    text: str = "text",
    postings: DataFrame | None = None,
) -> DataFrame:
    """Add ``secrets``, the ``kind``, ``start`` and ``end`` of every secret in each full text.

    Each rule reports its leftmost non-overlapping matches; spans from different rules may overlap.
    Offsets are zero-based code point positions with an exclusive end. Spans are sorted by start,
    then by rule order. Null and empty texts have no spans. Rows with a duplicate or null ``key``
    share postings, which adds verification work, but each row still gets the spans of its own text.
    ``postings`` is an optional precomputed index of these documents from ``build_trigram_index``.
    """
    if not rules:
        raise ValueError("A scan needs at least one rule.")
    queries = {
        rule_id: build_trigram_query(rule.pattern) for rule_id, rule in enumerate(rules)
    }
    indexed_queries = {
        rule_id: query for rule_id, query in queries.items() if query != MATCH_ALL
    }
    if postings is None:
        query_trigrams = set().union(*map(trigrams_in, indexed_queries.values()))
        postings = build_trigram_index(documents, query_trigrams, key=key, text=text)

    join_key = unique_column_name(documents, "document")
    rules_col = unique_column_name(documents, "rules")
    candidate_docs = materialize_join_side(
        candidates(postings, indexed_queries).toDF(join_key, rules_col)
    )
    joined = documents.join(
        candidate_docs, F.col(key).eqNullSafe(F.col(join_key)), "left"
    )

    def apply_rule(rule_id: int, rule: SecretRule) -> Column:
        is_candidate = (
            F.array_contains(rules_col, rule_id)
            if rule_id in indexed_queries
            else F.lit(True)
        )
        return F.when(is_candidate, _find_rule_spans(F.col(text), rule, rule_id))

    spans_by_rule = F.array_compact(
        F.array(*(apply_rule(*id_and_rule) for id_and_rule in enumerate(rules)))
    )
    secrets = F.transform(
        F.sort_array(F.flatten(spans_by_rule)),
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return joined.withColumn("secrets", secrets).drop(join_key, rules_col)
