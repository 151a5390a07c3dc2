"""Build trigram queries that prefilter texts for regular expression search.

This follows Cox (2012), "Regular Expression Matching with a Trigram Index". A query may produce
false positives, but never false negatives. Trigrams are lowercase ASCII.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

MAX_EXACT_STRINGS = 32
MAX_CLASS_SIZE = 8

# Spark and Python interpret nested character classes, class intersection and \v differently.
_AMBIGUOUS_SYNTAX = re.compile(r"\[(?:\\.|[^\]\\])*\[|&&|\\v")


@dataclass(frozen=True)
class AllOf:
    """An AND query, which matches when all terms match."""

    terms: frozenset[Query]


@dataclass(frozen=True)
class AnyOf:
    """An OR query, which matches when at least one term matches."""

    terms: frozenset[Query]


Query = str | AllOf | AnyOf
ExactStrings = frozenset[str]

MATCH_ALL = AllOf(frozenset())
_EMPTY_MATCH = frozenset([""])


def _all_of(terms: Iterable[Query]) -> Query:
    required = frozenset(terms) - {MATCH_ALL}
    return next(iter(required)) if len(required) == 1 else AllOf(required)


def _any_of(terms: Iterable[Query]) -> Query:
    alternatives = frozenset(terms)
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return next(iter(alternatives)) if len(alternatives) == 1 else AnyOf(alternatives)


def _as_query(known: ExactStrings | Query) -> Query:
    if not isinstance(known, frozenset):
        return known
    minimal_strings = (
        text for text in known if not any(other in text for other in known - {text})
    )
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2))
        for text in minimal_strings
    )


def _analyze_character_class(members: list[tuple]) -> ExactStrings | Query:
    code_points: set[int] = set()
    for opcode, value in members:
        if opcode not in (syntax.LITERAL, syntax.RANGE):
            return MATCH_ALL
        low, high = value if opcode is syntax.RANGE else (value, value)
        if high > 127:
            return MATCH_ALL
        code_points.update(range(low, high + 1))
    characters = frozenset(chr(code_point).lower() for code_point in code_points)
    return characters if len(characters) <= MAX_CLASS_SIZE else MATCH_ALL


def _analyze_element(opcode: object, value: object) -> ExactStrings | Query:
    """Return a regex element's exact match set if it is small, otherwise a query it implies."""
    match opcode, value:
        case syntax.LITERAL, _:
            return _analyze_character_class([(opcode, value)])
        case syntax.IN, members:
            return _analyze_character_class(members)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return _EMPTY_MATCH
        case syntax.SUBPATTERN, (*_, subpattern):
            return _analyze_sequence(subpattern)
        case syntax.BRANCH, (_, branches):
            alternatives = [_analyze_sequence(branch) for branch in branches]
            if all(isinstance(alternative, frozenset) for alternative in alternatives):
                return frozenset().union(*alternatives)
            return _any_of(map(_as_query, alternatives))
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, (
            min_count,
            max_count,
            subpattern,
        ):
            analysis = _analyze_sequence(subpattern)
            if max_count == 1 and isinstance(analysis, frozenset):
                return analysis if min_count else analysis | _EMPTY_MATCH
            return _as_query(analysis) if min_count else MATCH_ALL
    return MATCH_ALL


def _analyze_sequence(elements: Iterable[tuple]) -> ExactStrings | Query:
    """Expand consecutive elements into size-limited exact match sets and combine them with AND."""
    terms, exact_strings = [], _EMPTY_MATCH
    for element in elements:
        analysis = _analyze_element(*element)
        if not isinstance(analysis, frozenset):
            terms, exact_strings = [*terms, exact_strings, analysis], _EMPTY_MATCH
        elif len(exact_strings) * len(analysis) > MAX_EXACT_STRINGS:
            terms, exact_strings = [*terms, exact_strings], analysis
        else:
            exact_strings = frozenset(
                prefix + suffix for prefix in exact_strings for suffix in analysis
            )
    return _all_of(map(_as_query, [*terms, exact_strings])) if terms else exact_strings


def build_trigram_query(pattern: str) -> Query:
    """Return a pattern's query, or ``MATCH_ALL`` if it needs no trigrams or cannot be analysed."""
    if _AMBIGUOUS_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _as_query(_analyze_sequence(syntax.parse(pattern)))
    except re.error:
        return MATCH_ALL


def trigrams_in(query: Query) -> set[str]:
    """Return all trigrams referenced by the query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.terms))
    )
