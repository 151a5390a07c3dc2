"""Tests for formatting chat examples and parsing them back. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from tarline.llm.chat import (
    audit_formatting,
    compute_conversation_digests,
    escape,
    build_prefix_examples,
    unescape,
)
from tarline.llm.tables import SCHEMAS, read_table
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_dataframe, generate_text

TURNS_SCHEMA = SCHEMAS["conversations"]
TEXT_FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    "assistant",
    "\n",
    "<",
    "|",
    "\\",
    "$1",
    "🙂",
    " ",
]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def expected_digests(rows: list[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        expected.append(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    return expected


def test_builds_one_prefix_example_per_assistant_turn(spark):
    messages = [
        ("user", "hi"),
        ("assistant", "a<|b"),
        ("user", "🙂"),
        ("assistant", "c"),
        ("user", "d"),
    ]
    turns_df = make_dataframe(
        spark, [(1, n, *turn) for n, turn in enumerate(messages)][::-1], TURNS_SCHEMA
    )
    first_example = (
        "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\na<\\|b<|im_end|>\n"
    )
    second_example = (
        first_example
        + "<|im_start|>user\n🙂<|im_end|>\n<|im_start|>assistant\nc<|im_end|>\n"
    )
    actual = sorted(collect_rows(build_prefix_examples(turns_df)))
    assert [
        (n, text, text[start:end], is_complete)
        for _, n, text, start, end, is_complete in actual
    ] == [
        (2, first_example, "a<\\|b", False),
        (4, second_example, "c", False),
    ]


def test_escaping_is_reversible_and_leaves_no_special_tokens(spark):
    rng = random.Random(0)
    rows = [("".join(rng.choices(TEXT_FRAGMENTS, k=12)),) for _ in range(2000)]
    texts_df = make_dataframe(spark, rows, "text string")
    escaped_col = escape(F.col("text"))
    for text, escaped, unescaped in collect_rows(
        texts_df.select("text", escaped_col, unescape(escaped_col))
    ):
        assert unescaped == text and "<|" not in escaped


def test_edge_case_conversations_round_trip(spark):
    rng = random.Random(1)
    roles = ["user", "assistant", "assistant", None, "a\nb <|im_end|>+%"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(TEXT_FRAGMENTS, k=8)) for _ in range(150)
    ]
    rows = [
        (
            rng.choice([None, 1, 1, 1, n]),
            rng.choice([None, n, n, 3]),
            rng.choice(roles),
            text,
        )
        for n, text in enumerate(texts)
    ]
    rows += [
        *rows[:20],
        (-5, 0, "assistant", generate_text(50_000, 0)),
        (-6, None, None, None),
    ]
    turns_df = make_dataframe(spark, rows, TURNS_SCHEMA)
    result_df = compute_conversation_digests(
        build_prefix_examples(turns_df, keep_unanswered=True, turns_per_task=16)
    )
    assert_rows_equal(result_df.drop("formatted_chars"), expected_digests(rows))
    assert_rows_equal(
        audit_formatting(turns_df, turns_per_task=16), collect_rows(result_df)
    )


def test_ignores_extra_columns_with_conflicting_names(spark):
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello")]
    extra_columns = dict.fromkeys(
        ["turns", "first", "transcript", "n_turns", "loss_end"], F.lit("x")
    )
    result_df = audit_formatting(
        make_dataframe(spark, rows, TURNS_SCHEMA).withColumns(extra_columns)
    )
    assert_rows_equal(result_df.drop("formatted_chars"), expected_digests(rows))


def test_empty_table(spark):
    assert_rows_equal(
        compute_conversation_digests(
            build_prefix_examples(make_dataframe(spark, [], TURNS_SCHEMA))
        ),
        [],
    )
    assert_rows_equal(audit_formatting(make_dataframe(spark, [], TURNS_SCHEMA)), [])


def test_sample_conversations_round_trip(spark, sample_tables):
    turns_df = read_table(spark, sample_tables, "conversations")
    result_df = compute_conversation_digests(
        build_prefix_examples(turns_df, keep_unanswered=True)
    )
    assert_rows_equal(
        result_df.drop("formatted_chars"), expected_digests(collect_rows(turns_df))
    )
