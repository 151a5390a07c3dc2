"""Format conversations as ChatML training examples using only built-in Spark functions.

A turn consists of ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline. Text is
escaped to prevent special token injection: any ``<`` followed by zero or more backslashes and ``|``
gets an extra backslash, which parsing removes. Roles are percent-encoded.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarline.llm.columns import running_totals

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
ASSISTANT = "assistant"
TURNS_PER_TASK = 128

_REPLY_START = f"{TURN_START}{ASSISTANT}\n"


def escape(text: Column) -> Column:
    """Escape sequences in ``text`` that could be read as special tokens."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse ``escape`` to restore the original text."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def _render_turn(turn: Column) -> Column:
    header = F.concat(F.lit(TURN_START), F.url_encode(turn["role"]), F.lit("\n"))
    return F.concat(header, escape(turn["text"]), F.lit(TURN_END))


def parse_turns(transcript: Column) -> Column:
    """Parse a ChatML transcript into an array of (``role``, ``text``) structs."""

    def parse_turn(turn: Column) -> Column:
        header = F.substring_index(turn, "\n", 1)
        role = F.url_decode(F.substr(header, F.lit(len(TURN_START) + 1)))
        text = unescape(F.substr(turn, F.length(header) + 2))
        return F.struct(role.alias("role"), text.alias("text"))

    return F.transform(
        F.array_remove(F.split(transcript, re.escape(TURN_END)), ""), parse_turn
    )


def _chunk_conversations(
    turns: DataFrame, turns_per_task: int
) -> tuple[DataFrame, DataFrame]:
    """Return short and long conversations, with one row per chunk starting at turn ``first``.

    Short conversations are a single chunk and need no further shuffle. Chunks of long conversations
    are repartitioned across tasks.
    """
    filled_cols = [
        F.nvl(F.col(name), F.lit("")).alias(name) for name in ("role", "text")
    ]
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn"), "turn", *filled_cols))
    )
    conversations = turns.groupBy("conv_id").agg(sorted_turns.alias("turns"))

    is_long = F.size("turns") > turns_per_task
    chunk_starts = F.explode(
        F.sequence(F.lit(1), F.size("turns"), F.lit(turns_per_task))
    )
    num_partitions = conversations.sparkSession.sparkContext.defaultParallelism
    short_df = conversations.filter(~is_long).withColumn("first", F.lit(1))
    long_df = conversations.filter(is_long).withColumn("first", chunk_starts)
    return short_df, long_df.repartition(num_partitions, "conv_id", "first")


def _build_chunk_examples(
    chunks: DataFrame, keep_unanswered: bool, turns_per_task: int
) -> DataFrame:
    rendered = chunks.withColumn("turns", F.transform("turns", _render_turn))

    def build_target(end_offset: Column, i: Column) -> Column:
        turn = F.col("turns")[i]
        is_last_turn = i + 1 == F.size("turns")
        is_reply = turn.startswith(_REPLY_START)
        loss_end = end_offset - len(TURN_END)
        loss_start = F.when(
            is_reply, end_offset - F.length(turn) + len(_REPLY_START)
        ).otherwise(loss_end)
        fields = F.struct(
            (i + 1).cast("long").alias("n_turns"),
            loss_start.alias("loss_start"),
            loss_end.alias("loss_end"),
            is_last_turn.alias("is_whole"),
        )
        return F.when(is_reply | (is_last_turn & F.lit(keep_unanswered)), fields)

    targets = F.transform(
        running_totals(F.transform("turns", lambda turn: F.length(turn))), build_target
    )
    chunk_targets = F.array_compact(F.slice(targets, "first", turns_per_task))
    transcripts = rendered.withColumn("transcript", F.array_join("turns", ""))
    examples = transcripts.select("conv_id", "transcript", F.inline(chunk_targets))
    text = F.left("transcript", (F.col("loss_end") + len(TURN_END)).cast("int")).alias(
        "text"
    )
    return examples.select(
        "conv_id", "n_turns", text, "loss_start", "loss_end", "is_whole"
    )


def build_prefix_examples(
    turns: DataFrame,
    *,
    keep_unanswered: bool = False,
    turns_per_task: int = TURNS_PER_TASK,
) -> DataFrame:
    """Build one training example per assistant turn in ``turns`` (conv_id, turn, role, text).

    Each example has its ``conv_id`` and the formatted ``text`` of the first ``n_turns`` turns. Loss
    applies only to the text of the final reply, at the zero-based code point range
    [``loss_start``, ``loss_end``). ``is_whole`` flags examples that contain the full conversation.
    With ``keep_unanswered``, a conversation ending in a non-assistant turn also yields a full
    example with an empty loss span, so no turn is dropped.

    Turns are sorted by number (nulls last), then by role and text. Duplicate rows are kept, a null
    role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Nothing
    is truncated, so each conversation, like its last example, must fit in a single row. Examples
    from long conversations are distributed across tasks. Other input columns are dropped.
    """
    short_df, long_df = (
        _build_chunk_examples(chunks, keep_unanswered, turns_per_task)
        for chunks in _chunk_conversations(turns, turns_per_task)
    )
    return short_df.unionByName(long_df)


def compute_conversation_digests(examples: DataFrame) -> DataFrame:
    """Parse examples into per-conversation digests for reconciliation against the source.

    The examples must be built with ``keep_unanswered=True``. Returns ``n_turns``; ``turns_sha256``
    over each newline-terminated role and text; ``loss_chars`` and ``loss_sha256`` of the unescaped
    loss spans in turn order; and the total ``formatted_chars`` of the conversation's examples.
    """
    text = F.col("text")
    start = F.col("loss_start")
    end = F.col("loss_end")
    loss_text = unescape(
        F.substr(text, (start + 1).cast("int"), (end - start).cast("int"))
    )
    parsed = examples.select(
        "conv_id",
        F.when(F.col("is_whole"), parse_turns(text)).alias("turns"),
        F.struct("n_turns", loss_text.alias("text")).alias("reply"),
        F.length(text).alias("chars"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    totals = parsed.groupBy("conv_id").agg(
        F.max(F.array_size("turns")).cast("long").alias("n_turns"),
        F.max(F.sha2(F.array_join(lines, ""), 256)).alias("turns_sha256"),
        F.array_join(F.sort_array(F.collect_list("reply"))["text"], "").alias("loss"),
        F.sum("chars").alias("formatted_chars"),
    )
    return totals.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def audit_formatting(
    turns: DataFrame, *, turns_per_task: int = TURNS_PER_TASK
) -> DataFrame:
    """Compute conversation digests over all prefix examples, including unanswered turns.

    Equivalent to ``compute_conversation_digests`` on the output of ``build_prefix_examples``. A
    short conversation's examples are built and parsed in the same task, so its text is shuffled
    only once.
    """
    short_df, long_df = (
        compute_conversation_digests(
            _build_chunk_examples(chunks, True, turns_per_task)
        )
        for chunks in _chunk_conversations(turns, turns_per_task)
    )
    return short_df.unionByName(long_df)
