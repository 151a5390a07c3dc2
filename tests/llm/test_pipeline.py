"""Tests for the corpus pipeline, running each stage on the previous stage's output."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tarline.llm.piece_lattice import load_vocabulary
from tarline.llm.pieces import decode_pieces
from tarline.llm.tables import SCHEMAS
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    edited,
    make_dataframe,
    generate_text,
    split_words,
)

FOOTER = "Subscribe to our newsletter"
TOXIC_IDS = set(range(0, 200, 5))


def document(doc_id: int | None, text: str | None, source: str | None = "s0") -> tuple:
    return doc_id, text, "xx", source, None if text is None else len(text)


def make_body(doc_id: int) -> str:
    # "zorchwump" is a made-up insult.
    return generate_text(150, doc_id) + " zorchwump" * 6 * (doc_id in TOXIC_IDS)


DOCUMENTS = [
    *(
        document(n, make_body(n) + f"\n{FOOTER}" * (n % 2), f"s{n % 3}")
        for n in range(200)
    ),
    *(document(300 + n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)),
    document(400, make_body(1)),
    document(401, edited(make_body(2), 1, 0)),
    *[document(402, generate_text(20_000, 402))] * 2,
    (None, None, None, None, None),
]


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory) -> list:
    input_dir = tmp_path_factory.mktemp("corpus")
    columns = dict(zip(corpus_pipeline.COLUMNS, map(list, zip(*DOCUMENTS))))
    pq.write_table(pa.table(columns), input_dir / "documents.parquet")
    toxic_labels = pa.array([int(n in TOXIC_IDS) for n in range(150)], pa.int32())
    pq.write_table(
        pa.table({"doc_id": range(150), "toxic": toxic_labels}),
        input_dir / "labels.parquet",
    )

    stage_outputs = [DOCUMENTS]
    for _, stage in corpus_pipeline.STAGES:
        result_df = stage(
            spark,
            make_dataframe(spark, stage_outputs[-1], SCHEMAS["documents"]),
            str(input_dir),
        )
        stage_outputs.append(
            collect_rows(result_df)
            if result_df.columns == corpus_pipeline.COLUMNS
            else result_df
        )
    return stage_outputs[1:]


def test_removes_toxic_documents_and_preserves_others(stages):
    assert_rows_equal(stages[0], [row for row in DOCUMENTS if row[0] not in TOXIC_IDS])


def test_removes_boilerplate_and_updates_lengths(stages):
    expected = [
        (row[0], row[1] and row[1].removesuffix(f"\n{FOOTER}")) for row in stages[0]
    ]
    assert_rows_equal([row[:2] for row in stages[1]], expected)
    assert all(
        n_chars == len(text) for _, text, _, _, n_chars in stages[1] if text is not None
    )


def test_removes_exact_and_near_duplicates(stages):
    assert_rows_equal(stages[2], {row for row in stages[1] if row[0] not in (400, 401)})


def test_mixture_matches_source_weights(stages):
    word_counts = Counter()
    for _, text, _, source, _ in stages[3]:
        word_counts[source] += len(split_words(text))
    assert set(stages[3]) < set(stages[2])
    assert [
        round(word_counts[source] / word_counts["s0"], 1) for source in ("s1", "s2")
    ] == [2, 3]


def test_tokenized_mixture_round_trips(stages):
    decoded_df = decode_pieces(stages[4], load_vocabulary())
    assert_rows_equal(
        decoded_df.select("doc_id", "decoded"), [row[:2] for row in stages[3]]
    )


def test_empty_tables(spark, tmp_path):
    for name in ("documents", "labels"):
        make_dataframe(spark, [], SCHEMAS[name]).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert_rows_equal(corpus_pipeline.run(spark, str(tmp_path)), [])
