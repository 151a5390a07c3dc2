"""Pipeline that turns raw documents into a mixed, tokenized training corpus.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Its
output is materialized to shared storage before the next stage starts, so losing an executor only
reruns its in-flight tasks. Stages select only the ``documents`` columns and drop any others. All
stages accept empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarline.llm.boilerplate import drop_boilerplate
from tarline.llm.columns import word_count
from tarline.llm.jaccard_join import drop_near_duplicates
from tarline.llm.mixing import cyclic_weights, mix_sources, replicate_rows
from tarline.llm.piece_lattice import load_vocabulary
from tarline.llm.pieces import sample_pieces
from tarline.llm.queries import SOURCE_WEIGHTS, toxicity_model
from tarline.llm.tables import read_table
from tarline.llm.toxicity import drop_toxic
from tarline.operators.scale import repartition_if_small
from tarline.runtime import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labels in ``sf_dir``.

    Rows are scored independently. Null and empty texts get the model's score for empty input.
    """
    return drop_toxic(
        repartition_if_small(docs.select(COLUMNS)), toxicity_model(spark, sf_dir)
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated within a source and recompute ``n_chars``. No rows are dropped."""
    cleaned = drop_boilerplate(docs.select(COLUMNS), site="source")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (five-word shingles, Jaccard threshold 0.8).

    Identical rows are kept once. Rows with no words or no id are never treated as duplicates.
    """
    return drop_near_duplicates(docs.select(COLUMNS))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0 to 3 times so that source word counts follow the weights 1, 2, 3, 1, ...

    The corpus size is preserved. A null source sorts last, and rows with no words are dropped.
    """
    sized_docs = docs.select(*COLUMNS, word_count("text").alias("size"))
    return replicate_rows(
        mix_sources(sized_docs, cyclic_weights(docs, SOURCE_WEIGHTS))
    ).select(COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with sampled ``piece_ids`` that decode to it; null text yields null."""
    encoded = sample_pieces(docs.select(COLUMNS), load_vocabulary())
    n_pieces = F.array_size("piece_ids").cast("long").alias("n_pieces")
    return encoded.select("doc_id", "lang", "source", "n_chars", n_pieces, "piece_ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("jaccard_join", remove_near_duplicates),
    ("source_mix", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``; the caller writes the result."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
