"""Predefined corpus queries, each taking a Spark session and a directory of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarline.llm.boilerplate import drop_boilerplate
from tarline.llm.columns import assign_fold, word_count
from tarline.llm.embedding_dedup import find_near_duplicate_vectors
from tarline.llm.jaccard_join import cluster_near_duplicates
from tarline.llm.language import identify_languages, train_language_model
from tarline.llm.mixing import cyclic_weights, mix_sources
from tarline.llm.pages import extract_host, extract_visible_text
from tarline.llm.piece_lattice import load_vocabulary
from tarline.llm.pieces import decode_pieces, sample_pieces
from tarline.llm.secret_scan import BASE_RULES, find_secrets
from tarline.llm.tables import read_table
from tarline.llm.top_k import quantize, top_k
from tarline.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from tarline.operators.scale import repartition_if_small
from tarline.runtime import materialize

SOURCE_WEIGHTS = (1, 2, 3)


def _is_held_out(fold: int, num_folds: int) -> Column:
    return assign_fold("doc_id", num_folds).eqNullSafe(fold).alias("held_out")


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, holding out one of five folds."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out(0, 5))
    return train_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out from training."""
    documents = repartition_if_small(read_table(spark, data_dir, "documents"))
    scored = score_toxicity(documents, toxicity_model(spark, data_dir))
    return scored.select("doc_id", _is_held_out(0, 5), "score", "predicted")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 inner-product matches for every 50th vector, quantized in steps of 1/256."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.withColumn("embedding", quantize("embedding", 256))
    return top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, 5)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS steps
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.steps, c.steps)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def cleaned_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's visible text and remove its host's boilerplate lines."""
    pages = repartition_if_small(read_table(spark, data_dir, "pages"))
    host = extract_host("url").alias("host")
    text = extract_visible_text("html").alias("text")
    return drop_boilerplate(materialize(pages.select("page_id", host, text)))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the base rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(
        repartition_if_small(read_table(spark, data_dir, "documents"))
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a segmentation of each document and flag whether it decodes to the original text."""
    vocabulary = load_vocabulary()
    encoded = sample_pieces(
        repartition_if_small(read_table(spark, data_dir, "documents")), vocabulary
    )
    return decode_pieces(encoded, vocabulary).select(
        "doc_id",
        "piece_ids",
        F.array_size("piece_ids").cast("long").alias("n_pieces"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.col("decoded").eqNullSafe(F.col("text")).alias("lossless"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language segments, holding out one of four folds."""
    documents = read_table(spark, data_dir, "documents")
    model = train_language_model(documents.filter(~_is_held_out(2, 4)))
    labelled = identify_languages(repartition_if_small(documents), model)
    return labelled.select(
        "doc_id", _is_held_out(2, 4), "lang_pred", "score", "segments"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity 0.95, its cluster and its keep flag."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document with source weights 1, 2, 3, preserving corpus size."""
    documents = repartition_if_small(read_table(spark, data_dir, "documents"))
    doc_sizes = materialize(
        documents.select("doc_id", "source", word_count("text").alias("size"))
    )
    mixed = mix_sources(doc_sizes, cyclic_weights(doc_sizes, SOURCE_WEIGHTS))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def shingle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a Jaccard threshold of 0.9."""
    documents = repartition_if_small(read_table(spark, data_dir, "documents"))
    return cluster_near_duplicates(documents, width=3, threshold=0.9)


SHINGLE_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [concat_ws(' ', words[i], words[i + 1], words[i + 2])
         FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM split WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id,
       (SELECT count(*) FROM shingles WHERE shingles.doc_id = documents.doc_id) AS n_shingles,
       (SELECT min(other) FROM reached WHERE reached.doc_id = documents.doc_id) AS component_id
FROM documents
"""
