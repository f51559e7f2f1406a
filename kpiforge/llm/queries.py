"""Corpus queries: each takes a session and the folder of the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from kpiforge.llm import (
    exact_copies,
    main_text,
    mixing,
    near_duplicates,
    packing,
    phrases,
    quality_rules,
    ranked_search,
    similar_vectors,
    token_lengths,
    toxic_passages,
    weak_labels,
)
from kpiforge.session import materialize
from kpiforge.sources.tables import read_table

#: Documents with at least this toxicity are toxic.
TOXIC = 0.7


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the documents labelled as good."""
    return read_table(spark, folder, "labels").where("quality = 1").select("doc_id")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures and the verdict of the quality rules for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return quality_rules.judge_documents(docs, trusted_documents(spark, folder)).drop("text")


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates.near_duplicate_classes(read_table(spark, folder, "documents")).drop("text_hash")


def mixed_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix of sources takes of every document."""
    docs = read_table(spark, folder, "documents")
    mixed = mixing.mix_sources(docs.select("doc_id", "text", "source"))
    return mixed.select("doc_id", "source", "size", "source_size", "target", "taken")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"))


def context_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals of the corpus for a context limit at every document length."""
    docs = read_table(spark, folder, "documents")
    return token_lengths.context_totals(materialize(token_lengths.length_histogram(docs), "lengths"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out third."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    lexicon = toxic_passages.learn_lexicon(docs, read_table(spark, folder, "labels"))
    scored = toxic_passages.score_toxicity(docs, lexicon)
    return scored.select(
        "doc_id",
        toxic_passages.held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"),
        F.size("toxic_passages").alias("n_passages"),
    )


def vector_components(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of at least 0.9."""
    return similar_vectors.similar_vectors(read_table(spark, folder, "embeddings"))


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return main_text.extract_main_text(read_table(spark, folder, "pages"))


def classifier_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Weak labels and the trained quality score of every document."""
    return weak_labels.classify_quality(read_table(spark, folder, "documents"))


def collocated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language that most belong together."""
    return phrases.collocations(read_table(spark, folder, "documents"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that best match each benchmark item."""
    return ranked_search.rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of equal texts, surviving row and digest of every document."""
    docs = read_table(spark, folder, "documents")
    digest = exact_copies.text_digest(F.col("text")).alias("text_sha256")
    return exact_copies.mark_copies(docs.select("doc_id", "text", digest))
