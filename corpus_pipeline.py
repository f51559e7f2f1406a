"""Prepares a training corpus: filters, removes near-duplicates, mixes sources and packs sequences.

Every stage takes the session, the documents that its predecessor left and the
folder of the input tables (for labels).  All but the last return documents with
the columns they came with; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from kpiforge.llm import mixing, near_duplicates, packing, quality_rules, queries, toxic_passages
from kpiforge.llm.frames import free_name
from kpiforge.session import materialize
from kpiforge.sources.tables import read_table


def _same_columns(df: DataFrame, docs: DataFrame) -> DataFrame:
    return df.select(*(F.col(f"`{c}`") for c in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxic passages make them less than likely toxic."""
    lexicon = toxic_passages.learn_lexicon(docs, read_table(spark, folder, "labels"))
    score, passages = free_name(docs, "toxicity"), free_name(docs, "toxic_passages")
    scored = toxic_passages.score_toxicity(docs, lexicon, score=score, passages=passages)
    return _same_columns(scored.where(F.col(score) < queries.TOXIC), docs)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the text rules and read like trusted ones."""
    kept = quality_rules.passing_documents(docs, queries.trusted_documents(spark, folder))
    return _same_columns(kept, docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.repeat_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The places of all documents in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in the folder; each result is written before the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
