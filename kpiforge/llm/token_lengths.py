"""Token counts of a corpus for every context limit, from its exact length histogram."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from kpiforge.llm.tokens import TokenIds

BLOCK = 1024


def _length_counts(folder: str | None):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, seen = TokenIds(folder), Counter()
        for batch in batches:
            seen.update(len(ids.encode(t)) // 4 for t in batch.column("text").to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.int64()), pa.array(list(seen.values()), pa.int64())], names=["length", "n_docs"])

    return count


def length_histogram(docs: DataFrame, *, tokenizer_dir: str | None = None) -> DataFrame:
    """Documents per encoded length, ``(length, n_docs)``; NULL and empty texts have length 0."""
    counts = docs.select("text").mapInArrow(_length_counts(tokenizer_dir), "length long, n_docs long")
    return counts.groupBy("length").agg(F.sum("n_docs").alias("n_docs"))


def context_totals(histogram: DataFrame) -> DataFrame:
    """Totals for a context limit at every length that occurs.

    For ``histogram(length, n_docs)`` returns per length: ``n_docs`` of that length,
    ``docs_longer``, ``tokens`` (all tokens of documents up to the length),
    ``truncated_tokens`` (all tokens if every document is cut at the length) and
    ``share_within`` (the share of documents that fit, whose inverse gives quantiles).
    A limit between two lengths has the figures of the shorter one, plus
    ``docs_longer`` truncated tokens for each step above it.  Sums run within blocks
    of 1024 lengths and over the blocks, so no task holds the whole histogram.
    """
    h = histogram.withColumn("block", F.floor(F.col("length") / BLOCK)).withColumn("words", F.col("length") * F.col("n_docs"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = h.groupBy("block").agg(F.sum("n_docs").alias("d"), F.sum("words").alias("t"))
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("d").over(before), F.lit(0)).alias("docs_before"),
        F.coalesce(F.sum("t").over(before), F.lit(0)).alias("tokens_before"),
        F.sum("d").over(Window.partitionBy(F.lit(0))).alias("all_docs"),
    )
    within = Window.partitionBy("block").orderBy("length")
    h = h.join(blocks, "block")
    upto = F.col("docs_before") + F.sum("n_docs").over(within)
    h = h.withColumn("upto", upto).withColumn("tokens", F.col("tokens_before") + F.sum("words").over(within))
    longer = F.col("all_docs") - F.col("upto")
    return h.select(
        "length",
        "n_docs",
        longer.alias("docs_longer"),
        "tokens",
        (F.col("tokens") + longer * F.col("length")).alias("truncated_tokens"),
        (F.col("upto") / F.col("all_docs")).alias("share_within"),
    )
