"""Quality rules for documents: plain text rules and an n-gram likelihood ratio.

The ratio compares two multinomials over hashed n-grams of word shapes, one of
trusted documents and one of the whole corpus.  A shape keeps what letters a word
is made of but not which ones (``Word,`` becomes ``Aa,``), so symbol noise,
shouting and broken tables stand out in any language and any vocabulary.
Everything here is a Spark SQL expression.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from kpiforge.llm.frames import free_name
from kpiforge.llm.text import BLANKS, word_array

SYMBOLS = "#*$%&|<>"
WINDOW = 8
TRUSTED_ROWS = 20_000
RESULTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "shape_ratio", "kept"]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` refers to it.

    A lambda that names an outer expression computes it again for every element, and
    the optimizer may put a column's expression in place of the column.  A variable
    of an enclosing lambda keeps its value.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_window_words(words: Column) -> Column:
    """How many of ``words`` lie in 8-word windows that occur twice or more among them.

    Windows are compared by 64-bit hashes that are combined from neighbours of
    distance 1, 2 and 4.  Only texts with a repeated window sort their windows, so
    the work is near-linear for long and for fully repeated texts alike.
    """

    def combined(reach: int) -> Callable[[Column], Column]:
        return lambda hashes: F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + reach)))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - s, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, n: total + n)

    def twins(tagged: Column) -> Column:
        def has_twin(pair: Column, k: Column) -> Column:
            before, after = (F.get(tagged, k + d)["h"] for d in (-1, 1))
            return pair["h"].eqNullSafe(before) | pair["h"].eqNullSafe(after)

        return F.sort_array(F.transform(F.filter(tagged, has_twin), lambda pair: pair["i"]))

    def repeats(windows: Column) -> Column:
        tagged = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        none = F.size(F.array_distinct(windows)) == F.size(windows)
        return F.when(none, F.lit(0).cast("long")).otherwise(let(let(tagged, twins), covered))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    for reach in (1, 2, 4):
        hashes = let(hashes, combined(reach))
    windows = let(hashes, lambda h: F.slice(h, 1, F.greatest(F.size(h) - (WINDOW - 1), F.lit(0))))
    return let(windows, repeats)


def text_rules(df: DataFrame, *, min_words: int = 20, max_repeat_percent: int = 30) -> DataFrame:
    """Add the plain rules' measures of the column ``text`` and ``base_failed``.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (of ``#*$%&|<>``),
    ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words in repeated 8-word windows) are whole-text counts, 0 for
    NULL.  A document fails with fewer than ``min_words`` words or with more than
    ``max_repeat_percent`` percent of them repeated.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, BLANKS, "") != "")
    words = free_name(df, "_words")
    df = (
        df.withColumn(words, word_array(F.col("text")))
        .withColumn("n_words", F.size(words).cast("long"))
        .withColumn("word_chars", F.length(F.translate(text, BLANKS, "")).cast("long"))
        .withColumn("n_symbols", (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"))
        .withColumn("n_dup_lines", let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"))
        .withColumn("n_repeat_words", repeated_window_words(F.col(words)))
        .drop(words)
    )
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    return df.withColumn("base_failed", (F.col("n_words") < min_words) | too_repetitive)


def shape_grams(text: Column, buckets: int) -> Column:
    """The hash buckets of a text's word-shape unigrams and bigrams."""
    shape = F.coalesce(text, F.lit(""))
    for letters, mark in ((r"[\p{Ll}\p{Lo}\p{M}]+", "a"), (r"\p{Lu}+", "A"), (r"\p{N}+", "0")):
        shape = F.regexp_replace(shape, letters, mark)

    def grams(ones: Column) -> Column:
        pairs = F.transform(ones, lambda h, i: F.xxhash64(h, F.get(ones, i + 1)))
        return F.transform(F.concat(ones, pairs), lambda h: F.pmod(h, F.lit(buckets)).cast("int"))

    return let(F.transform(word_array(shape), lambda s: F.xxhash64(s)), grams)


def shape_ratios(
    docs: DataFrame, trusted: DataFrame, *, buckets: int = 1 << 14, max_trusted_rows: int = TRUSTED_ROWS, prior: float = 1.0
) -> list[float]:
    """Log of trusted over corpus probability for every n-gram bucket.

    The corpus side counts every document.  The trusted side counts the documents
    whose ``doc_id`` is in ``trusted``, at most ``max_trusted_rows`` of them, taken
    by a hash of the id.  Without any trusted document all ratios are 0.
    """
    ids = trusted.select("doc_id").where("doc_id IS NOT NULL").distinct()
    ids = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_trusted_rows).withColumn("good", F.lit(1))
    marked = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id", "left").select("text", "good")
    grams = marked.select("good", F.explode_outer(shape_grams(F.col("text"), buckets)).alias("bucket"))
    counts = grams.groupBy("bucket").agg(F.count("*"), F.count("good")).where("bucket IS NOT NULL")
    corpus, good = [prior] * buckets, [prior] * buckets
    for bucket, n, n_good in counts.collect():  # at most one row per bucket
        corpus[bucket] += n
        good[bucket] += n_good
    n, n_good = sum(corpus), sum(good)
    if n_good <= prior * buckets:
        return [0.0] * buckets
    return [math.log(g / n_good) - math.log(c / n) for g, c in zip(good, corpus)]


def judge_documents(
    docs: DataFrame, trusted: DataFrame, *, threshold: float = -0.2, neutral_grams: int = 20, buckets: int = 1 << 14
) -> DataFrame:
    """Judge every document of ``docs(doc_id, text, ...)`` by the text rules and the n-gram ratio.

    ``trusted(doc_id)`` names documents of known good quality.  ``shape_ratio`` is the
    log-likelihood ratio of the document's n-grams divided by their number plus
    ``neutral_grams``, so one odd word does not condemn a short text.  ``kept`` is
    false for documents that fail the text rules or whose ratio is below
    ``threshold``.  Columns of ``docs`` with the name of a result are replaced; the
    others stay.  NULL and empty texts count 0 everywhere and are not kept; repeated
    rows get equal verdicts.
    """
    docs = docs.drop(*RESULTS)
    ratios = shape_ratios(docs, trusted, buckets=buckets)
    table = F.split(F.lit(",".join(f"{r:.6f}" for r in ratios)), ",").cast("array<double>")

    def mean_ratio(grams: Column) -> Column:
        total = F.aggregate(grams, F.lit(0.0), lambda so_far, g: so_far + F.get(table, g))
        return total / (F.size(grams) + neutral_grams)

    judged = text_rules(docs).withColumn("shape_ratio", let(shape_grams(F.col("text"), buckets), mean_ratio))
    judged = judged.withColumn("kept", ~F.col("base_failed") & (F.col("shape_ratio") >= threshold))
    return judged.select(*(f"`{c}`" for c in docs.columns), *RESULTS)


def passing_documents(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_documents` keeps, with all their columns."""
    columns = [free_name(docs, f"_{i}") for i in range(len(docs.columns))]
    renamed = docs.toDF(*columns).withColumnsRenamed({c: o for c, o in zip(columns, docs.columns) if o in ("doc_id", "text")})
    return judge_documents(renamed, trusted).where("kept").drop(*RESULTS).toDF(*docs.columns)
