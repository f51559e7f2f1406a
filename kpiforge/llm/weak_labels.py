"""A quality classifier without hand labels.

Simple heuristics vote on every document: good, bad or no opinion.  Expectation
maximisation finds how far each can be trusted from how they agree, and the
posterior labels train a linear scorer over hashed n-grams of word shapes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from kpiforge.llm.quality_rules import let, shape_grams
from kpiforge.llm.text import BLANKS, word_array

BUCKETS = 1 << 12
TRAINING_ROWS = 5_000


def heuristic_votes(text: Column) -> Column:
    """One character per heuristic: ``+`` for good, ``-`` for bad and ``0`` for no opinion."""
    text = F.coalesce(text, F.lit(""))

    def characters(pattern: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))

    def vote(bad: Column, good: Column) -> Column:
        return F.when(bad, "-").when(good, "+").otherwise("0")

    def votes(counts: Column) -> Column:
        seen, symbols, capitals, marks, letters, n, distinct, pairs = (F.get(counts, F.lit(i)) for i in range(8))
        of_characters, of_words = (F.greatest(total, F.lit(1)) for total in (seen, n))
        variety, length = distinct / of_words, seen / of_words
        return F.concat(
            vote(symbols / of_characters > 0.05, symbols / of_characters < 0.005),
            vote(capitals / of_characters > 0.3, capitals / of_characters < 0.1),
            vote((marks / of_characters > 0.1) | (marks == 0), marks / of_characters < 0.05),
            vote(letters / of_characters < 0.9, letters / of_characters > 0.93),
            vote((n >= 20) & (variety < 0.25), (n >= 20) & (variety > 0.4)),
            vote((n >= 20) & (pairs / of_words < 0.5), (n >= 20) & (pairs / of_words > 0.7)),
            vote((length < 2) | (length > 15), (length > 3) & (length < 9)),
            vote(n < 3, n >= 20),
        )

    by_class = [characters(c) for c in (r"[#*$%&|<>~^=\\]+", r"\p{Lu}+", r"[.!?]+", r"\p{L}+")]
    def word_counts(words: Column) -> Column:
        pairs = F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i + 1)))
        return F.array(F.size(words), F.size(F.array_distinct(words)), F.size(F.array_distinct(pairs)))

    by_word = let(word_array(text), word_counts)
    return let(F.concat(F.array(F.length(F.translate(text, BLANKS, "")), *by_class), by_word), votes)


def text_features(text: Column) -> Column:
    """Hash buckets of a text's word-shape n-grams, and as many times the one for how varied its words are.

    Shapes do not tell whether words repeat, so the share of different words, in
    tenths, counts as much as all n-grams together.
    """

    def variety(words: Column) -> Column:
        tenths = F.floor(10 * F.size(F.array_distinct(words)) / F.greatest(F.size(words), F.lit(1)))
        return F.pmod(F.xxhash64(F.lit("variety"), tenths, F.size(words) >= 20), F.lit(BUCKETS)).cast("int")

    def both(grams: Column) -> Column:
        return F.concat(grams, F.array_repeat(let(word_array(text), variety), F.size(grams)))

    return let(shape_grams(text, BUCKETS), both)


def vote_posteriors(counts: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """Probability of being good for every pattern of votes, from how often each occurs.

    Every heuristic has an accuracy on good and one on bad documents, counted over
    those it votes on; no opinion is no evidence.  Heuristics object rarely and with
    reason, so the rounds start with every objection taken as right.  They stop early
    once nothing moves.
    """
    patterns = [p for p in counts if p]
    if not patterns:
        return {}
    n = np.array([counts[p] for p in patterns], dtype=float)
    votes = np.array([["-0+".index(c) for c in p] for p in patterns])
    seen = np.stack([votes == v for v in range(3)]).astype(float)  # by vote, pattern and heuristic
    seen = seen[[0, 2]]
    good = np.where(seen[0].any(axis=1), 0.05, 0.95)
    for _ in range(rounds):
        sides = np.stack([good * n, (1 - good) * n])
        chance = np.einsum("sp,vph->svh", sides, seen) + 1
        chance /= chance.sum(axis=1, keepdims=True)
        log = np.einsum("vph,svh->sp", seen, np.log(chance)) + np.log((sides.sum(1) + 1) / (n.sum() + 2))[:, None]
        moved = 1 / (1 + np.exp(np.clip(log[1] - log[0], -500, 500)))
        still = np.abs(moved - good).max() < 1e-9
        good = moved
        if still:
            break
    return dict(zip(patterns, good.tolist()))


def train_scorer(grams: list[np.ndarray], labels: np.ndarray, *, steps: int = 300, rate: float = 20.0, decay: float = 1e-5) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression on n-gram shares, by gradient descent."""
    x = np.zeros((len(grams), BUCKETS), dtype=np.float32)
    for row, g in zip(x, grams):
        row += np.bincount(g, minlength=BUCKETS) / max(len(g), 1)
    weights, intercept = np.zeros(BUCKETS, dtype=np.float32), 0.0
    for _ in range(steps if len(grams) else 0):
        error = 1 / (1 + np.exp(-np.clip(x @ weights + intercept, -30, 30))) - labels
        weights -= rate * (x.T @ error / len(x) + decay * weights)
        intercept -= rate / 20 * float(error.mean())
    return weights, intercept


def classify_quality(docs: DataFrame, *, training_rows: int = TRAINING_ROWS, threshold: float = 0.5) -> DataFrame:
    """Quality of every row of ``docs(doc_id, text, ...)``.

    Returns ``doc_id``, ``votes``, ``weak_label`` (posterior of the votes), ``score``
    (of the trained scorer, 0 to 1) and ``kept`` (score of at least ``threshold``).
    Vote patterns are counted over all documents; the scorer is fitted on at most
    ``training_rows`` of them, the first by a hash of id and text.  NULL and empty
    texts get the votes of a text without words and the scorer's intercept.  The texts
    are never written or sorted: the sample is found by its hashes alone.
    """
    voted = docs.select("doc_id", "text", heuristic_votes(F.col("text")).alias("votes"))
    counts = {r["votes"]: r["count"] for r in voted.groupBy("votes").count().collect()}  # at most 3^8 patterns
    good = vote_posteriors(counts)
    names = list(good) or ["none"]
    weak = F.from_json(F.lit("{" + ",".join(f'"{p}":{good.get(p, 0.5):.6f}' for p in names) + "}"), "map<string,double>")
    place = F.xxhash64("doc_id", "text")
    last = docs.select(place.alias("place")).orderBy("place").limit(training_rows).agg(F.max("place")).first()[0]
    first = voted.where(place <= F.lit(last).cast("bigint")).orderBy(place).limit(training_rows)
    sample = first.select(text_features(F.col("text")).alias("grams"), "votes")
    rows = sample.toArrow()
    grams = [np.array(g, dtype=np.int64) for g in rows["grams"].to_pylist()]
    weights, intercept = train_scorer(grams, np.array([good[v] for v in rows["votes"].to_pylist()], dtype=np.float32))
    table = F.split(F.lit(",".join(f"{w:.6g}" for w in weights)), ",").cast("array<double>")

    def score(grams: Column) -> Column:
        total = F.aggregate(grams, F.lit(0.0), lambda so_far, g: so_far + F.get(table, g))
        return 1 / (1 + F.exp(-(total / F.greatest(F.size(grams), F.lit(1)) + intercept)))

    judged = voted.withColumn("score", let(text_features(F.col("text")), score))
    return judged.select("doc_id", "votes", weak[F.col("votes")].alias("weak_label"), "score", (F.col("score") >= threshold).alias("kept"))
