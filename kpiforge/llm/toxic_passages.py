"""Toxic passages: maximum-scoring segments over learned token log-odds.

Labelled documents give the beginnings of words the log-odds of appearing in toxic
rather than clean text, smoothed by a Dirichlet prior.  A linear scan then finds every maximal run of words whose
summed log-odds cannot be raised by extending or cutting it, and extreme-value
statistics turn the runs of a document into one probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from kpiforge.llm.frames import ddl, free_name

TRAINING_ROWS = 30_000
LETTERS = re.compile(r"[^\W\d_]+")


#: Lengths of the word beginnings that carry evidence, besides the whole word.
STEMS = (3, 4, 5, 6, 7, 8)
#: Runs of more letters hold several words, as in scripts without spaces.
LONGEST_WORD = 30
#: Words within which repeats of a word earn less and less.
REACH = 100


@dataclass(frozen=True)
class Lexicon:
    """Log-odds per hashed word beginning with the constants of the extreme-value law."""

    scores: np.ndarray
    drift: float
    decay: float = 1.0
    scale: float = 1.0
    base_rate: float = 0.0


def held_out(doc_id: Column) -> Column:
    """True for the third of documents that no label is learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def text_words(text: str | None) -> list[str]:
    """The lower-cased words of a text.

    A run of letters too long for a word becomes a piece for every 8 letters, marked
    ``~``, that also holds the next 7, so each word inside begins in one piece.
    """
    words = LETTERS.findall((text or "").lower())
    if all(len(w) <= LONGEST_WORD for w in words):
        return words
    pieces = ([w] if len(w) <= LONGEST_WORD else ["~" + w[i : i + 15] for i in range(0, len(w), 8)] for w in words)
    return [p for word in pieces for p in word]


class Stems(dict):
    """Hash buckets of a word's beginnings, remembered for words seen before.

    In a piece of a longer run a word may begin at any of its first 8 letters.
    """

    def __init__(self, buckets: int, limit: int = 200_000):
        super().__init__()
        self.buckets, self.limit = buckets, limit

    def __missing__(self, word: str) -> list[int]:
        if len(self) >= self.limit:
            self.clear()
        if word[0] == "~":
            parts = {word[i : i + n] for i in range(1, 9) for n in STEMS if i + n <= len(word)}
        else:
            parts = {word[:n] for n in STEMS if n <= len(word)} | {word + "$"}
        value = self[word] = [xxhash.xxh64_intdigest(p.encode("utf-8", "surrogatepass")) % self.buckets for p in parts]
        return value


class WordScores(dict):
    """Score per word: its best-supported beginning's log-odds less the drift."""

    def __init__(self, lexicon: Lexicon, limit: int = 600_000):
        super().__init__()
        self.lexicon, self.limit, self.stems = lexicon, limit, Stems(len(lexicon.scores), 1)
        used = np.flatnonzero(lexicon.scores)
        self.known = dict(zip(used.tolist(), lexicon.scores[used].tolist()))

    def __missing__(self, word: str) -> float:
        if len(self) >= self.limit:
            self.clear()
        known = self.known
        best = max((known[i] for i in self.stems[word] if i in known), default=0.0)
        value = self[word] = best - self.lexicon.drift
        return value

    def of(self, text: str | None) -> np.ndarray:
        """Scores of a text's words in order.

        The k-th occurrence of a word within ``REACH`` words earns a k-th of its
        log-odds, as repeats close by are no independent evidence; farther apart
        every occurrence earns them in full.
        """
        words, drift = text_words(text), self.lexicon.drift
        scores = np.fromiter(map(self.__getitem__, words), dtype=np.float64, count=len(words))
        recent: dict[str, deque[int]] = {}
        for i in np.flatnonzero(scores > -drift).tolist():
            places = recent.setdefault(words[i], deque())
            while places and places[0] <= i - REACH:
                places.popleft()
            places.append(i)
            if len(places) > 1:
                scores[i] = (scores[i] + drift) / len(places) - drift
        return scores


def _stem_counts(buckets: int):
    """Per partition: in how many toxic and clean texts each hashed beginning occurs; the last bucket counts texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, stems = np.zeros((2, buckets + 1), dtype=np.int64), Stems(buckets)
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                found = {i for w in set(text_words(text)) for i in stems[w]}
                seen[0 if toxic else 1, [*found, buckets]] += 1
        used = np.flatnonzero(seen.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[0, used]), pa.array(seen[1, used])], names=["bucket", "toxic", "clean"])

    return count


def _clean_scores(lexicon: Lexicon):
    """Per partition: how often each word score, rounded, occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, seen = WordScores(lexicon), Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                seen.update(zip(*(x.tolist() for x in np.unique(np.round(known.of(text), 1), return_counts=True))))
        totals: Counter = Counter()
        for (score, n), times in seen.items():
            totals[score] += n * times
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.float64()), pa.array(list(totals.values()), pa.int64())], names=["score", "n"])

    return count


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_training_rows: int = TRAINING_ROWS,
    buckets: int = 1 << 18,
    prior: float = 0.5,
    caution: float = 1.5,
    drift: float = 0.5,
) -> Lexicon:
    """Fit the log-odds of word beginnings on labelled documents outside the held-out third.

    ``max_training_rows`` bounds the labelled rows used; the rows are the first by
    a hash of their id, so a rerun uses the same ones.  Conflicting labels of one id
    count as toxic.  ``prior`` is the Dirichlet pseudo-count of every beginning in
    either class.  The log-odds are moved ``caution`` standard errors towards zero,
    so beginnings without evidence score nothing, and every word pays ``drift``,
    which keeps the expected score of clean text below zero as the calibration on
    the clean training texts requires.  Without labels of both kinds nothing scores.
    """
    rows = (
        labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_training_rows)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(rows), "doc_id").select("text", "toxic")
    counted = texts.mapInArrow(_stem_counts(buckets), "bucket long, toxic long, clean long")
    table = np.zeros((2, buckets + 1))
    for bucket, *sums in counted.groupBy("bucket").agg(F.sum("toxic"), F.sum("clean")).collect():  # one row a bucket
        table[:, bucket] = sums
    (toxic, clean), (n_toxic, n_clean) = table[:, :buckets], table[:, buckets]
    if not n_toxic or not n_clean:
        return Lexicon(np.zeros(buckets), drift, base_rate=float(n_toxic > 0))
    a, b = toxic + prior, clean + prior
    odds = np.log(a / (n_toxic + prior)) - np.log(b / (n_clean + prior))
    lexicon = Lexicon(np.maximum(0, odds - caution * np.sqrt(1 / a + 1 / b)), drift)
    spread = texts.where("toxic = 0").mapInArrow(_clean_scores(lexicon), "score double, n long")
    spread = spread.groupBy("score").agg(F.sum("n")).collect()  # scores have one decimal place
    scores, weights = np.array([r[0] for r in spread]), np.array([float(r[1]) for r in spread])
    scores, weights = np.append(scores, lexicon.scores.max() - drift), np.append(weights, prior)
    decay, scale = extreme_value_constants(scores, weights / weights.sum())
    return replace(lexicon, decay=decay, scale=scale, base_rate=n_toxic / (n_toxic + n_clean))


def extreme_value_constants(scores: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Decay and scale of the law of the best segment of a clean text.

    The decay is the positive root of sum(weights * exp(decay * scores)) = 1.  The
    chance that a clean text of n words holds a segment of at least s is about
    1 - exp(-scale * n * exp(-decay * s)).
    """

    def excess(x: float) -> float:
        return float(np.sum(weights * np.exp(np.minimum(x * scores, 600)))) - 1

    if scores.max() <= 0 or np.sum(weights * scores) >= 0:
        return 1.0, 1.0
    low, high = 1e-9, 1.0
    while excess(high) < 0:
        high *= 2
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    return high, -float(np.sum(weights * scores)) * high


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(start, end, sum)`` of a sequence, in order, in linear time.

    Only positive scores can start or end a segment, so the stretches between them
    enter as differences of the running total.
    """
    ends = np.flatnonzero(scores > 0)
    if not len(ends):
        return []
    total = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float, int]] = []  # start, end, total before, total after, last lower before
    for i in ends.tolist():
        start, before, after = i, total[i], total[i + 1]
        k = len(found) - 1
        while True:
            while k >= 0 and found[k][2] >= before:
                k = found[k][4]
            if k < 0 or found[k][3] >= after:
                found.append((start, i + 1, before, after, k))
                break
            start, before = found[k][0], found[k][2]
            del found[k:]
            k = len(found) - 1
    return [(s, e, float(after - before)) for s, e, before, after, _ in found]


def document_score(segments: list[tuple[int, int, float]], n_words: int, lexicon: Lexicon) -> float:
    """Probability that a text with these segments is toxic.

    The best r segments together are as unlikely in clean text of this length as
    exp(-x) x^(r-1) / (r! (r-1)!), where x sums their scores in units of the
    extreme-value law; halving the weight of each further r pays for trying them
    all.  The smallest such p-value bounds the evidence for toxicity (the Sellke
    bound 1 / (-e p ln p)), which moves the share of toxic texts among the labelled.
    """
    share = min(max(lexicon.base_rate, 1e-6), 1 - 1e-6)
    units = sorted((lexicon.decay * s - math.log(lexicon.scale * n_words) for _, _, s in segments), reverse=True)
    x, smallest = 0.0, 0.0
    for r, unit in enumerate(units, 1):
        x += unit
        if unit <= 0 and r > 1:
            break
        if r == 1:
            log_p = math.log(-math.expm1(-math.exp(-x))) if x < 30 else -x
        else:
            log_p = -x + (r - 1) * math.log(max(x, 1e-9)) - math.lgamma(r + 1) - math.lgamma(r)
        smallest = min(smallest, log_p + r * math.log(2))
    evidence = math.exp(min(-1 - smallest - math.log(-smallest), 600)) if smallest < -1 else 1.0
    return share * evidence / (share * evidence + 1 - share)


def _score_texts(lexicon: Lexicon, chance: float, names: list[str]):
    """Append each text's score and significant passages; the text comes last among the input columns."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordScores(lexicon)
        for batch in batches:
            out = []
            for text in batch.column(batch.num_columns - 1).to_pylist():
                values = known.of(text)
                segments = maximal_segments(values)
                limit = lexicon.scale * max(len(values), 1)
                kept = [s for s in segments if limit * np.exp(-lexicon.decay * s[2]) < chance]
                out.append((document_score(segments, len(values), lexicon), [dict(start=a, end=b, score=c) for a, b, c in kept]))
            passages = pa.array([p for _, p in out], type=PASSAGES)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([s for s, _ in out], type=pa.float64()), passages], names=names
            )

    return score


PASSAGES = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))


def score_toxicity(
    docs: DataFrame,
    lexicon: Lexicon,
    *,
    chance: float = 0.01,
    score: str = "toxicity",
    passages: str = "toxic_passages",
) -> DataFrame:
    """Add a toxicity score (0 to 1) and the toxic passages to ``docs``, which needs a column ``text``.

    The passages are the significant runs of words (first, after the last, summed
    log-odds; numbered as by :func:`text_words`), those expected fewer than ``chance`` times in a clean text of the same
    length.  NULL, empty and wordless texts get the share of toxic training texts.
    All columns of ``docs`` pass unchanged; ``score`` and ``passages`` must be new names.
    """
    copy = free_name(docs, "_text")
    spans = "array<struct<start: int, end: int, score: double>>"
    schema = f"{ddl(docs)}, `{score}` double, `{passages}` {spans}"
    work = _score_texts(lexicon, chance, [*docs.columns, score, passages])
    return docs.withColumn(copy, F.col("text")).mapInArrow(work, schema)
