"""Phrases that stay together: word sequences found far more often than their parts alone.

A phrase can only be frequent if its parts are.  So candidates grow word by word from
frequent shorter ones, and tries of all candidates, sent to every task, count them in
the whole corpus: every position of the text takes a step in the trie at the same time,
one word further with each level.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window, functions as F

from kpiforge.llm.frames import batches_of, texts_by
from kpiforge.session import materialize

LONGEST = 4
#: Bits of the filters that name frequent words and phrases: 4 MB, whatever their number.
FILTER_BITS = 1 << 25
#: Phrases of one trie; more phrases take more tries, each with its own pass over the coded texts.
TRIE_PHRASES = 500_000
CHUNK_WORDS = 250_000
#: A coded chunk takes up to 2 MB, so batches are limited by size.
BATCH_BYTES = 4 << 20
#: Parquet ends a page or row group only after 100 rows unless told to look earlier.  With
#: rows of 2 MB that makes pages of 200 MB, which every task would hold to unpack them.
LARGE_ROWS = {"parquet.page.size.row.check.min": 1, "parquet.block.size.row.check.min": 1, "parquet.block.size": 16 << 20}
#: Distinct words that a task counts before it passes its counts on.
WORDS_HELD = 100_000
SEPARATORS = b".,;:!?\n\x0b\x0c\r"
NO_LANGUAGE = "und"


def _byte_map(separator: bytes) -> bytes:
    lower = {c: c + 32 for c in range(65, 91)} | {9: 32} | dict.fromkeys(SEPARATORS, separator[0])
    return bytes(lower.get(c, c) for c in range(256))


WORDS_ONLY, WITH_BREAKS = _byte_map(b" "), _byte_map(b".")


def words_and_breaks(text: bytes | None) -> list[bytes]:
    """The lower-cased words of a UTF-8 text, with ``.`` (never a word) where a piece ends."""
    return (text or b"").translate(WITH_BREAKS).replace(b".", b" . ").split()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per partition: occurrences of every word by language; emptied whenever many words are held."""
    seen: defaultdict = defaultdict(Counter)

    def rows() -> Iterator[pa.RecordBatch]:
        while seen:
            lang, words = seen.popitem()
            columns = [pa.array([lang] * len(words), pa.string()), pa.array(words.keys(), pa.binary()), pa.array(words.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "word", "n"])

    for batch in batches:
        for lang, text in texts_by(batch, "lang"):
            seen[lang].update((text or b"").translate(WORDS_ONLY).split())
            if sum(map(len, seen.values())) > WORDS_HELD:
                yield from rows()
    yield from rows()


class Filter:
    """A set of 64-bit codes that may hold a few more than were put in."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    @staticmethod
    def of(codes: DataFrame, code: Column) -> Filter:
        """The filter of all codes in a DataFrame, joined from bitmaps of at most 4 MB together."""
        bit = F.pmod(code, F.lit(FILTER_BITS)) + 1
        parts = codes.groupBy(F.bitmap_bucket_number(bit)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)))
        bits = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
        for part, bitmap in parts.toLocalIterator():
            bits[(part - 1) * len(bitmap) : part * len(bitmap)] = np.frombuffer(bitmap, np.uint8)
        return Filter(bits)

    def holds(self, codes: np.ndarray) -> np.ndarray:
        places = codes & (FILTER_BITS - 1)
        return (self.bits[places >> 3] >> (places & 7).astype(np.uint8)) & 1 == 1


class Codes(dict):
    """Code of each word of a language: its hash if it may be frequent, else 0.  Only the former are remembered."""

    def __init__(self, lang: str, frequent: Filter, limit: int = 100_000):
        super().__init__()
        self.seed, self.bits, self.limit = xxhash.xxh64_intdigest(lang.encode(), 42), memoryview(frequent.bits), limit

    def __missing__(self, word: bytes) -> int:
        code = xxhash.xxh64_intdigest(word, self.seed)
        place = code & (FILTER_BITS - 1)
        if word == b"." or not self.bits[place >> 3] >> (place & 7) & 1:
            return 0
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = code - (code >> 63 << 64)
        return value


def _code_texts(frequent: Filter):
    """The texts as little-endian 64-bit word codes, with one 0 for any run of breaks and rare words."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, Codes] = {}
        held: list[np.ndarray] = []

        def row() -> pa.RecordBatch:
            codes = np.concatenate(held)
            codes = codes[(codes != 0) | (np.roll(codes, 1) != 0)]
            return pa.RecordBatch.from_arrays([pa.array([codes.astype("<i8").tobytes()], pa.binary())], names=["codes"])

        for batch in batches:
            for lang, text in texts_by(batch, "lang"):
                words = words_and_breaks(text)
                if lang not in known:
                    known[lang] = Codes(lang, frequent)
                held += [np.fromiter(map(known[lang].__getitem__, words), np.int64, len(words)), np.zeros(1, np.int64)]
                if sum(map(len, held[-2:])) > CHUNK_WORDS or len(held) > 2000 and sum(map(len, held)) > CHUNK_WORDS:
                    yield row()
                    held = []
        if held:
            yield row()

    return code


def joined_code(codes: list) -> np.ndarray:
    """One code for each sequence of codes, by a multiplication that differs with the place."""
    total = np.zeros_like(codes[0])
    for c in codes:
        total = (total ^ c) * np.int64(-7046029254386353131)
        total ^= (total >> 29) & np.int64((1 << 35) - 1)
    return total


def _phrases_at(codes: np.ndarray, length: int, shorter: Filter | None) -> tuple[np.ndarray, np.ndarray]:
    """Places and codes of the phrases of a length whose first and last words may be frequent phrases."""
    starts = max(len(codes) - length + 1, 0)
    safe = np.ones(starts, dtype=bool)
    for k in range(length):
        safe &= codes[k : k + starts] != 0
    if shorter and starts:
        held = shorter.holds(joined_code([codes[k : k + starts + 1] for k in range(length - 1)]))
        safe &= held[:-1] & held[1:]
    at = np.flatnonzero(safe)
    return at, joined_code([codes[at + k] for k in range(length)])


def _grown_phrases(length: int, shorter: Filter | None):
    """Per chunk of text: the codes of the phrases of a length that may be frequent, with counts."""

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for blob in batch.column("codes"):
                _, joined = _phrases_at(np.frombuffer(blob.as_buffer(), "<i8"), length, shorter)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.unique(joined, return_counts=True)], names=["code", "n"])

    return grow


def _worded_phrases(filters: dict[int, Filter]):
    """Per partition: the words of the phrases that the filters of their lengths hold, once each."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {length: np.zeros(0, np.int64) for length in filters}
        for batch in batches:
            for blob in batch.column("codes"):
                codes = np.frombuffer(blob.as_buffer(), "<i8")
                for length, frequent in filters.items():
                    at, joined = _phrases_at(codes, length, filters.get(length - 1))
                    held = frequent.holds(joined)
                    found, first = np.unique(joined[held], return_index=True)
                    place = np.searchsorted(known[length], found)
                    new = np.append(known[length], 0)[place] != found
                    new |= place == len(known[length])
                    known[length] = np.insert(known[length], place[new], found[new])
                    at = at[held][first[new]]
                    words = [codes[at + k] if k < length else np.zeros(len(at), np.int64) for k in range(LONGEST)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in [*words, found[new]]], names=[*WORD_COLUMNS, "code"])

    return name


WORD_COLUMNS = [f"w{k}" for k in range(LONGEST)]


class Trie:
    """A double-array trie: the step from node s by byte c leads to base[s] + c, if check holds s there.

    ``phrases`` has a row of word codes per phrase, filled with 0.  Every word takes the
    same number of bytes, those of its place among the trie's words.
    """

    def __init__(self, phrases: np.ndarray):
        self.phrases = phrases
        self.letters = np.unique(phrases[phrases != 0])
        self.width = max(1, (max(len(self.letters) - 1, 0).bit_length() + 7) // 8)
        node, edges, n_nodes = np.zeros(len(phrases), np.int64), [np.zeros((2, 0), np.int64)], 1
        for column in phrases.T:
            live, places = np.flatnonzero(column), np.searchsorted(self.letters, column[column != 0])
            for step in self._bytes(places):
                keys, inverse = np.unique(node[live] * 257 + step, return_inverse=True)
                edges.append(np.stack(np.divmod(keys, 257)))
                node[live] = n_nodes + inverse
                n_nodes += len(keys)
        parents, steps = np.concatenate(edges, axis=1)  # of the nodes 1, 2, ...
        bases, size = self._free_bases(parents, steps, n_nodes)
        cells = np.concatenate([[0], bases[parents] + steps])
        self.base, self.check = np.zeros(size, np.int32), np.full(size, -1, np.int32)
        self.base[cells], self.check[cells[1:]] = bases, cells[parents]
        self.accepts = np.full(size, -1, np.int32)
        self.accepts[cells[node]] = np.arange(len(phrases))

    def _bytes(self, places: np.ndarray) -> list[np.ndarray]:
        """The steps (1 to 256) of words, highest byte first."""
        return [((places >> (8 * k)) & 255) + 1 for k in reversed(range(self.width))]

    @staticmethod
    def _free_bases(parents: np.ndarray, steps: np.ndarray, n_nodes: int) -> tuple[np.ndarray, int]:
        """Bases that lead no two nodes to one cell, and the number of cells.

        The nodes with most children come first.  All nodes of a size try random bases
        at once; those that meet nobody keep them.  The very wide ones get cells of their own.
        """
        children = np.bincount(parents, minlength=n_nodes)
        first, order = np.cumsum(children) - children, np.argsort(parents, kind="stable")
        wide = np.flatnonzero(children >= 48)
        own = 4 * n_nodes + 1024
        size, bases, pick = own + 257 * len(wide) + 257, np.zeros(n_nodes, np.int64), np.random.default_rng(0)
        bases[wide] = own + 257 * np.arange(len(wide))
        taken = np.zeros(size, dtype=bool)
        taken[0] = True
        for least, most in ((24, 48), (12, 24), (6, 12), (3, 6), (2, 3), (1, 2)):
            left = np.flatnonzero((children >= least) & (children < most))
            while len(left):
                tried = pick.integers(0, own - 257, len(left))
                n = children[left]
                starts = np.cumsum(n) - n
                edge = order[np.repeat(first[left] - starts, n) + np.arange(n.sum())]
                cells, owner = np.repeat(tried, n) + steps[edge], np.repeat(np.arange(len(left)), n)
                claimed = np.full(own, -1)
                claimed[cells] = owner
                fits = np.logical_and.reduceat(~taken[cells] & (claimed[cells] == owner), starts)
                bases[left[fits]] = tried[fits]
                taken[cells[fits[owner]]] = True
                left = left[~fits]
        return bases, size

    def count(self, codes: np.ndarray) -> np.ndarray:
        """Occurrences of every phrase in a coded text."""
        totals = np.zeros(len(self.phrases), np.int64)
        if not len(self.letters):
            return totals
        places = np.minimum(np.searchsorted(self.letters, codes), len(self.letters) - 1)
        known = self.letters[places] == codes
        at, nodes = np.arange(len(codes)), np.zeros(len(codes), np.int32)
        for word in range(self.phrases.shape[1]):
            inside = at + word < len(codes)
            inside[inside] = known[at[inside] + word]
            at, nodes = at[inside], nodes[inside]
            for byte in range(self.width):
                after = self.base[nodes] + self._bytes(places[at + word])[byte]
                moved = self.check[after] == nodes
                at, nodes = at[moved], after[moved]
            accepted = self.accepts[nodes]
            totals += np.bincount(accepted[accepted >= 0], minlength=len(totals))
        return totals


def _count_phrases(trie: Trie):
    """Per partition: occurrences of every phrase of the trie."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(trie.phrases), np.int64)
        for batch in batches:
            for blob in batch.column("codes"):
                totals += trie.count(np.frombuffer(blob.as_buffer(), "<i8"))
        found = np.flatnonzero(totals)
        columns = [*trie.phrases[found].T, totals[found]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[*WORD_COLUMNS, "n"])

    return tally


def frequent_phrases(docs: DataFrame, *, min_count: int = 30) -> tuple[DataFrame, DataFrame]:
    """Counts of all words, and of the phrases of up to four words found ``min_count`` times or more.

    Reads ``docs(text, lang, ...)``.  Both results have ``lang``, ``phrase`` and ``n``,
    and the phrases their number of ``words`` (1 included).
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.col("text").cast("string"))
    words = texts.mapInArrow(_count_words, "lang string, word binary, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    words = materialize(words.withColumn("code", F.xxhash64("lang", "word")), "words")
    frequent = words.where(F.col("n") >= min_count)
    coded = materialize(texts.mapInArrow(_code_texts(Filter.of(frequent, F.col("code"))), "codes binary"), "coded-texts", **LARGE_ROWS)

    filters, grown = {}, None
    for length in range(2, LONGEST + 1):
        counts = coded.mapInArrow(_grown_phrases(length, filters.get(length - 1)), "code bigint, n bigint")
        longer = materialize(counts.groupBy("code").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count), f"phrases-of-{length}")
        filters[length] = Filter.of(longer, F.col("code"))
        grown = longer if grown is None else grown.unionAll(longer)

    # Every task returns each phrase that it meets once, so one task per core returns the fewest rows.
    shards = coded.coalesce(docs.sparkSession.sparkContext.defaultParallelism)
    worded = shards.mapInArrow(_worded_phrases(filters), ", ".join(f"{c} bigint" for c in [*WORD_COLUMNS, "code"])).distinct()
    candidates = materialize(worded.join(grown, "code", "left_semi").drop("code"), "candidates")
    n_tries = -(-candidates.count() // TRIE_PHRASES)
    counted = None
    for part in range(max(n_tries, 1)):
        rows = candidates.where(F.pmod(F.xxhash64("w0"), F.lit(max(n_tries, 1))) == part).toArrow()  # about TRIE_PHRASES rows
        trie = Trie(np.stack([rows[c].to_numpy() for c in WORD_COLUMNS], axis=1))
        found = shards.mapInArrow(_count_phrases(trie), ", ".join(f"{c} bigint" for c in [*WORD_COLUMNS, "n"]))
        counted = found if counted is None else counted.unionAll(found)
    counted = counted.groupBy(*WORD_COLUMNS).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)

    spelled = frequent.select("code", "lang", F.col("word").cast("string").alias("word"))
    for k, column in enumerate(WORD_COLUMNS):
        names = spelled.select(F.col("code").alias(column), F.col("word").alias(f"s{k}"), *(["lang"] if k == 0 else []))
        counted = counted.join(names, column, "inner" if k < 2 else "left")
    phrase = F.concat_ws(" ", *(f"s{k}" for k in range(LONGEST)))  # leaves out NULLs
    n_words = sum(F.col(c).cast("boolean").cast("int") for c in WORD_COLUMNS)
    phrases = counted.select("lang", phrase.alias("phrase"), n_words.alias("words"), "n")
    singles = frequent.select("lang", F.col("word").cast("string").alias("phrase"), F.lit(1).alias("words"), "n")
    totals = words.select("lang", F.col("word").cast("string").alias("phrase"), "n")
    return totals, materialize(phrases.unionAll(singles), "frequent-phrases")


def collocations(docs: DataFrame, *, min_count: int = 30, cover_percent: int = 80, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of two to four words of each language in ``docs(text, lang, ...)``.

    Words are lower-cased (A-Z) and end at blanks; phrases do not cross punctuation or
    line ends.  A phrase found ``a`` times, cut into parts found ``l`` and ``r`` times,
    scores ``2000000 * a / (l + r)``, rounded down, at its weakest cut.  Phrases inside a
    longer one that is found at least ``cover_percent`` percent as often are left out.
    Returns ``lang`` (``und`` for NULL), ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``
    (all words of the language) and ``score``.  NULL and empty texts have no words;
    repeated rows count each time.
    """
    with batches_of(docs.sparkSession, BATCH_BYTES):
        words, frequent = frequent_phrases(docs, min_count=min_count)
    parts = F.split("phrase", " ")

    def inner(first: Column, n: Column) -> Column:
        return F.array_join(F.slice(parts, first, n), " ")

    def exact(value: Column) -> Column:
        return value.cast("decimal(20,0)")

    phrases = frequent.where("words > 1")
    spans = [(first, n, longer) for longer in range(3, LONGEST + 1) for n in range(2, longer) for first in range(1, longer - n + 2)]
    held = [F.when(F.col("words") == longer, inner(F.lit(first), F.lit(n))) for first, n, longer in spans]
    covers = phrases.where("words > 2").select("lang", F.explode(F.array_compact(F.array(*held))).alias("phrase"), "n")
    covers = covers.groupBy("lang", "phrase").agg(F.max("n").alias("cover"))
    covered = 100 * exact(F.col("cover")) >= cover_percent * exact(F.col("n"))
    kept = phrases.join(covers, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))

    cuts = kept.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.select("*", inner(F.lit(1), F.col("cut")).alias("left"), inner(F.col("cut") + 1, F.col("words")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(frequent.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    score = F.expr("(2000000BD * cast(a as decimal(20,0))) div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))")
    weakest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("w"))
    scored = weakest.select("lang", "phrase", "a", "w.l", "w.r", "w.score")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    lots = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    scored = scored.withColumn("place", F.row_number().over(lots)).where(F.col("place") <= best)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")
    ranked = scored.withColumn("rank", rank).where(F.col("rank") <= best)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
