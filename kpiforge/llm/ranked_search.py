"""Ranked search over an inverted index: the best documents for each of many queries.

The index holds the documents in lots.  A lot has a list of postings for every term,
cut into compressed blocks that name their largest term count and shortest document.
A search skips the lists, and then the blocks, that cannot lift a document among the
best found so far, so most blocks are never decompressed.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from kpiforge.llm.frames import texts_by
from kpiforge.session import materialize

LOT_ROWS, LOT_BYTES = 1024, 16 << 20
BLOCK = 64
#: Queries that one pass over the index answers; their terms are sent to every task.
QUERY_LOT = 2000
#: Maps bytes of terms (ASCII letters and digits, all of non-ASCII characters) to lower case, others to a space.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))

INDEX = (
    "doc_ids array<bigint>, lengths array<bigint>, terms binary, n_docs binary, n_blocks binary, "
    "lasts binary, most binary, shortest binary, widths binary, postings binary, with_terms bigint, n_terms bigint"
)


def text_terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order."""
    return (text or b"").translate(TERM_BYTES).split()


def _packed(values: np.ndarray, widths: np.ndarray, places: np.ndarray, out: np.ndarray) -> None:
    """Write each value little-endian with its own number of bytes at its own place."""
    for byte in range(int(widths.max(initial=0))):
        wide = widths > byte
        out[places[wide] + byte] = (values[wide] >> (8 * byte)) & 255


def _width(largest: np.ndarray) -> np.ndarray:
    return np.where(largest < 1 << 8, 1, np.where(largest < 1 << 16, 2, 4))


def _index_lot(doc_ids: list, texts: list[bytes | None]) -> dict:
    """The index row of one lot of documents."""
    numbers: defaultdict = defaultdict(count().__next__)
    coded = [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words in map(text_terms, texts)]
    lengths = np.array([len(c) for c in coded], dtype=np.int64)
    places = np.repeat(np.arange(len(coded)), lengths)
    keys, tf = np.unique(np.concatenate(coded) * len(coded) + places, return_counts=True)
    term, doc = np.divmod(keys, len(coded))
    n_docs = np.bincount(term, minlength=len(numbers))
    rank = np.arange(len(term)) - np.repeat(np.cumsum(n_docs) - n_docs, n_docs)
    starts = np.flatnonzero(rank % BLOCK == 0)
    sizes = np.diff(np.append(starts, len(term)))
    gaps = doc - np.where(rank % BLOCK == 0, 0, np.roll(doc, 1))
    posting_bytes, widths = np.zeros(0, np.uint8), np.zeros((2, 0), np.int64)
    most = shortest = lasts = np.zeros(0, np.int64)
    if len(starts):
        most, shortest = np.maximum.reduceat(tf, starts), np.minimum.reduceat(lengths[doc], starts)
        lasts = doc[starts + sizes - 1]
        widths = np.stack([_width(np.maximum.reduceat(gaps, starts)), _width(most)])
        ends = np.cumsum(sizes * widths.sum(axis=0))
        first = np.repeat(ends - sizes * widths.sum(axis=0), sizes)
        gap_width, tf_width = np.repeat(widths, sizes, axis=1)
        posting_bytes, inside = np.zeros(ends[-1], np.uint8), rank % BLOCK
        _packed(gaps, gap_width, first + inside * gap_width, posting_bytes)
        _packed(tf, tf_width, first + np.repeat(sizes, sizes) * gap_width + inside * tf_width, posting_bytes)
    return {
        "doc_ids": doc_ids,
        "lengths": lengths.tolist(),
        "terms": b" ".join(numbers),
        "n_docs": n_docs.astype("<i4").tobytes(),
        "n_blocks": (-(-n_docs // BLOCK)).astype("<i4").tobytes(),
        "lasts": lasts.astype("<i4").tobytes(),
        "most": most.astype("<i4").tobytes(),
        "shortest": shortest.astype("<i4").tobytes(),
        "widths": widths.astype("u1").tobytes(),
        "postings": posting_bytes.tobytes(),
        "with_terms": int((lengths > 0).sum()),
        "n_terms": int(lengths.sum()),
    }


def _index_lots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = None
    ids, texts, held = [], [], 0

    def row() -> pa.RecordBatch:
        lot = _index_lot(ids, texts)
        types = {"doc_ids": pa.list_(pa.int64()), "lengths": pa.list_(pa.int64()), "with_terms": pa.int64(), "n_terms": pa.int64()}
        return pa.RecordBatch.from_arrays([pa.array([v], types.get(k, pa.binary())) for k, v in lot.items()], names=list(lot))

    for batch in batches:
        for doc_id, text in texts_by(batch, "doc_id"):
            ids.append(doc_id)
            texts.append(text)
            held += len(text or b"")
            if len(ids) == LOT_ROWS or held >= LOT_BYTES:
                yield row()
                ids, texts, held = [], [], 0
    if ids:
        yield row()


def index_documents(docs: DataFrame) -> DataFrame:
    """Inverted index of ``docs(doc_id bigint, text, ...)``: one row per lot of at most 1,024 documents.

    Every row and whole text is indexed.  NULL texts have no terms.
    """
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(_index_lots, INDEX)


def _document_counts(wanted: frozenset[bytes]):
    """Per partition: in how many documents each wanted term occurs."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = dict.fromkeys(wanted, 0)
        for batch in batches:
            for terms, n_docs in zip(batch.column("terms").to_pylist(), batch.column("n_docs").to_pylist()):
                for term, n in zip(terms.split(), np.frombuffer(n_docs, "<i4").tolist()):
                    if term in wanted:
                        totals[term] += n
        found = {t: n for t, n in totals.items() if n}
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], names=["term", "df"])

    return counts


class Impact:
    """What a term's occurrences earn before its weight, in billionths, for documents of a given length."""

    def __init__(self, n_documents: int, n_terms: int):
        self.n_documents, self.n_terms = n_documents, max(n_terms, 1)

    def __call__(self, tf: np.ndarray, length: np.ndarray) -> np.ndarray:
        relative = 50 + 50 * length.astype(np.int64) * self.n_documents // self.n_terms
        return 1_000_000_000 * tf.astype(np.int64) // (1000 * tf.astype(np.int64) + 20 * relative)


class TermList:
    """One term's postings in a lot: bounds for all blocks, documents and scores of the blocks once asked for."""

    def __init__(self, lot: Lot, term: int, weight: int, impact: Impact):
        blocks = slice(lot.first_block[term], lot.first_block[term + 1])
        self.lot, self.weight, self.impact = lot, weight, impact
        self.lasts, self.widths = lot.lasts[blocks], lot.widths[:, blocks]
        self.sizes = np.full(len(self.lasts), BLOCK)
        self.sizes[-1] = lot.n_docs[term] - BLOCK * (len(self.lasts) - 1)
        self.starts = lot.block_bytes[blocks]
        self.bounds = weight * impact(lot.most[blocks], lot.shortest[blocks])
        self.bound = int(self.bounds.max())
        self.opened: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.whole = None

    def block(self, b: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of a block."""
        if b not in self.opened:
            n, (gap_width, tf_width), start = int(self.sizes[b]), self.widths[:, b].tolist(), int(self.starts[b])
            docs = np.cumsum(np.frombuffer(self.lot.postings, f"<u{gap_width}", n, start), dtype=np.int64)
            tf = np.frombuffer(self.lot.postings, f"<u{tf_width}", n, start + n * gap_width)
            self.opened[b] = docs, self.weight * self.impact(tf, self.lot.lengths[docs])
        return self.opened[b]

    def all(self) -> tuple[np.ndarray, np.ndarray]:
        if self.whole is None:
            self.whole = tuple(map(np.concatenate, zip(*(self.block(b) for b in range(len(self.lasts))))))
        return self.whole


class Lot:
    """One row of the index, with the lists of the wanted terms."""

    def __init__(self, row: dict, weights: dict[bytes, int], impact: Impact):
        self.lengths = np.array(row["lengths"], dtype=np.int64)
        self.no_id = np.array([i is None for i in row["doc_ids"]])
        self.doc_ids = np.array([i or 0 for i in row["doc_ids"]], dtype=np.int64)
        self.n_docs = np.frombuffer(row["n_docs"], "<i4")
        self.first_block = np.concatenate([[0], np.cumsum(np.frombuffer(row["n_blocks"], "<i4"))])
        self.lasts, self.most, self.shortest = (np.frombuffer(row[c], "<i4") for c in ("lasts", "most", "shortest"))
        self.widths = np.frombuffer(row["widths"], "u1").reshape(2, -1)
        self.postings = row["postings"]
        sizes = np.full(len(self.lasts), BLOCK)
        sizes[self.first_block[1:] - 1] = self.n_docs - BLOCK * (np.diff(self.first_block) - 1)
        held = sizes * self.widths.sum(axis=0, dtype=np.int64)
        self.block_bytes = np.cumsum(held) - held
        found = ((t, i) for i, t in enumerate(row["terms"].split()) if weights.get(t))
        self.lists = {t: TermList(self, i, weights[t], impact) for t, i in found}


def lot_candidates(lists: list[TermList], n_docs: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a lot that score at least ``least`` and more than 0, with their scores.

    The lists with the smallest bounds that together stay below ``least`` cannot bring
    up a document alone.  The others are added up in full; each document found so is
    then looked up in the small lists, largest bound first, as long as the bounds of
    the lists left, and of the very block it would be in, let it reach ``least``.
    """
    lists = sorted(lists, key=lambda x: x.bound)
    reach = np.concatenate([[0], np.cumsum([x.bound for x in lists])])  # of the first k lists together
    optional = int(np.searchsorted(reach[1:], least, side="left"))
    scores = np.zeros(n_docs, dtype=np.int64)
    for x in lists[optional:]:
        docs, earned = x.all()
        scores[docs] += earned
    found = np.flatnonzero(scores)
    for k in range(optional - 1, -1, -1):
        found = found[scores[found] + reach[k + 1] >= least]
        if not len(found):
            break
        x = lists[k]
        block = np.searchsorted(x.lasts, found)
        inside = block < len(x.lasts)
        most = np.where(inside, x.bounds[np.minimum(block, len(x.lasts) - 1)], 0)
        alive = scores[found] + most + reach[k] >= least
        found, block = found[alive], block[alive]
        for b in np.unique(block[block < len(x.lasts)]).tolist():
            docs, earned = x.block(b)
            asked = found[block == b]
            at = np.minimum(np.searchsorted(docs, asked), len(docs) - 1)
            scores[asked] += np.where(docs[at] == asked, earned[at], 0)
    found = found[scores[found] >= max(least, 1)]
    return found, scores[found]


def _best_documents(queries: dict[int, list[bytes]], weights: dict[bytes, int], impact: Impact, k: int):
    """Per partition: the ``k`` best documents of every query."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Scores, missing ids and ids of the best so far, best first.
        best = {q: (np.zeros(0, np.int64), np.zeros(0, bool), np.zeros(0, np.int64)) for q in queries}
        for batch in batches:
            for row in batch.to_pylist():
                lot = Lot(row, weights, impact)
                for q, terms in queries.items():
                    lists = [lot.lists[t] for t in terms if t in lot.lists]
                    if not lists:
                        continue
                    least = int(best[q][0][-1]) if len(best[q][0]) == k else 0
                    found, scores = lot_candidates(lists, len(lot.lengths), least)
                    if len(found):
                        merged = [np.concatenate(p) for p in zip(best[q], (scores, lot.no_id[found], lot.doc_ids[found]))]
                        order = np.lexsort((merged[2], merged[1], -merged[0]))[:k]
                        best[q] = tuple(p[order] for p in merged)
        for q, (scores, no_id, doc_ids) in best.items():
            columns = [pa.array(np.full(len(scores), q)), pa.array(doc_ids, mask=no_id), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, names=["query", "doc_id", "score"])

    return search


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = [sorted(set(text_terms(t))) for t in batch.column("text").cast(pa.large_binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array(terms, pa.list_(pa.binary()))], names=["item_id", "terms"])


def search_index(index: DataFrame, items: DataFrame, *, k: int = 50) -> DataFrame:
    """The ``k`` best documents of a stored ``index`` for every item of ``items(item_id bigint, text, ...)``.

    A document's score sums, over the item's terms, the term's weight (its rarity)
    times its share in the document, damped for repeats and for long documents, all in
    whole numbers.  Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``;
    equal scores rank by ``doc_id``, missing ids last.  Documents without any of the
    terms are left out.  Rows that share an ``item_id`` (or have none) are one item with
    the terms of all; items without terms return nothing.  Items are answered in lots of
    about 2,000, with one pass over the index for each lot.
    """
    spark = index.sparkSession
    texts = items.select(F.col("item_id").cast("bigint"), F.col("text").cast("string"))
    terms = texts.mapInArrow(_query_terms, "item_id bigint, terms array<binary>")
    terms = terms.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))
    terms = materialize(terms, "query-terms")
    n_lots = math.ceil(terms.count() / QUERY_LOT)
    total = index.agg(F.sum("with_terms"), F.sum("n_terms")).first()
    n_documents, n_terms = total[0] or 0, total[1] or 0
    impact = Impact(n_documents, n_terms)
    found = spark.createDataFrame([], "item_id bigint, doc_id bigint, score bigint")
    for lot in range(n_lots):
        rows = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(n_lots)) == lot).collect()  # about QUERY_LOT rows
        queries = {i: [bytes(t) for t in r["terms"]] for i, r in enumerate(rows) if r["terms"]}
        wanted = frozenset(t for terms in queries.values() for t in terms)
        df = index.select("terms", "n_docs").mapInArrow(_document_counts(wanted), "term binary, df bigint")
        df = {bytes(r[0]): r[1] for r in df.groupBy("term").agg(F.sum("df")).collect()}  # one row a wanted term
        weights = {t: math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for t, n in df.items()}
        best = index.mapInArrow(_best_documents(queries, weights, impact, k), "query bigint, doc_id bigint, score bigint")
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], "query bigint, item_id bigint")
        found = found.unionByName(best.join(F.broadcast(names), "query").drop("query"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, *, k: int = 50) -> DataFrame:
    """Index ``docs`` and search it for every item; see :func:`search_index`."""
    return search_index(materialize(index_documents(docs), "index"), items, k=k)
