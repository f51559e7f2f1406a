"""Exact copies, ranked search and phrase mining against plain Python on rows made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kpiforge.llm import exact_copies, phrases, ranked_search

LOWER = str.maketrans({c: c + 32 for c in range(65, 91)})
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
COMMON = "the of And to in Überall x1 ça 東京 no-one".split()


def sentence(pick: random.Random, n: int) -> str:
    return "".join(pick.choice(COMMON) + pick.choice([" ", " ", " ", "\t", ", ", ".\n", "  "]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Repeated rows and ids, NULLs, empty, blank and very long texts, copies that differ in blanks."""
    pick = random.Random(5)
    texts = [sentence(pick, pick.randint(1, 60)) for _ in range(150)]
    texts += ["", None, " ", "\n\t ", "one  two", "one two", "one\x0btwo", "one two ", "!!!", sentence(pick, 40_000)]
    rows = [(i, t, ["en", "de", None][i % 3], "a", i) for i, t in enumerate(texts)]
    return rows + [rows[3], rows[155], (3, "other text", "en", "a", 1), (None, texts[4], "en", "a", 1), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string, score long")


def test_one_row_of_every_group_of_copies_stays(docs, rows):
    groups: dict = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    by_digest = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    marked = exact_copies.mark_copies(docs.withColumn("digest", exact_copies.text_digest(F.col("text")))).collect()
    assert len(marked) == len(rows)
    stays = Counter()
    for row in marked:
        ids = by_digest[row.digest]
        least = min((i for i in ids if i is not None), default=None)
        assert (row.keep_id, row.group_size) == (least, len(ids))
        if row.kept:
            stays[row.digest] += 1
            assert row.doc_id == least
    assert stays == dict.fromkeys(by_digest, 1)


def test_hot_groups_and_a_full_filter_change_nothing(docs, monkeypatch):
    expected = sorted(map(str, exact_copies.mark_copies(docs).drop("kept").collect()))
    monkeypatch.setattr(exact_copies, "FILTER_BITS", 2)
    monkeypatch.setattr(exact_copies, "HOT_SHARE", 0.02)
    assert sorted(map(str, exact_copies.mark_copies(docs).drop("kept").collect())) == expected


ITEMS = [(1, "the x1 of THE"), (2, None), (3, "no such terms qq"), (4, "東京 ça überall and"), (4, "one two"), (None, "to"), (5, "")]


def plain_ranking(rows, items, k):
    docs = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t, *_ in rows]
    sizes = [sum(c.values()) for _, c in docs]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    terms: dict = {}
    for item, text in items:
        terms.setdefault(item, set()).update(TERM.findall((text or "").translate(LOWER)))
    found = []
    for item, wanted in terms.items():
        scored = []
        for (doc_id, counts), size in zip(docs, sizes):
            score = 0
            for term in wanted & counts.keys():
                df = sum(term in c for _, c in docs)
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
                score += weight * (10**9 * counts[term] // (1000 * counts[term] + 20 * (50 + 50 * size * n // total)))
            if score:
                scored.append((-score, doc_id is None, doc_id or 0))
        found += [(item, r, None if no_id else i, -s) for r, (s, no_id, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(found, key=str)


@pytest.mark.parametrize("lot_rows", [1024, 7])
def test_ranking_equals_scoring_every_document(spark, docs, rows, monkeypatch, lot_rows):
    monkeypatch.setattr(ranked_search, "LOT_ROWS", lot_rows)
    monkeypatch.setattr(ranked_search, "BLOCK", 4)
    monkeypatch.setattr(ranked_search, "QUERY_LOT", 3)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    ranked = ranked_search.rank_documents(docs, items, k=5).collect()
    assert sorted(map(tuple, ranked), key=str) == plain_ranking(rows, ITEMS, 5)


def test_bounds_keep_blocks_closed():
    pick = random.Random(2)
    texts = [b"common " * pick.randint(1, 3) + (b"rare " if i % 50 == 0 else b"") + b"w " * (i % 9) for i in range(500)]
    lot = ranked_search.Lot(ranked_search._index_lot(list(range(500)), texts), {b"common": 1, b"rare": 500}, ranked_search.Impact(500, 4000))
    lists = list(lot.lists.values())
    everything, scores = ranked_search.lot_candidates(lists, 500, 0)
    least = int(np.sort(scores)[-10])
    for x in lists:
        x.opened, x.whole = {}, None
    found, best = ranked_search.lot_candidates(lists, 500, least)
    assert sorted(zip(found, best)) == sorted((d, s) for d, s in zip(everything, scores) if s >= least)
    common = lot.lists[b"common"]
    assert 0 < len(common.opened) and common.whole is None


def plain_collocations(rows, min_count, best):
    found, totals = {}, Counter()
    for _, text, lang, *_ in rows:
        counts = found.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, 5):
                counts.update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    ranked = []
    for lang, counts in found.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        inside = {p[i : i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * counts[p[i : i + k]]}
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                cuts = [(2000000 * a // (counts[p[:k]] + counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p))]
                score, _, left, right = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:best], 1):
            ranked.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(ranked)


@pytest.mark.parametrize("trie_phrases", [1_000_000, 40])
def test_phrases_equal_counting_every_sequence(docs, rows, monkeypatch, trie_phrases):
    monkeypatch.setattr(phrases, "TRIE_PHRASES", trie_phrases)
    monkeypatch.setattr(phrases, "CHUNK_WORDS", 500)
    found = phrases.collocations(docs, min_count=4, best=60).collect()
    assert sorted(map(tuple, found)) == plain_collocations(rows, 4, 60)


def test_empty_tables(spark, docs):
    none, items = docs.limit(0), spark.createDataFrame([(1, "the")], "item_id long, text string")
    assert exact_copies.mark_copies(none).collect() == []
    assert phrases.collocations(none).collect() == []
    assert ranked_search.rank_documents(none, items).collect() == []
    assert ranked_search.rank_documents(docs, items.limit(0)).collect() == []
