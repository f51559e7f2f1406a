"""Corpus operators against plain Python versions on small rows made up for the tests."""

import datetime as dt
import itertools
import math
import os
import random
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kpiforge.llm import (
    components,
    main_text,
    mixing,
    near_duplicates,
    packing,
    quality_rules,
    similar_vectors,
    token_lengths,
    toxic_passages,
    url_lists,
    weak_labels,
)
from kpiforge.llm.tokens import TokenIds

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, kept string"


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=pick.randint(2, 7))) for _ in range(n))


def odd_documents() -> list[tuple]:
    """NULLs, empty, blank, short and very long texts, ties, copies and near copies."""
    base = prose(1, 200)
    near = base.replace(base.split()[50], "changed", 1)
    texts = [base, base, near, prose(2, 60), "", None, " \n\t", "one two", "one two", "a\n\na", prose(3, 30_000), "x " * 500,
             "line of words here\n" * 9, "tab\tand\x0bother  blanks \n", "### $$$ %%% " * 30, "The <|endoftext|> mark"]
    rows = [(i, t, "ab"[i % 2] if i % 5 else None, "z") for i, t in enumerate(texts)]
    return [*rows, rows[0], (None, base, "a", "z"), (None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_documents(), DOCS).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_text_rules_equal_plain_counts(spark, docs, none):
    trusted = spark.createDataFrame([(0,), (3,), (None,)], "doc_id long")
    got = quality_rules.judge_documents(docs, trusted).collect()
    assert len(got) == docs.count()
    for row in got:
        text = row["text"] or ""
        words = WORD.findall(text)
        windows: dict = {}
        for i in range(len(words) - 7):
            windows.setdefault(tuple(words[i : i + 8]), []).append(i)
        repeated = {j for at in windows.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (row["n_words"], row["word_chars"]) == (len(words), sum(map(len, words)))
        assert row["n_symbols"] == sum(text.count(c) for c in "#*$%&|<>")
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == len(repeated)
        assert row["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (row["kept"] and row["base_failed"])
    assert quality_rules.judge_documents(none, trusted).count() == 0
    assert quality_rules.passing_documents(docs, trusted).columns == docs.columns


def brute_classes(rows):
    sets = []
    for _, text, *_ in rows:
        w = WORD.findall(text or "")
        n = min(5, len(w))
        sets.append({tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if w else set())
    forest, links = components.Forest(), [0] * len(rows)
    for i, j in itertools.combinations(range(len(rows)), 2):
        if sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
            forest.link(i, j)
            links[i] += 1
            links[j] += 1
    least: dict = {}
    for i, row in enumerate(rows):
        if row[0] is not None:
            least[forest.root(i)] = min(row[0], least.get(forest.root(i), row[0]))
    return [(row[0], least.get(forest.root(i), row[0]), links[i]) for i, row in enumerate(rows)]


def test_near_duplicates_equal_all_pairs(spark, docs, none, monkeypatch):
    pick = random.Random(5)
    rows = odd_documents()
    words = prose(9, 120).split()
    for i in range(100, 180):  # near copies with changed words on both sides of the threshold
        copy = list(words)
        for k in pick.sample(range(120), pick.randint(0, 6)):
            copy[k] = f"w{i}x{k}"
        rows.append((i, " ".join(copy), "a", "z"))
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 3000)  # several blocks for the group
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(((r["doc_id"], r["class_id"], r["n_links"]) for r in got), key=repr) == sorted(brute_classes(rows), key=repr)
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.columns == docs.columns and left.where("doc_id IN (1, 2, 8)").count() == 0
    assert near_duplicates.near_duplicate_classes(none).count() == 0


def test_one_row_of_every_near_duplicate_class_stays(spark):
    """Repeated rows, near copies that share an id and copies without one leave one row a class."""
    other = prose(21, 150)
    rows = odd_documents() + [(0, odd_documents()[2][1], "b", "z"), (None, other, "a", "z"), (None, other, "b", "z"), (None, other + " end", "a", "z")]
    least: dict = {}
    for (doc_id, text, *_), (_, class_id, links) in zip(rows, brute_classes(rows)):
        if WORD.search(text or ""):
            least.setdefault((class_id, text if not links else ""), []).append(doc_id)
    want = [class_id for class_id, _ in least]
    left = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows * 2, DOCS)).collect()
    assert sorted((r["doc_id"] for r in left if WORD.search(r["text"] or "")), key=repr) == sorted(want, key=repr)
    # Without words nothing is alike, but repeated rows of one id and text leave one.
    wordless = [r["doc_id"] for r in left if not WORD.search(r["text"] or "")]
    assert sorted(wordless, key=repr) == [4, 5, 6, None, None]


def test_pruning_schedule_keeps_likely_pairs():
    for k, m in near_duplicates.least_matches(0.8, 1e-9, 30, 150):
        chance = sum(math.comb(k + 1, i) * 0.8**i * 0.2 ** (k + 1 - i) for i in range(m))
        assert chance < 1e-9 <= chance + math.comb(k + 1, m) * 0.8**m * 0.2 ** (k + 1 - m)


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(300)] + [(1000, i) for i in range(1001, 1100)] + [(5, 5), (None, 3), (7, 6)]
    got = components.connected_components(spark.createDataFrame(edges, "a long, b long").repartition(7)).collect()
    assert {r["node"]: r["root"] for r in got} == {i: 0 for i in range(301)} | {i: 1000 for i in range(1000, 1100)}


def test_similar_vectors_equal_all_pairs(spark, monkeypatch):
    pick = np.random.default_rng(3)
    centres = pick.normal(size=(12, 8))
    vectors = [(centres[i % 12] + pick.normal(size=8) * 0.25).tolist() for i in range(400)]
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [None, *[1.0] * 7], [1.0, 2.0], vectors[0], [1e30 * x for x in vectors[1]]]
    rows = [(i, v, "x") for i, v in enumerate(vectors + odd)] + [(None, vectors[2], "x"), (3, vectors[3], "x")]
    monkeypatch.setattr(similar_vectors, "TREE_SIZE", 60)
    got = similar_vectors.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n_links string"))
    unit = []
    for _, v, _ in rows:
        ok = v and None not in v and np.isfinite(v).all() and any(v)
        unit.append(np.array(v) / np.linalg.norm(v) if ok else None)
    forest, links = components.Forest(), [0] * len(rows)
    for i, j in itertools.combinations(range(len(rows)), 2):
        if unit[i] is not None and unit[j] is not None and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= 0.9:
            forest.link(i, j)
            links[i] += 1
            links[j] += 1
    least: dict = {}
    for i, row in enumerate(rows):
        if row[0] is not None:
            least[forest.root(i)] = min(row[0], least.get(forest.root(i), row[0]))
    want = [(r[0], links[i], least.get(forest.root(i), r[0])) for i, r in enumerate(rows)]
    assert sorted(((r["vec_id"], r["n_links"], r["component_id"]) for r in got.collect()), key=repr) == sorted(want, key=repr)
    assert similar_vectors.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_blocks_meet_without_being_sent_to_each_partner(spark, scratch):
    centres = np.eye(3).tolist() + [[0.9, 0.1, 0.0]]
    rows = [(i, [i], [1], c, 0.01, bytes(24)) for i, c in enumerate(centres)]
    schema = "block long, row_id array<long>, copies array<long>, centre array<double>, radius double, vectors binary"
    spark.createDataFrame(rows, schema).write.parquet(scratch)
    pairs = similar_vectors._pairs_in_reach(spark.read.parquet(scratch), 0.9)
    assert {(r["block"], r["other_block"]) for r in pairs.collect()} == {(i, i) for i in range(4)} | {(0, 3)}
    assert "Exchange" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_source_mix_meets_targets(spark, docs, none):
    rows = [(i, prose(i, 5 + i % 40), "big" if i % 3 else f"s{i % 7}", "z") for i in range(900)] + [(900, None, None, "z")]
    got = mixing.mix_sources(spark.createDataFrame(rows, DOCS)).toPandas()
    sizes = got.groupby("source", dropna=False)["size"].sum()
    names = sorted(x for x in sizes.index if isinstance(x, str))
    size = [int(sizes[n]) for n in names] + [0]
    weight = [(5, 2, 1)[i % 3] for i in range(len(size))]
    target, free, left = [0.0] * len(size), set(range(len(size))), 1.5 * sum(size)
    while free:
        share = {i: left * weight[i] / sum(weight[j] for j in free) for i in free}
        full = {i for i in free if share[i] > 2 * size[i]}
        for i in full or free:
            target[i] = 2 * size[i] if full else share[i]
        left -= sum(2 * size[i] for i in full)
        free = free - full if full else set()
    for name, want in zip(names, target):
        part = got[got.source == name]
        assert abs(part.target.iloc[0] - want) < 1e-6 and abs(part.taken.sum() - want) <= 45
    assert (got.taken <= 2 * got["size"]).all()
    assert mixing.mix_sources(docs).count() == docs.count() and mixing.mix_sources(none).count() == 0
    assert mixing.repeat_documents(docs).columns == docs.columns


def library_ids(text: str | None) -> list[int]:
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return library.encode(text or "", add_special_tokens=False).ids


def test_packing_holds_every_piece_once(spark, docs, none):
    got = packing.pack_documents(docs).toPandas()
    want = []
    for doc_id, text, *_ in odd_documents():
        whole = np.append(np.array(library_ids(text), dtype="<u4"), np.uint32(2)).astype("<u4")
        first = (len(whole) - 1) % 1024 + 1
        cuts = [0, *range(first, len(whole) + 1, 1024)]
        want += [(doc_id, k, a, b - a, zlib.crc32(whole[a:b].tobytes())) for k, (a, b) in enumerate(itertools.pairwise(cuts))]
    rows = [tuple(None if v != v else int(v) for v in r) for r in got[packing.PIECE].itertuples(index=False)]
    assert sorted(rows, key=repr) == sorted(want, key=repr)
    got = got.sort_values(["sequence_id", "offset"])
    end = got.offset + got.length
    assert (end.groupby(got.sequence_id).shift(1).fillna(0) == got.offset).all() and end.max() <= 1024
    assert packing.pack_documents(none).count() == 0


def test_fillings_use_all_pieces_and_few_sequences():
    pick = random.Random(4)
    for _ in range(40):
        capacity = pick.randint(5, 60)
        counts = [0] + [pick.choice([0, 0, 1, 3, 50]) for _ in range(capacity)]
        left = list(counts)
        fillings = packing.dominant_fillings(left, capacity) + packing.best_fit_fillings(left, capacity)
        used = [0] * (capacity + 1)
        for runs, times in fillings:
            assert sum(size * n for size, n in runs) <= capacity
            for size, n in runs:
                used[size] += n * times
        assert used == counts
        rooms: list[int] = []  # best fit, piece by piece
        for size in (i for i in range(capacity, 0, -1) for _ in range(counts[i])):
            best = min((r for r in rooms if r >= size), default=None)
            if best is None:
                rooms.append(capacity - size)
            else:
                rooms[rooms.index(best)] -= size
        assert sum(t for _, t in fillings) <= len(rooms)


def test_context_totals_equal_truncation(spark, docs):
    lengths = [len(library_ids(t)) for _, t, *_ in odd_documents()]
    for r in token_lengths.context_totals(token_lengths.length_histogram(docs)).collect():
        limit = r["length"]
        assert r["share_within"] == pytest.approx(sum(n <= limit for n in lengths) / len(lengths))
        assert r["n_docs"] == lengths.count(limit) and r["docs_longer"] == sum(n > limit for n in lengths)
        assert r["tokens"] == sum(n for n in lengths if n <= limit)
        assert r["truncated_tokens"] == sum(min(n, limit) for n in lengths)


def test_maximal_segments_follow_their_definition():
    """The segments split at the best one, again and again, as the definition says."""

    def split(x, at):
        best = max(((sum(x[i:j]), i - j, -i) for i in range(len(x)) for j in range(i + 1, len(x) + 1)), default=(0, 0, 0))
        if best[0] <= 0:
            return []
        i = -best[2]
        j = i - best[1]
        return split(x[:i], at) + [(at + i, at + j, best[0])] + split(x[j:], at + j)

    pick = random.Random(8)
    for _ in range(300):
        x = [pick.choice([-5, -3, -2, -1, 1, 2, 4]) + pick.random() / 64 for _ in range(pick.randint(0, 14))]
        got = toxic_passages.maximal_segments(np.array(x))
        want = split(x, 0)
        assert [g[:2] for g in got] == [w[:2] for w in want]
        assert np.allclose([g[2] for g in got], [w[2] for w in want])


def test_toxicity_on_held_out_rows(spark, docs, none):
    """Made-up texts; a few nonsense words stand for insults."""
    pick = random.Random(6)
    rows, labels = [], []
    for i in range(1500):
        words = prose(i, 80).split()
        if toxic := i % 6 == 0:
            for k in pick.sample(range(80), 4):
                words[k] = pick.choice(["zorgling", "quuxhead", "vrnxface"])
        rows.append((i, " ".join(words), "a", "z"))
        labels.append((i, int(toxic)))
    table, marks = spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, "doc_id long, toxic int")
    lexicon = toxic_passages.learn_lexicon(table, marks)
    scored = toxic_passages.score_toxicity(table, lexicon).where(toxic_passages.held_out(F.col("doc_id"))).collect()
    assert len(scored) > 300
    assert sum((r["toxicity"] >= 0.7) != (r["doc_id"] % 6 == 0) for r in scored) <= 0.02 * len(scored)
    odd = toxic_passages.score_toxicity(docs, lexicon)
    assert odd.where("toxicity BETWEEN 0 AND 1").count() == docs.count()
    assert toxic_passages.learn_lexicon(none, marks).base_rate == 0


def test_every_toxic_passage_of_a_long_text_is_found(spark):
    """Made-up scores; nonsense words stand for insults."""
    lexicon = toxic_passages.Lexicon(np.zeros(1 << 18), 0.5, decay=1.0, scale=0.5, base_rate=0.1)
    insults = ["zorgling", "quuxhead", "vrnxface", "blortish"]
    for word in insults:
        lexicon.scores[toxic_passages.Stems(1 << 18)[word]] = 5.0
    passage, calm = " ".join(insults), "mm " * 400
    texts = [calm + passage + " " + calm + passage + " " + calm, calm + insults[0], calm + " ".join(insults[:1] * 6)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    two, once, often = toxic_passages.score_toxicity(table, lexicon).orderBy("doc_id").collect()
    assert [(p["start"], p["end"], p["score"]) for p in two["toxic_passages"]] == [(400, 404, 18.0), (804, 808, 18.0)]
    assert often["toxicity"] > once["toxicity"]


def test_url_list_is_read_as_of_the_fetch_time(spark):

    def day(n: int) -> dt.datetime:
        return dt.datetime(2024, 1, n)

    entries = [("example.com", "block", day(5)), ("example.com/", "remove", day(9)), ("ok.example.com", "allow", day(1)),
               ("Example.com/bad", "block", day(2)), (None, "block", day(1)), ("other.org", "block", None)]
    rows = [("http://www.example.com/x", day(4)), ("http://www.example.com/x", day(5)), ("http://www.example.com/x", day(9)),
            ("https://u@ok.example.com:80/q?z#f", day(6)), ("http://example.com/bad/page", day(3)), ("no url", day(3)),
            (None, day(3)), ("http://example.com", None), ("http://example.com/bad/page", day(3))]
    captures = spark.createDataFrame([(i, *r, "clash") for i, r in enumerate(rows)], "id int, url string, fetched_at timestamp, action string")
    listed = spark.createDataFrame(entries, "key string, action string, listed_at timestamp")
    got = url_lists.judge_captures(captures, listed).orderBy("id").collect()
    assert [r["matched_key"] for r in got] == [
        None, "example.com", None, "ok.example.com", "example.com/bad", None, None, None, "example.com/bad"]
    assert [r["blocked"] for r in got] == [False, True, False, False, True, False, False, False, True]


def test_main_text_leaves_out_what_surrounds_the_article():
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href=x>Menu</a></li></ul></nav>
      <header><h1>Site</h1></header><div class="cookie-notice">We use cookies</div>
      <main><article><h1>Head &amp; line</h1><p>First   <b>bold</b>\n text of some length here.<p>Short.
      <ul><li>Point one</li></ul><form><input>Form</form><script>var a = "</p>";</script></article>
      <section id="comments"><p>A reader writes a long comment about this article here.</p></section></main>
      <aside>Side</aside><footer>&copy; x</footer></body></html>"""
    assert main_text.main_text(page) == "Head & line\nFirst bold text of some length here.\nShort.\nPoint one"
    assert [main_text.main_text(x) for x in (None, "", "<p>", "<nav>a</nav>", "plain &lt;text", "<div><p>only one</div>")] == [
        "", "", "", "", "plain <text", "only one"]


def test_main_text_is_the_whole_article():
    long = [prose(i, 60) for i in range(4)]
    inner = "".join(f"<p>{x}</p>" for x in long)
    want = "\n".join(["Head", "A short lead.", *long])
    for body in (f'<div class="body">{inner}</div>', f"<section>{inner}</section>", f"<blockquote>{inner}</blockquote>"):
        for tag in ("article", "main", "div"):
            page = f"<body><nav><a>Menu</a></nav><div>Site name</div><{tag}><h1>Head</h1><p>A short lead.</p>{body}</{tag}></body>"
            assert main_text.main_text(page) == want, (tag, body[:20])
    menu = "".join(f"<li><a href=x>Topic {i}</a></li>" for i in range(9))
    page = f"<body><div><ul>{menu}</ul><div><h1>Head</h1><p>A short lead.</p><div>{inner}</div></div></div></body>"
    assert main_text.main_text(page) == want


def test_main_text_keeps_wrappers_named_after_what_they_hold_beside_it():
    long = [prose(i, 60) for i in range(3)]
    text, want = "<h1>Head</h1>" + "".join(f"<p>{x}</p>" for x in long), "\n".join(["Head", *long])
    share = '<div class="share"><p>Tell your friends</p></div>'
    for page in (
        f'<div class="content has-sidebar">{text}{share}</div>',
        f'<div class="content-sidebar-wrap"><article>{text}{share}</article><div class="sidebar"><p>More to read</p></div></div>',
        f'<article class="post no-share">{text}{share}</article>',
        f'<article><div class="has-related">{text}</div>{share}</article>',
        f'<article>{text}</article><section id="comments">{"".join(f"<article><p>{prose(i, 50)}</p></article>" for i in range(9))}</section>',
    ):
        assert main_text.main_text(f"<body><nav><a>Menu</a></nav>{page}</body>") == want, page[:60]


def test_main_text_keeps_article_parts_whatever_they_are_called():
    long = [prose(i, 60) for i in range(3)]
    text = "".join(f"<p>{x}</p>" for x in long)
    want = "\n".join(["Head", *long])
    comments = "".join(f"<div><p>{prose(i, 90)}</p></div>" for i in range(9))
    for page in (
        f'<article><h1 id="market-share">Head</h1>{text}</article>',
        f'<article><h1>Head</h1><section id="search">{text}</section></article>',
        f"<main><header><h1>Head</h1></header>{text}</main>",
        f'<article><h1>Head</h1>{text}<div class="user-comments">{comments}</div></article>',
        f'<article class="with-comments"><h1>Head</h1>{text}</article><div id="comments">{comments}</div>',
        f'<div><div><h1>Head</h1></div>{text.replace("p>", "div>")}</div>',
    ):
        assert main_text.main_text(f"<body><nav><a>Menu</a></nav>{page}</body>") == want, page[:60]
    linked = f'<article><p>See <a class="related">this page</a> first.</p>{text}</article>'
    assert main_text.main_text(linked) == "\n".join(["See this page first.", *long])
    twice = "<article><p>One paragraph in each of two equal articles of a page.</p></article>" * 2
    assert main_text.main_text(f"<main>{twice}</main>").count("equal") == 2


def test_main_text_of_deep_and_unclosed_markup():
    items = [f"item {i} of a list" for i in range(8000)]
    started = time.process_time()
    assert main_text.main_text("<ul>" + "".join(f"<li>{x}" for x in items)).split("\n") == items
    assert main_text.main_text("<b><div>text" * 8000 + "</i>" * 8000) .count("text") > 5000
    assert time.process_time() - started < 10


def test_main_text_of_a_table(spark):
    """Made-up pages, also a repeated one and one without anything."""
    rows = [(1, "u", "<p>a &amp; b</p>", 0), (1, "u", "<p>a &amp; b</p>", 0), (None, None, None, 0), (2, "v", "", 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = [tuple(r) for r in main_text.extract_main_text(pages).collect()]
    assert got == [(1, "u", "a & b", 5), (1, "u", "a & b", 5), (None, None, "", 0), (2, "v", "", 0)]
    assert main_text.extract_main_text(pages.limit(0)).collect() == []


def test_toxic_words_count_inside_unspaced_text(spark):
    """Letters without meaning; one made-up word stands for an insult."""
    rows = [(i, prose(i, 20) + (" zzyxw" if i % 2 else ""), "a", "z") for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, toxic int")
    lexicon = toxic_passages.learn_lexicon(spark.createDataFrame(rows, DOCS), labels)
    known = toxic_passages.WordScores(lexicon)
    run = prose(900, 80).replace(" ", "")
    for place in range(40, 60):
        assert known.of(run[:place] + "zzyxw" + run[place:]).max() > 2
    assert known.of(run).max() < 1


def test_vote_posteriors_equal_plain_expectation_maximisation():
    counts = {"++": 60, "+-": 9, "-+": 7, "--": 20, "0+": 5, "+0": 4}
    good = {p: 0.05 if "-" in p else 0.95 for p in counts}
    for _ in range(100):
        likely = {}
        sides = [(good, 1), ({p: 1 - g for p, g in good.items()}, 0)]
        for p in counts:
            scores = []
            for side, _ in sides:
                total = sum(side[q] * n for q, n in counts.items())
                score = (total + 1) / (sum(counts.values()) + 2)
                for h, vote in enumerate(p):
                    if vote != "0":
                        same, any_vote = (sum(side[q] * n for q, n in counts.items() if q[h] in kinds) for kinds in (vote, "+-"))
                        score *= (same + 1) / (any_vote + 2)
                scores.append(score)
            likely[p] = scores[0] / sum(scores)
        good = likely
    assert weak_labels.vote_posteriors(counts) == pytest.approx(good, abs=1e-6)


def test_classifier_learns_from_votes(spark, docs, none):
    """Made-up good prose and made-up symbol noise."""
    rows = [(i, prose(i, 60).replace(" ", "### " if i % 5 == 0 else " ") + ".", "a", "z") for i in range(400)]
    got = weak_labels.classify_quality(spark.createDataFrame(rows, DOCS)).collect()
    assert sum(r["kept"] != (r["doc_id"] % 5 != 0) for r in got) <= 4
    assert weak_labels.classify_quality(docs).count() == docs.count()
    assert weak_labels.classify_quality(none).count() == 0


def test_ids_equal_those_of_the_tokenizers_library():
    ids = TokenIds(os.environ["TOKENIZER_DIR"])
    for text in ["a b", " a", "a ", "a  b", "a\nb", "a \nb", "a\n b", "\n\na", "it's\t1 2", "é ü x", "\n", " ", "x\n"]:
        assert list(np.frombuffer(ids.encode(text), dtype="<u4")) == ids.encoding.encode_ordinary(text), repr(text)
