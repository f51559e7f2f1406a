"""Near-duplicate texts: a Jaccard join on word shingles with Bayesian pruning.

A text is the set of its five-word shingles.  MinHash bands propose groups of
texts that may be alike.  Within a group, pairs compare their MinHash values a few
at a time and are dropped as soon as the posterior probability of reaching the
threshold falls below a tolerance; the remaining pairs are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from kpiforge.llm.components import Forest, connected_components
from kpiforge.llm.frames import free_name, sorted_groups
from kpiforge.llm.text import WORD, WordHashes
from kpiforge.session import materialize

SHINGLE = 5
BANDS, ROWS = 30, 5
#: Distinct shingles that one block of a large group holds, 8 bytes each.
BLOCK_SHINGLES = 1_000_000

_random = np.random.default_rng(20_240_101)
MULTIPLIERS = _random.integers(1, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
OFFSETS = _random.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64)


def shingles(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's five-word shingles.

    A text of one to four words is one shingle; a text without words has none.
    """
    h = hashes.of(WORD.findall(text or ""))
    if not len(h):
        return h
    span = min(SHINGLE, len(h))
    out = np.zeros(len(h) - span + 1, dtype=np.uint64)
    for k in range(span):
        out = (out ^ h[k : len(h) - span + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return np.unique(out)


def minhashes(values: np.ndarray) -> np.ndarray:
    """32-bit MinHash values of a set of 64-bit hashes."""
    best = np.full(len(MULTIPLIERS), np.iinfo(np.uint64).max)
    for start in range(0, len(values), 512):
        block = values[start : start + 512, None] * MULTIPLIERS[None, :] + OFFSETS[None, :]
        np.minimum(best, block.min(axis=0), out=best)
    return (best >> np.uint64(32)).astype(np.uint32)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: a 128-bit name of its shingle set, the set's size and the MinHash values."""
    hashes = WordHashes()
    for batch in batches:
        names, sizes, values = [], [], []
        for text in batch.column("text").to_pylist():
            s = shingles(text, hashes)
            names.append(xxhash.xxh128_digest(s.tobytes()) if len(s) else None)
            sizes.append(len(s))
            values.append(minhashes(s).tobytes() if len(s) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_hash"), pa.array(names, pa.binary()), pa.array(sizes, pa.int64()), pa.array(values, pa.binary())],
            names=["doc_id", "text_hash", "name", "size", "minhash"],
        )


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per set and band: the hash of the band's values."""
    for batch in batches:
        for start in range(0, batch.num_rows, 2000):
            part = batch.slice(start, 2000)
            keys = [
                xxhash.xxh64_intdigest(m[4 * ROWS * b : 4 * ROWS * (b + 1)], seed=b) >> 1
                for m in part.column("minhash").to_pylist()
                for b in range(BANDS)
            ]
            names = part.column("name").take(pa.array(np.repeat(np.arange(part.num_rows), BANDS)))
            yield pa.RecordBatch.from_arrays([names, pa.array(keys, pa.int64())], names=["name", "band"])


def least_matches(threshold: float, tolerance: float, step: int, values: int) -> list[tuple[int, int]]:
    """After every ``step`` values compared, the matches a pair needs to stay a candidate.

    With a uniform prior, the similarity of a pair with m of k values equal reaches
    ``threshold`` with probability P(Binomial(k + 1, threshold) <= m).
    """
    out = []
    for k in range(step, values + 1, step):
        total, m = 0.0, 0
        while True:
            total += math.comb(k + 1, m) * threshold**m * (1 - threshold) ** (k + 1 - m)
            if total >= tolerance:
                break
            m += 1
        out.append((k, m))
    return out


def alike_pairs(a: dict, b: dict, same: bool, threshold: float, schedule: list[tuple[int, int]], tile: int = 512):
    """Index pairs of sets of two blocks with Jaccard similarity of at least ``threshold``, tile by tile."""
    for i in range(0, len(a["sets"]), tile):
        for j in range(i if same else 0, len(b["sets"]), tile):
            left, right = a["minhash"][i : i + tile], b["minhash"][j : j + tile]
            (first, needed), *later = schedule
            equal = np.zeros((len(left), len(right)), dtype=np.uint8)
            for c in range(first):
                equal += left[:, c, None] == right[None, :, c]
            x, y = np.nonzero(equal >= needed)
            if same and i == j:
                x, y = x[x < y], y[x < y]
            matches = equal[x, y].astype(np.int64)
            for k, needed in later:
                matches += (left[x, first:k] == right[y, first:k]).sum(axis=1)
                stay, first = matches >= needed, k
                x, y, matches = x[stay], y[stay], matches[stay]
            if len(x):
                keep = exact_similarity(a["sets"][i : i + tile], b["sets"][j : j + tile], x, y) >= threshold - 1e-12
                yield x[keep] + i, y[keep] + j


def exact_similarity(left: list[np.ndarray], right: list[np.ndarray], x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Jaccard similarity of the pairs ``left[x], right[y]``.

    Few pairs are intersected one by one; many share one product of membership
    matrices, taken over slices of the shingles that occur on both sides.
    """
    if len(x) <= 64:
        common = np.array([len(np.intersect1d(left[i], right[j], assume_unique=True)) for i, j in zip(x, y)])
    else:
        ux, px = np.unique(x, return_inverse=True)
        uy, py = np.unique(y, return_inverse=True)
        both = np.intersect1d(np.concatenate([left[i] for i in ux]), np.concatenate([right[j] for j in uy]))
        counts = np.zeros((len(ux), len(uy)), dtype=np.float32)
        for start in range(0, len(both), 8192):
            part = both[start : start + 8192]
            sides = []
            for sets, used in ((left, ux), (right, uy)):
                member = np.zeros((len(used), len(part)), dtype=np.float32)
                for row, i in enumerate(used):
                    s = sets[i][np.searchsorted(sets[i], part[0]) : np.searchsorted(sets[i], part[-1], "right")]
                    at = np.searchsorted(part, s)
                    member[row, at[part[at] == s]] = 1
                sides.append(member)
            counts += sides[0] @ sides[1].T
        common = counts[px, py].astype(np.int64)
    sizes = np.array([len(left[i]) + len(right[j]) for i, j in zip(x, y)])
    return common / (sizes - common)


def _join_blocks(threshold: float, tolerance: float):
    """Per pair of blocks of a group: links per set, weighted by copies, and a spanning forest of the links."""
    schedule = least_matches(threshold, tolerance, 30, BANDS * ROWS)

    def block(table: pa.Table, number: int) -> dict:
        rows = table.filter(pa.compute.equal(table["block"], number))
        values = rows["minhash"].to_pylist()
        return {
            "name": rows["name"].to_pylist(),
            "copies": np.array(rows["copies"].to_pylist(), dtype=np.int64),
            "sets": [np.frombuffer(s, dtype=np.uint64) for s in rows["shingles"].to_pylist()],
            "minhash": np.frombuffer(b"".join(values), dtype=np.uint32).reshape(len(values), -1),
        }

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, low, high), table in sorted_groups(batches, ["root", "low", "high"]):
            a = block(table, low)
            b = a if low == high else block(table, high)
            links = [np.zeros(len(side["name"]), dtype=np.int64) for side in (a, b)]
            if low == high:
                links[1] = links[0]
            forest, edges = Forest(), []
            for x, y in alike_pairs(a, b, low == high, threshold, schedule):
                np.add.at(links[0], x, b["copies"][y])
                np.add.at(links[1], y, a["copies"][x])
                for i, j in zip(x.tolist(), y.tolist()):
                    if forest.link(a["name"][i], b["name"][j]):
                        edges.append((a["name"][i], b["name"][j]))
            sides = [(a, links[0])] + ([] if low == high else [(b, links[1])])
            counts = [(n, None, int(c)) for side, found in sides for n, c in zip(side["name"], found) if c]
            rows = counts + [(p, q, 0) for p, q in edges]
            if rows:
                kinds = (pa.binary(), pa.binary(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names=["name", "other", "links"]
                )

    return join


def _named_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        values = [shingles(t, hashes).tobytes() for t in batch.column("text").to_pylist()]
        rest = [c for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in rest), pa.array(values, pa.binary())], names=[*rest, "shingles"]
        )


def _linked_rows(docs: DataFrame, threshold: float, tolerance: float = 1e-9) -> DataFrame:
    """Rows of ``docs(doc_id, text, ...)`` with the class of their shingle set.

    Returns ``doc_id``, ``text_hash``, ``name`` (of the set; NULL without words),
    ``class_id``, ``n_links`` and ``first``: id and text hash of the class's first
    row, ordered by id with NULL last.  Without words the last three are NULL.

    Copies are joined once per distinct shingle set.  A pair at the threshold shares
    none of the 30 bands with probability 7e-6, more similar ones less often.  Large
    groups are cut into blocks that are joined pairwise in separate tasks, and tasks
    return counts and spanning forests instead of pairs.
    """
    source = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = materialize(
        source.mapInArrow(_sketches, f"doc_id {id_type}, text_hash long, name binary, size long, minhash binary"), "sketches"
    )
    sets = rows.where("name IS NOT NULL").groupBy("name").agg(
        F.count("*").alias("copies"),
        F.min("doc_id").alias("least"),
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first"),
        F.first("size").alias("size"),
        F.first("minhash").alias("minhash"),
    )
    sets = materialize(sets, "shingle-sets")

    bands = sets.select("name", "minhash").mapInArrow(_bands, "name binary, band long")
    centres = bands.groupBy("band").agg(F.min("name").alias("a"), F.count("*").alias("n")).where("n > 1")
    stars = bands.join(centres, "band").where("name <> a").select("a", F.col("name").alias("b"))
    groups = connected_components(stars).select("root", F.col("node").alias("name"))

    members = groups.join(sets, "name")
    blocks = members.groupBy("root").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("n_blocks"))
    members = members.join(blocks, "root").withColumn("block", F.pmod(F.xxhash64("name"), "n_blocks").cast("int"))
    members = members.select("root", "name", "copies", "minhash", "block", "n_blocks", "first.doc_id", "first.text_hash")
    texts = source.where("text IS NOT NULL").join(
        members.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("h"), *members.columns[:-2]),
        F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("h")),
    )
    texts = texts.dropDuplicates(["doc_id", "text_hash"]).select("text", *members.columns[:-2])
    with_sets = texts.mapInArrow(
        _named_shingles, "root binary, name binary, copies long, minhash binary, block int, n_blocks int, shingles binary"
    )
    partner = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    work = (
        with_sets.withColumn("partner", partner)
        .withColumn("low", F.least("block", "partner"))
        .withColumn("high", F.greatest("block", "partner"))
        .repartition("root", "low", "high")
        .sortWithinPartitions("root", "low", "high")
        .select("root", "low", "high", "block", "name", "copies", "minhash", "shingles")
    )
    found = materialize(
        work.mapInArrow(_join_blocks(threshold, tolerance), "name binary, other binary, links long"), "links"
    )
    links = found.groupBy("name").agg(F.sum("links").alias("links"))
    classes = connected_components(found.select(F.col("name").alias("a"), F.col("other").alias("b")))
    named = (
        sets.select("name", "copies", "least", "first")
        .join(links, "name", "left")
        .join(classes.select(F.col("node").alias("name"), "root"), "name", "left")
        .withColumn("root", F.coalesce("root", "name"))
    )
    least = named.groupBy("root").agg(F.min("least").alias("class_id"), F.min("first").alias("first"))
    named = named.drop("first").join(least, "root").select(
        "name", "class_id", "first", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return rows.select("doc_id", "text_hash", "name").join(named, "name", "left")


def near_duplicate_classes(docs: DataFrame, *, threshold: float = 0.8, tolerance: float = 1e-9) -> DataFrame:
    """Class and number of links of every row of ``docs(doc_id, text, ...)``.

    Two rows are linked if the Jaccard similarity of their shingle sets is at least
    ``threshold``; a class is what links connect.  Returns ``doc_id``, ``text_hash``
    (``xxhash64`` of the text, which tells rows of one id apart), ``class_id`` (the
    smallest doc_id of the class), ``n_links`` (other rows linked directly, copies
    included) and ``kept`` (true where doc_id = class_id, so for all rows that share
    this id).  Rows without words link with nothing and keep their own id.  A NULL
    doc_id is allowed; a class of only such rows has no id.
    """
    class_id = F.coalesce("class_id", "doc_id")
    return _linked_rows(docs, threshold, tolerance).select(
        "doc_id",
        "text_hash",
        class_id.alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.col("doc_id").eqNullSafe(class_id).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, *, threshold: float = 0.8) -> DataFrame:
    """The rows of ``docs`` without all but one row of every near-duplicate class.

    A row with the smallest doc_id stays, one without an id only if the whole class
    has none.  Rows without words link with nothing and stay, but repeated rows of
    one id and text leave one row.
    """
    rows = _linked_rows(docs, threshold).where("name IS NOT NULL OR doc_id IS NOT NULL")
    is_first = F.col("first.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("first.text_hash") == F.col("text_hash"))
    rows = rows.select("doc_id", "text_hash", (F.col("name").isNull() | is_first).alias("stays"))
    # Rows of one id and text have one text, so they are all of one class.
    counted = rows.groupBy("doc_id", "text_hash", "stays").agg(F.count("*").alias("n")).where("NOT stays OR n > 1")
    counted = materialize(counted, "repeats")
    text_hash = free_name(docs, "_text_hash")

    def matching(found: DataFrame, how: str) -> DataFrame:
        copy = docs.select(*(F.col(f"`{c}`") for c in docs.columns), F.xxhash64("text").alias(text_hash))
        same = copy["doc_id"].eqNullSafe(found["doc_id"]) & (copy[text_hash] == found["text_hash"])
        return copy.join(found, same, how)

    repeated = matching(counted.where("stays"), "left_semi").dropDuplicates(["doc_id", text_hash])
    return matching(counted, "left_anti").union(repeated).drop(text_hash)
