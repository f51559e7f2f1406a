"""All pairs of similar vectors, found by walking two cover trees at once.

A cover tree nests a set of vectors in balls whose radii halve from level to level.
Two balls whose centres are further apart than the search distance plus both
covering radii hold no similar pair, so the walk leaves them out together with
everything below.  What remains are exactly the pairs at the threshold or above.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from kpiforge.llm.components import Forest, connected_components
from kpiforge.llm.frames import batches_of
from kpiforge.session import materialize

#: Vectors that one tree holds at most on average; two trees meet in one task.
TREE_SIZE = 8192
#: Vectors whose balls form the top level; their number bounds what the driver sees.
MOST_CELLS = 256
#: Bytes of tree pairs that a task takes from Spark at once.
BATCH_BYTES = 16 * 1024 * 1024
#: Room for rounding when bounds are compared; pairs are always decided by their cosine.
SLACK = 1e-9


@dataclass
class Ball:
    """A node of the tree: its centre's row, the exact radius that covers its rows, and smaller balls."""

    centre: int
    radius: float
    rows: np.ndarray
    children: list[Ball] = field(default_factory=list)


def build_tree(vectors: np.ndarray, rows: np.ndarray, reach: float, leaf: int = 64) -> Ball:
    """Cover tree of ``vectors[rows]``; balls below a node have at most half its ``reach``.

    The first row of a node is its centre.  Children are chosen greedily: each takes
    the rows within half the reach that no earlier child took.  Nodes of at most
    ``leaf`` rows, and nodes that hardly divide, are not divided further.
    """
    centre = vectors[rows[0]]
    radius = float(np.sqrt(np.maximum(0, 2 - 2 * (vectors[rows] @ centre)).max()))
    node = Ball(int(rows[0]), radius, rows)
    reach = min(reach, 2 * radius)
    if len(rows) <= leaf or radius <= SLACK:
        return node
    left, groups = rows, []
    while len(left) and len(groups) <= 64:
        near = vectors[left] @ vectors[left[0]] >= 1 - (reach / 2) ** 2 / 2
        near[0] = True
        groups.append(left[near])
        left = left[~near]
    if len(left):
        groups.append(left)  # scattered rows, which no small number of balls covers
    if len(groups) > 1:
        node.children = [
            Ball(int(g[0]), float(np.sqrt(np.maximum(0, 2 - 2 * (vectors[g] @ vectors[g[0]])).max())), g)
            if len(g) > len(rows) // 2
            else build_tree(vectors, g, reach / 2, leaf)
            for g in groups
        ]
    return node


def _shortened(units: np.ndarray) -> np.ndarray:
    """The first half of every vector and the length of the rest; their products are never below the cosine."""
    half = units.shape[1] // 2
    return np.column_stack([units[:, :half], np.linalg.norm(units[:, half:], axis=1)]).astype(np.float32)


def _at_least(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs with cosine of at least ``threshold``, in double precision.

    Short vectors in single precision rule most pairs out; where they do not, all cosines are computed.
    """
    if a.shape[1] >= 16 and len(a) * len(b) >= 4096:
        x, y = np.nonzero(_shortened(a) @ _shortened(b).T >= threshold - 1e-4)
        if len(x) <= len(a) * len(b) // 64:
            near = np.einsum("ij,ij->i", a[x], b[y]) >= threshold
            return x[near], y[near]
    return np.nonzero(a @ b.T >= threshold)


def similar_pairs(a: np.ndarray, b: np.ndarray, tree_a: Ball, tree_b: Ball, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs ``(of a, of b)`` with cosine of at least ``threshold``.

    With one tree on both sides every pair comes once and no row meets itself.
    """
    same = tree_a is tree_b
    reach = math.sqrt(2 - 2 * threshold) + SLACK
    walk = [(tree_a, tree_b)]
    while walk:
        p, q = walk.pop()
        apart = math.sqrt(max(0.0, 2 - 2 * float(a[p.centre] @ b[q.centre])))
        if apart > reach + p.radius + q.radius:
            continue
        twins = same and p is q
        if p.children and (len(p.rows) >= len(q.rows) or not q.children):
            if twins:
                walk += [(x, y) for i, x in enumerate(p.children) for y in p.children[i:]]
            else:
                walk += [(x, q) for x in p.children]
        elif q.children:
            walk += [(p, y) for y in q.children]
        else:
            for start in range(0, len(p.rows), 1024):
                rows = p.rows[start : start + 1024]
                x, y = _at_least(a[rows], b[q.rows], threshold)
                x, y = rows[x], q.rows[y]
                if twins:
                    x, y = x[x < y], y[x < y]
                if len(x):
                    yield x, y


def _usable_rows(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The usable vectors of each dimension: their positions and their values as stored."""
    kind = pa.float32() if pa.types.is_float32(column.type.value_type) else pa.float64()
    values = column.flatten().cast(kind, safe=False).to_numpy(zero_copy_only=False)  # NULL becomes NaN
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes[sizes > 0]):
        rows = np.nonzero(sizes == size)[0]
        vectors = values[starts[rows][:, None] + np.arange(size)]
        usable = np.isfinite(vectors).all(axis=1) & vectors.any(axis=1)
        yield rows[usable], vectors[usable]


def _units(vectors: np.ndarray) -> np.ndarray:
    """The rows scaled to length 1 in double precision."""
    out = vectors.astype(np.float64)
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _in_cells(centres: dict[int, np.ndarray]):
    """Give every usable vector its nearest centre of the same dimension; others have no cell."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, kept = [None] * len(batch), [None] * len(batch)
            for rows, vectors in _usable_rows(batch.column(1)):
                if not len(rows):
                    continue
                size = vectors.shape[1]
                nearest = np.argmax(_units(vectors) @ centres[size].T, axis=1)
                for i, cell, vector in zip(rows.tolist(), nearest.tolist(), vectors):
                    cells[i], kept[i] = size * MOST_CELLS + cell, vector.tobytes()
            columns = [batch.column(0), pa.array(cells, pa.int64()), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "cell", "vector"])

    return assign


def _matrix(vectors: bytes, count: int, size: int) -> np.ndarray:
    """Unit rows from the stored values of ``count`` vectors of dimension ``size``."""
    kind = np.float32 if len(vectors) == 4 * count * size else np.float64
    return _units(np.frombuffer(vectors, dtype=kind).reshape(count, size))


def _blocks(table: pa.Table) -> pa.Table:
    """One row for the vectors of a block, with a ball that covers them."""
    vectors = b"".join(table["vector"].to_pylist())
    units = _matrix(vectors, len(table), table["cell"][0].as_py() // MOST_CELLS)
    centre = units.mean(axis=0)
    radius = float(np.linalg.norm(units - centre, axis=1).max())
    members = {name: pa.array([table[name].to_pylist()], pa.list_(table.schema.field(name).type)) for name in MEMBER}
    return pa.table({
        "block": table["block"].slice(0, 1),
        **members,
        "centre": pa.array([centre.tolist()], pa.list_(pa.float64())),
        "radius": pa.array([radius], pa.float64()),
        "vectors": pa.array([vectors], pa.binary()),
    })


#: What a block knows of each of its vectors besides the values.
MEMBER = ["row_id", "copies", "digest", "first_id"]


def _meet(threshold: float):
    """Per pair of blocks: links of every vector and a spanning forest of them."""

    def load(ids: list[int], copies: list[int], vectors: bytes, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, Ball]:
        rows = _matrix(vectors, len(ids), size)
        return np.array(ids, dtype=np.int64), np.array(copies, dtype=np.int64), rows, build_tree(rows, np.arange(len(rows)), 2.0)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, one = None, None
        for batch in batches:
            for row in range(len(batch)):
                pair = batch.slice(row, 1).to_pylist()[0]
                if pair["block"] != first:  # a block meets all its partners in turn
                    first, one = pair["block"], load(pair["row_id"], pair["copies"], pair["vectors"], pair["size"])
                alone = pair["block"] == pair["other_block"]
                two = one if alone else load(pair["other_row_id"], pair["other_copies"], pair["other_vectors"], pair["size"])
                (ids_a, copies_a, a, tree_a), (ids_b, copies_b, b, tree_b) = one, two
                links_a = np.zeros(len(ids_a), dtype=np.int64)
                links_b = links_a if alone else np.zeros(len(ids_b), dtype=np.int64)
                forest, edges = Forest(), []
                for x, y in similar_pairs(a, b, tree_a, tree_b, threshold):
                    np.add.at(links_a, x, copies_b[y])
                    np.add.at(links_b, y, copies_a[x])
                    edges += [(i, j) for i, j in zip(ids_a[x].tolist(), ids_b[y].tolist()) if forest.link(i, j)]
                sides = [(ids_a, links_a)] + ([] if alone else [(ids_b, links_b)])
                rows = [(i, None, n) for ids, found in sides for i, n in zip(ids.tolist(), found.tolist()) if n]
                rows += [(i, j, 0) for i, j in edges]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([r[k] for r in rows], pa.int64()) for k in range(3)], names=["row_id", "other", "links"]
                    )

    return join


def _centres(vectors: DataFrame, n_cells: int) -> dict[int, np.ndarray]:
    """Up to ``n_cells`` well-spread vectors per dimension, from a sample of 16 times as many."""
    sample = vectors.orderBy(F.xxhash64("vec_id", "vector")).limit(16 * n_cells).select("vector").toArrow()
    out = {}
    for _, rows in _usable_rows(sample["vector"].combine_chunks()):
        if not len(rows):
            continue
        points, chosen = _units(rows), [0]
        nearest = points @ points[0]
        while len(chosen) < min(n_cells, len(points)):
            chosen.append(int(np.argmin(nearest)))
            nearest = np.maximum(nearest, points @ points[chosen[-1]])
        out[points.shape[1]] = points[chosen]
    return out


def _pairs_in_reach(blocks: DataFrame, threshold: float) -> DataFrame:
    """Every block beside itself and each partner that its covering ball does not rule out.

    The stored blocks are read again for every partner instead of being sent to it, so
    the pairs take no room on disk however many they are.
    """
    one = blocks.select("block", "row_id", "copies", "vectors", "centre", "radius", F.size("centre").alias("size"))
    two = blocks.select(*(F.col(c).alias(f"other_{c}") for c in one.columns if c != "size"))
    squares = F.zip_with("centre", "other_centre", lambda x, y: (x - y) * (x - y))  # NULL for other dimensions
    apart = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))
    reach = math.sqrt(2 - 2 * threshold) + SLACK
    meet = (F.col("block") <= F.col("other_block")) & (apart <= F.col("radius") + F.col("other_radius") + reach)
    return one.join(two.hint("shuffle_replicate_nl"), meet).drop("centre", "radius", "other_centre", "other_radius")


def similar_vectors(embeddings: DataFrame, *, threshold: float = 0.9) -> DataFrame:
    """Links and components of all rows of ``embeddings(vec_id, embedding, ...)``.

    Two vectors are linked if their cosine in double precision is at least
    ``threshold``.  Vectors that are NULL, empty or zero or hold NULL or non-finite
    components link with nothing, nor do vectors of different dimension.  Returns per
    row ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (the
    smallest vec_id reachable by links) and ``kept`` (vec_id = component_id).

    Equal vectors count as one with so many copies, so a vector that much of the
    table repeats costs no more than any other.  The top level of the tree divides
    the vectors into cells around well-spread centres, chosen from a bounded sample;
    any choice gives the same links.  Cells too large for one task are split into
    blocks.  Pairs of blocks that the covering radii rule out never meet; the others
    meet in tasks that return counts and spanning forests instead of pairs.
    """
    rows = embeddings.select("vec_id", F.col("embedding").alias("vector"))
    n_cells = min(MOST_CELLS, rows.count() // TREE_SIZE + 1)
    centres = _centres(rows.where("vector IS NOT NULL AND size(vector) > 0"), n_cells)
    sizes = set(rows.select(F.size("vector").alias("n")).where("n > 0").distinct().toPandas()["n"].tolist())
    for missing in sizes - centres.keys():
        centres[missing] = np.eye(1, missing)
    id_type = rows.schema["vec_id"].dataType.simpleString()
    placed = rows.mapInArrow(_in_cells(centres), f"vec_id {id_type}, cell long, vector binary")
    placed = materialize(placed.withColumn("digest", F.unhex(F.sha2("vector", 256))), "placed")
    usable = placed.where("vector IS NOT NULL")

    counts = usable.groupBy("cell").agg(F.approx_count_distinct("digest").alias("n")).collect()
    split = {r["cell"]: r["n"] // TREE_SIZE + 1 for r in counts} or {0: 1}
    parts = F.create_map(*(F.lit(x).cast("long") for item in split.items() for x in item))
    distinct = usable.groupBy("cell", "digest", "vector").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    block = F.xxhash64("cell", F.pmod(F.xxhash64("digest"), parts[F.col("cell")]))
    numbered = distinct.withColumn("row_id", F.monotonically_increasing_id()).withColumn("block", block)
    blocks = materialize(numbered.groupBy("block").applyInArrow(
        _blocks,
        f"block long, row_id array<long>, copies array<long>, digest array<binary>, first_id array<{id_type}>, "
        "centre array<double>, radius double, vectors binary",
    ), "blocks")

    with batches_of(embeddings.sparkSession, BATCH_BYTES):
        links_of = _pairs_in_reach(blocks, threshold).mapInArrow(_meet(threshold), "row_id long, other long, links long")
        found = materialize(links_of, "links")

    links = found.groupBy("row_id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("row_id").alias("a"), F.col("other").alias("b")))
    members = blocks.select(F.inline(F.arrays_zip(*MEMBER)))
    named = members.join(links, "row_id", "left")
    named = named.join(groups.select(F.col("node").alias("row_id"), "root"), "row_id", "left")
    least = named.where("root IS NOT NULL").groupBy(F.col("root").alias("r")).agg(F.min("first_id").alias("least"))
    named = named.join(least, F.col("root") == F.col("r"), "left").select(
        "digest",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("least", "first_id").alias("component_id"),
    )
    linked = usable.select("vec_id", "digest").join(named, "digest").select("vec_id", "n_links", "component_id")
    unusable = placed.where("vector IS NULL").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(unusable).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
