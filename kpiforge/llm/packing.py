"""Packing documents into token sequences: dominance reduction, then best fit.

The plan is made from the number of pieces per length, which is a table of at most
``capacity`` rows however large the corpus is.  Documents then look up their places
by their rank among the pieces of equal length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from kpiforge.llm.tokens import TokenIds
from kpiforge.session import materialize

CAPACITY = 1024
END_OF_TEXT = 2
#: Pieces of one length that are ranked together.
RANKED_TOGETHER = 20_000

#: Runs (length, times) that fill a sequence, and how many sequences are filled so.
Filling = tuple[tuple[tuple[int, int], ...], int]


def dominant_fillings(counts: list[int], capacity: int) -> list[Filling]:
    """Take out of ``counts`` (pieces per length) the sets that dominate all others with the same piece.

    A piece belongs alone if no other fits beside it; with a partner that fills the
    sequence exactly; and with its longest fitting partner if no two pieces fit
    beside it.  Some best packing holds every such set, so fixing them costs nothing.
    What holds for one piece of a length holds for all until a length is used up.
    """
    fixed: list[Filling] = []
    changed = True
    while changed:
        changed = False
        for length in range(capacity, 0, -1):
            while counts[length]:
                room = capacity - length
                others = [(p, counts[p] - (p == length)) for p in range(1, room + 1) if counts[p] > (p == length)]
                shortest = [p for p, n in others[:2] for _ in range(min(n, 2))][:2]
                if not others:
                    runs, times = ((length, 1),), counts[length]
                elif others[-1][0] == room or len(shortest) < 2 or sum(shortest) > room:
                    partner = others[-1][0]
                    same = partner == length
                    runs = ((length, 2),) if same else ((length, 1), (partner, 1))
                    times = counts[length] // 2 if same else min(counts[length], counts[partner])
                else:
                    break
                for size, n in runs:
                    counts[size] -= n * times
                fixed.append((runs, times))
                changed = True
    return fixed


def best_fit_fillings(counts: list[int], capacity: int) -> list[Filling]:
    """Best fit for ``counts`` from long to short pieces: each goes where the least room that holds it is left.

    Sequences filled alike are handled together, so the work depends on the number of
    lengths and not on the number of pieces.
    """
    started: list[list[Filling]] = [[] for _ in range(capacity + 1)]  # by room left
    for length in range(capacity, 0, -1):
        left = counts[length]
        while left:
            room = next((r for r in range(length, capacity) if started[r]), capacity)
            runs, n = started[room].pop() if room < capacity else ((), left)
            each = room // length
            times = min(n, left // each)
            if times:
                started[room - each * length].append(((*runs, (length, each)), times))
                left -= times * each
            else:
                times = 1
                started[room - left * length].append(((*runs, (length, left)), 1))
                left = 0
            if n > times and room < capacity:
                started[room].append((runs, n - times))
    return [filling for level in started for filling in level]


def plan_places(counts: list[int], capacity: int) -> np.ndarray:
    """Where pieces go by length and rank: rows of length, first rank, first sequence, pieces a sequence, first offset."""
    counts = list(counts)
    fillings = dominant_fillings(counts, capacity) + best_fit_fillings(counts, capacity)
    places, sequence, ranked = [], 0, [0] * (capacity + 1)
    for runs, times in fillings:
        offset = 0
        for length, each in runs:
            places.append((length, ranked[length], sequence, each, offset))
            ranked[length] += each * times
            offset += each * length
        sequence += times
    return np.array(sorted(places), dtype=np.int64).reshape(-1, 5)


def _pieces(folder: str | None, capacity: int):
    """Cut encoded texts into pieces; all but the first have full length."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, end = TokenIds(folder), END_OF_TEXT.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                encoded = ids.encode(text) + end
                size, start = len(encoded) // 4, 0
                stop = (size - 1) % capacity + 1
                for piece in range((size - 1) // capacity + 1):
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(encoded[4 * start : 4 * stop])))
                    start, stop = stop, stop + capacity
            kinds = (batch.schema.field("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names=PIECE)

    return cut


PIECE = ["doc_id", "piece", "start", "length", "ids_crc32"]


def _placed(places: np.ndarray):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = int(places[:, 1].max(initial=0)) + 1  # above the first rank of every row
        order = places[:, 0] * span + places[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("length", "rank"))
            row = places[np.searchsorted(order, length * span + np.minimum(rank, span - 1), "right") - 1]
            turn = rank - row[:, 1]
            kept = [batch.column(c) for c in PIECE]
            sequence, offset = row[:, 2] + turn // row[:, 3], row[:, 4] + turn % row[:, 3] * length
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence), pa.array(offset)], names=[*PIECE, "sequence_id", "offset"])

    return place


def pack_documents(docs: DataFrame, *, capacity: int = CAPACITY, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the token ids of ``docs(doc_id, text, ...)`` into sequences of at most ``capacity``.

    A document is its byte-level BPE ids followed by id 2; NULL texts are empty.  Only
    longer documents are cut, into full pieces after a first one with the rest.
    Returns per piece ``doc_id``, ``piece``, ``start`` (ids of its document before it),
    ``length``, ``ids_crc32`` (of its ids as little-endian unsigned 32-bit numbers),
    ``sequence_id`` and ``offset``; sequences have no gaps.  Repeated rows are packed as
    often as they occur.  The vocabulary is read from ``tokenizer_dir`` (default: the
    environment variable TOKENIZER_DIR) on every executor.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long"
    pieces = docs.select("doc_id", "text").mapInArrow(_pieces(tokenizer_dir, capacity), schema)
    pieces = materialize(pieces, "pieces")
    counts = [0] * (capacity + 1)
    for length, n in pieces.groupBy("length").count().collect():  # at most one row per length
        counts[length] = n
    lots = sum(counts) // RANKED_TOGETHER + 1
    pieces = pieces.withColumn("lot", F.pmod(F.xxhash64(*PIECE), F.lit(lots)))
    sizes = pieces.groupBy("length", "lot").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("lot").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "lot", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    in_lot = F.row_number().over(Window.partitionBy("length", "lot").orderBy(*PIECE))
    ranked = pieces.withColumn("in_lot", in_lot).join(sizes, ["length", "lot"])
    ranked = ranked.select(*PIECE, (F.col("first") + F.col("in_lot") - 1).alias("rank"))
    return ranked.mapInArrow(_placed(plan_places(counts, capacity)), f"{schema}, sequence_id long, offset long")
