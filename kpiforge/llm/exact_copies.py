"""Exact copies of texts, found by ever finer groups.

A text with a length of its own, or with a beginning of its own among texts of its
length, has no copy.  Only the texts that share both with another one are hashed in
full.  Everything here is a Spark SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from kpiforge.llm.frames import free_name
from kpiforge.session import materialize

#: Characters of a text's beginning that are compared first.
BEGINNING = 64
#: Bits of the filter that names the shared beginnings: 4 MB, whatever the number of texts.
FILTER_BITS = 1 << 25
#: A group with more than this share of all rows is looked up in a broadcast table of fewer than 1 / share rows.
HOT_SHARE = 0.001
RESULTS = ["keep_id", "group_size", "kept"]


def plain_blanks(text: Column) -> Column:
    """The text with every run of blanks (space and the controls 9 to 13) as one space; empty for NULL."""
    longer_runs = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    return F.regexp_replace(F.coalesce(text, F.lit("")), longer_runs, " ")


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with plain blanks, in lower-case hex digits."""
    return F.sha2(plain_blanks(text), 256)


def _bit(plain: Column) -> Column:
    """The filter's bit for a text's length and beginning, counted from 1."""
    return F.pmod(F.xxhash64(F.octet_length(plain), F.left(plain, F.lit(BEGINNING))), F.lit(FILTER_BITS)) + 1


def _shared_beginnings(docs: DataFrame) -> DataFrame:
    """Bitmaps (``part``, ``bits``) with the bits of all lengths and beginnings that several rows share."""
    plain = plain_blanks(F.col("text"))
    sketches = docs.select(F.octet_length(plain).alias("length"), F.left(plain, F.lit(BEGINNING)).alias("beginning"))
    shared = sketches.groupBy("length", F.xxhash64("length", "beginning").alias("hash")).count().where("count > 1")
    bit = F.pmod("hash", F.lit(FILTER_BITS)) + 1
    return shared.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")
    )


def _is_set(bits: Column, place: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.coalesce(byte.bitwiseAND(F.pow(F.lit(2), place % 8).cast("int")) != 0, F.lit(False))


def mark_copies(docs: DataFrame) -> DataFrame:
    """Which row stays of every group of equal texts in ``docs(doc_id, text, ...)``.

    Texts are equal when they are identical after every run of blanks becomes one
    space; NULL counts as empty.  Returns one row per row of ``docs`` with its columns
    other than ``text`` and

    * ``keep_id``: the smallest ``doc_id`` of the group (NULL only if no row has one),
    * ``group_size``: its number of rows,
    * ``kept``: true for exactly one row of the group, one with that id.

    Columns of ``docs`` with these names are replaced.  The texts are read twice and
    never shuffled: a filter of fixed size, built from lengths and beginnings, tells
    each task which texts to hash in full.  Where it has more shared beginnings than
    bits, more texts are hashed and the result is the same.
    """
    docs = docs.drop(*RESULTS)
    others = [f"`{c}`" for c in docs.columns if c.lower() != "text"]
    plain, bit, row, digest, part, bits = (free_name(docs, f"_{n}") for n in ("plain", "bit", "row", "digest", "part", "bits"))
    filters = _shared_beginnings(docs).toDF(part, bits)
    texts = docs.select(*others, plain_blanks(F.col("text")).alias(plain), _bit(plain_blanks(F.col("text"))).alias(bit))
    met = texts.join(F.broadcast(filters), F.bitmap_bucket_number(F.col(bit)) == F.col(part), "left")
    may_repeat = _is_set(F.col(bits), F.bitmap_bit_position(F.col(bit)))
    hashed = met.select(
        *others,
        F.monotonically_increasing_id().alias(row),
        F.when(may_repeat, F.unhex(F.sha2(F.col(plain), 256))).alias(digest),
    )
    hashed = materialize(hashed, "text-hashes")

    first = F.struct(F.col("doc_id").isNull(), F.col("doc_id").alias("id"), F.col(row).alias("row"))
    groups = hashed.where(F.col(digest).isNotNull()).groupBy(digest).agg(F.min(first).alias("first"), F.count("*").alias("n"))
    groups = groups.select(digest, F.col("first.id").alias("keep_id"), F.col("first.row").alias("first_row"), F.col("n").alias("group_size"))
    is_hot = F.col("group_size") > HOT_SHARE * hashed.count()
    hot = F.broadcast(groups.where(is_hot))

    def placed(rows: DataFrame) -> DataFrame:
        return rows.select(*others, "keep_id", "group_size", (F.col(row) == F.col("first_row")).alias("kept"))

    alone = hashed.where(F.col(digest).isNull())
    alone = alone.select(*others, F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"))
    ordinary = hashed.where(F.col(digest).isNotNull()).join(hot, digest, "left_anti").join(groups.where(~is_hot), digest)
    return alone.unionAll(placed(hashed.join(hot, digest))).unionAll(placed(ordinary))
