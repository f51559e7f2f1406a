"""Mixing sources to target weights with nested hash thresholds.

Every source gets a word budget.  Documents have a fixed random place between 0 and
1; a source takes the documents below its threshold one time more than the others.
The threshold comes from histograms of words by place: the first one finds the
bucket in which the budget runs out, the next one refines only that bucket.  No
document is sorted or moved to find the thresholds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from kpiforge.llm.frames import free_name
from kpiforge.llm.text import count_words
from kpiforge.session import materialize

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2
RESULTS = ["size", "source_size", "target", "taken"]
#: Hash bits that each of the nested histograms resolves.
LEVELS = (14, 16, 16, 17)


def place(doc_id: Column, text: Column) -> Column:
    """A document's fixed random place, a number of 63 bits."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, text, F.lit("mix")), 1)


def source_targets(
    sizes: DataFrame, *, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE, most_repeats: int = MOST_REPEATS
) -> DataFrame:
    """Word targets for ``sizes(source, source_size)``, one row per source.

    Sources in code point order, NULL last, take ``weights`` in turn and share
    ``total_share`` times all words by weight.  A target stops at ``most_repeats``
    times its source's words, and the excess goes to the others by weight until none
    is above.  That ends with one rate per weight: sources are filled in the order of
    the rate at which they are full, and the first rate that the rest can keep holds.
    """
    in_order = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.get(F.array(*(F.lit(float(w)) for w in weights)), F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights))))
    full = most_repeats * F.col("source_size")
    sized = sizes.withColumn("weight", weight).withColumn("full", full.cast("double"))
    by_rate = Window.orderBy(F.col("full") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_rate.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    budget = total_share * F.sum("source_size").over(everything)
    rest_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rate = (budget - F.coalesce(F.sum("full").over(before), F.lit(0.0))) / rest_weight
    rated = sized.withColumn("rate", rate)
    lasting = F.max(F.when(F.col("rate") * F.col("weight") <= F.col("full"), F.col("rate"))).over(everything)
    target = F.least("full", F.coalesce(lasting * F.col("weight"), F.col("full")))
    return rated.withColumn("target", target).select("source", "source_size", "target")


def fill_budgets(places: DataFrame, budgets: DataFrame) -> DataFrame:
    """The largest threshold per source whose documents fit its budget.

    ``places(source, place, size)`` are the documents and ``budgets(source, budget)``
    the words to take.  Returns ``source``, ``below`` (documents with a smaller place
    are taken) and ``left`` (the words still missing, less than the next document has).
    """
    state = budgets.select("source", F.col("budget").cast("double").alias("left"), F.lit(0).cast("long").alias("below"))
    state, used = materialize(state, "thresholds"), 0
    for bits in LEVELS:
        parent = 1 << (63 - used)
        used += bits
        width = 1 << (63 - used)
        edge = state.select(F.col("source").alias("s"), F.col("below").alias("from"))
        within = (F.col("place") >= F.col("from")) & (F.col("place") - F.col("from") <= parent - 1)
        inside = places.join(edge, F.col("source").eqNullSafe(F.col("s")) & within)
        start = F.col("place") - F.pmod(F.col("place"), F.lit(width))
        histogram = inside.groupBy("s", start.alias("start")).agg(F.sum("size").alias("words"))
        histogram = histogram.withColumn("upto", F.sum("words").over(Window.partitionBy("s").orderBy("start")))
        joined = state.join(histogram, F.col("source").eqNullSafe(F.col("s")), "left")
        fits = F.col("upto") <= F.col("left")
        state = joined.groupBy("source", "left", "below").agg(
            F.coalesce(F.max(F.when(fits, F.col("upto"))), F.lit(0)).alias("taken"),
            F.min(F.when(~fits, F.col("start"))).alias("edge"),
        )
        no_edge = F.lit((1 << 63) - 1) if used == LEVELS[0] else F.col("below")
        below = F.coalesce("edge", no_edge).alias("below")
        state = state.select("source", (F.col("left") - F.col("taken")).alias("left"), below)
        state = materialize(state, "thresholds")
    return state


def source_thresholds(places: DataFrame, targets: DataFrame) -> DataFrame:
    """Which documents of a source are taken once more than its ``whole`` takes.

    Those are the documents with a place below ``below``, and of the others those of
    at most ``small`` words with a place below ``small_below``.  The second threshold
    fills the gap that a long document at the edge of the first one leaves.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = targets.withColumn("whole", whole.cast("long"))
    budget = F.col("target") - F.col("whole") * F.col("source_size")
    first = fill_budgets(places, state.select("source", budget.alias("budget")))
    first = first.select(F.col("source").alias("s1"), "below", F.floor(F.col("left") / 4).alias("small"), "left")
    rest = places.join(first, F.col("source").eqNullSafe(F.col("s1")))
    rest = rest.where("place >= below AND size <= small").select("source", "place", "size")
    second = fill_budgets(rest, first.select(F.col("s1").alias("source"), F.col("left").alias("budget")))
    second = second.select(F.col("source").alias("s2"), F.col("below").alias("small_below"))
    state = state.join(first.drop("left"), F.col("source").eqNullSafe(F.col("s1")))
    state = state.join(second, F.col("source").eqNullSafe(F.col("s2"))).drop("s1", "s2")
    return materialize(state, "thresholds")


def mix_sources(docs: DataFrame) -> DataFrame:
    """How many words of every document the mix takes, for ``docs(doc_id, text, source, ...)``.

    Adds ``size`` (words of the text, 0 for NULL), ``source_size``, ``target`` (both of
    the document's source) and ``taken``, which is 0, 1 or 2 times the size.  Columns of
    ``docs`` with these names are replaced.  A source's taken words differ from its
    target by less than the smallest documents left over have, unless few are left
    (rows with equal id and text share a place and count as one document here).  NULL
    is a source of its own; empty tables give empty results; places depend on id and
    text only, so reruns agree.
    """
    docs = docs.drop(*RESULTS)
    spot, key = free_name(docs, "_place"), free_name(docs, "_source")
    sized = docs.withColumn("size", count_words(F.col("text"))).withColumn(spot, place(F.col("doc_id"), F.col("text")))
    places = materialize(sized.select("source", F.col(spot).alias("place"), "size"), "places")
    totals = places.groupBy("source").agg(F.sum("size").alias("source_size"))
    chosen = source_thresholds(places, source_targets(totals)).withColumnRenamed("source", key)
    mixed = sized.join(chosen, F.col("source").eqNullSafe(F.col(key)))
    extra = (F.col(spot) < F.col("below")) | ((F.col("size") <= F.col("small")) & (F.col(spot) < F.col("small_below")))
    times = F.col("whole") + extra.cast("long")
    return mixed.withColumn("taken", F.col("size") * times).select(*(f"`{c}`" for c in docs.columns), *RESULTS)


def repeat_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus itself: every row of ``docs`` as often as the mix takes it.

    Documents without words add nothing to any budget and are left out.
    """
    columns = [free_name(docs, f"_{i}") for i in range(len(docs.columns))]
    used = ("doc_id", "text", "source")
    renamed = docs.toDF(*columns).withColumnsRenamed({c: o for c, o in zip(columns, docs.columns) if o in used})
    copies = F.sequence(F.lit(1), (F.col("taken") / F.col("size")).cast("int"))
    repeated = mix_sources(renamed).where("taken > 0").withColumn("taken", F.explode(copies))
    return repeated.drop(*RESULTS).toDF(*docs.columns)
