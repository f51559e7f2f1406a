"""Rate feed normalization, batch-by-batch loading (against a plain sequential loop) and gap filling."""

import datetime as dt
import random
import uuid

import pytest
from pyspark.sql import functions as F

from kpiforge.operators.incremental import incremental_window
from kpiforge.plans import queries, rates
from kpiforge.plans.rate_sync import sync_rates
from kpiforge.sources.catalog import ensure_namespace
from kpiforge.sources.rates import FeedFormatError, first_loaded, normalize_rate_feed

FEED = "KEY string, FREQ string, CURRENCY string, TIME_PERIOD string, OBS_VALUE string, landed_at timestamp"


def feed_rows(spark, rows):
    return spark.createDataFrame([("k", "D", *r) for r in rows], FEED)


def test_normalize_drops_unusable_values(spark):
    feed = feed_rows(spark, [
        ("brl", "2018-01-05", "4.25", None), (" BRL", "2018-01-08", "4.5", None),
        ("BRL", "2018-01-09", "", None), ("BRL", "2018-01-10", "NaN", None), ("BRL", "2018-01-11", "0", None),
        ("BRL", "2018-1-12", "1.0", None), ("BRL", "2018-01-15", None, None), ("BRL", "2018-01-16", "abc", None),
    ])
    rows = sorted(normalize_rate_feed(feed).collect())
    assert [(r["rate_date"], r["currency"], r["rate_per_eur"]) for r in rows] == [
        (dt.date(2018, 1, 5), "BRL", 4.25), (dt.date(2018, 1, 8), "BRL", 4.5), (dt.date(2018, 1, 11), "BRL", 0.0),
    ]


def test_normalize_rejects_wrong_header(spark):
    with pytest.raises(FeedFormatError, match="TIME_PERIOD, OBS_VALUE"):
        normalize_rate_feed(spark.createDataFrame([("1", "2")], "a string, b string"))


def test_normalize_empty_feed(spark):
    assert normalize_rate_feed(spark.createDataFrame([], FEED)).count() == 0


def sequential_load(rows, start, end):
    """Plain loop over batches: the definition the closed form must equal."""
    stored, marks = {}, {}
    for batch in sorted({r[3] for r in rows}):
        offered = {}
        for date, cur, value, landed in rows:
            if landed != batch or not (start <= date <= end):
                continue
            mark = marks.get(cur)
            if (mark is None or date > mark) and (cur, date) not in stored:
                key = (cur, date)
                offered[key] = min(value, offered.get(key, value))
        stored.update(offered)
        for (cur, date) in offered:
            marks[cur] = max(marks.get(cur, date), date)
    return stored


def test_batch_replay_equals_sequential_loop_on_whole_feed(spark, data_dir):
    feed = spark.read.parquet(f"{data_dir}/sf0.001/rate_quotes.parquet")
    got = {(r["currency"], r["rate_date"]): r["rate_per_eur"] for r in rates.loaded_quotes(feed).collect()}
    rows = [tuple(r) for r in normalize_rate_feed(feed, keep=["landed_at"]).collect()]
    want = sequential_load(rows, dt.date(2016, 1, 1), dt.date(2018, 12, 31))
    assert got == want


def test_batch_replay_edge_cases(spark):
    t = [dt.datetime(2024, 1, d) for d in range(1, 6)]
    feed = feed_rows(spark, [
        ("BRL", "2018-01-02", "4.0", t[0]), ("BRL", "2018-01-02", "3.0", t[0]),   # two values in one batch
        ("BRL", "2018-01-01", "9.0", t[1]),                                        # late quote below the mark
        ("BRL", "2018-01-02", "5.0", t[1]),                                        # revision of a stored day
        ("USD", "2018-01-01", "1.1", t[1]), ("USD", "2018-01-05", "1.2", t[2]),
        ("BRL", "2019-01-01", "4.4", t[3]),                                        # after the end date
        ("BRL", "2015-12-31", "4.4", t[3]),                                        # before the default start
        ("BRL", "2018-01-03", "NaN", t[4]), ("BRL", "2018-01-04", "4.2", t[4]),
    ])
    got = {(r["currency"], str(r["rate_date"])): r["rate_per_eur"] for r in rates.loaded_quotes(feed).collect()}
    assert got == {("BRL", "2018-01-02"): 3.0, ("USD", "2018-01-01"): 1.1, ("USD", "2018-01-05"): 1.2,
                   ("BRL", "2018-01-04"): 4.2}


def test_replay_above_stored_marks_adds_nothing_twice(spark, data_dir):
    feed = spark.read.parquet(f"{data_dir}/sf0.001/rate_quotes.parquet")
    stored = rates.loaded_quotes(feed)
    assert rates.loaded_quotes(feed, stored=stored).count() == 0


def test_incremental_window(spark):
    t = dt.datetime(2024, 1, 1)
    source = spark.createDataFrame([
        (dt.date(2018, 1, 1), "BRL", 1.0, t), (dt.date(2018, 1, 2), "BRL", 1.0, t), (dt.date(2018, 1, 2), "BRL", 1.0, t),
        (dt.date(2015, 1, 2), "USD", 1.0, t), (dt.date(2016, 1, 1), "USD", 1.0, t), (dt.date(2019, 1, 1), "USD", 1.0, t),
    ], "rate_date date, currency string, rate_per_eur double, landed_at timestamp")
    target = spark.createDataFrame([(dt.date(2018, 1, 1), "BRL", 1.0)], "rate_date date, currency string, rate_per_eur double")
    out = incremental_window(source, target, ["currency"], "rate_date", "2016-01-01", "2018-12-31").collect()
    assert sorted((r["currency"], str(r["rate_date"])) for r in out) == [
        ("BRL", "2018-01-02"), ("BRL", "2018-01-02"), ("USD", "2016-01-01")]
    assert incremental_window(target.withColumn("landed_at", F.lit(t)), target, ["currency"], "rate_date",
                              "2016-01-01", "2018-12-31").count() == 0


def test_fallback_source(spark, scratch):
    good = feed_rows(spark, [("BRL", "2018-01-05", "3.9", None)])
    breaks_late = spark.range(0, 9, numPartitions=1).select(F.when(F.col("id") == 8, F.raise_error(F.lit("torn file"))).otherwise("x").alias("x"))
    bad = [("absent", lambda s: s.read.parquet(f"{scratch}/absent")), ("torn", lambda s: breaks_late)]
    label, df = first_loaded(spark, [*bad, ("fallback", lambda s: good)], lambda feed: feed)
    assert label == "fallback" and df.count() == 1
    with pytest.raises(RuntimeError, match="no rate source.*absent.*torn"):
        first_loaded(spark, bad, lambda feed: feed)


def test_a_sync_keeps_the_earliest_quote_and_never_changes_it(spark, scratch):
    name = f"sync_{uuid.uuid4().hex[:8]}"
    ensure_namespace(spark, name, scratch)
    t = [dt.datetime(2024, 1, d) for d in (1, 2)]
    first = [("NOK", "2016-03-01", "9.5", t[1]), ("NOK", "2016-03-01", "9.7", t[0]), ("NOK", "2016-03-01", "9.6", t[0])]
    later = [*first, ("NOK", "2016-03-01", "1.0", t[0]), ("NOK", "2016-03-04", "9.9", t[1])]
    for rows, last in ((first, dt.date(2016, 3, 3)), (later, dt.date(2016, 3, 4)), (later, dt.date(2016, 3, 4))):
        feed = feed_rows(spark, rows)
        sync_rates(spark, f"{name}.rates", f"{name}.log", [("primary", lambda s: feed)], ["NOK"], last, t[0])
    assert {(str(r["rate_date"]), r["rate_per_eur"]) for r in spark.table(f"{name}.rates").collect()} == {("2016-03-01", 9.6), ("2016-03-04", 9.9)}
    assert [tuple(r)[3:] for r in spark.table(f"{name}.log").orderBy("run").collect()] == [
        ("primary", 3, 1, 1), ("primary", 1, 1, 2), ("up to date", 0, 0, 2)]


def test_revision_report(spark):
    t = [dt.datetime(2024, 1, d) for d in range(1, 5)]
    feed = feed_rows(spark, [
        ("BRL", "2018-01-02", "4.0", t[0]), ("BRL", "2018-01-02", "4.0", t[1]),
        ("BRL", "2018-01-02", "4.5", t[2]), ("BRL", "2018-01-02", "4.7", t[3]), ("BRL", "2018-01-02", "4.6", t[3]),
        ("USD", "2018-01-02", "1.0", t[0]), ("USD", "2018-01-02", "1.0", t[2]),
    ])
    rows = rates.revision_report(feed).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["currency"], r["stored_rate"], r["revisions"], r["last_offered_rate"]) == ("BRL", 4.0, 3, 4.7)
