"""Rate loads: replaying the landed feed batch by batch and reporting ignored revisions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.operators.incremental import replay_batches
from kpiforge.session import utc_literal
from kpiforge.sources.catalog import append_table, create_table_if_absent
from kpiforge.sources.rates import first_loaded, normalize_rate_feed

# Load window of the rate table: the default first day when a currency is not stored yet, and the last day.
RATE_START, RATE_END = "2016-01-01", "2018-12-31"
RATE_KEY = ["currency", "rate_date"]
BATCH = "landed_at"
PRIMARY, FALLBACK = "primary", "fallback"
RATE_SCHEMA = "rate_date date, currency string, rate_per_eur double, _source string, _ingested_at timestamp"


def loaded_quotes(feed: DataFrame, start: str = RATE_START, end: str = RATE_END, stored: DataFrame | None = None) -> DataFrame:
    """Quotes an insert-only, per-currency high-water-mark load stores from ``feed``.

    ``feed`` rows are landed feed rows with ``landed_at``; each landing time is
    one batch, applied in ascending order.  ``stored`` (optional) is the rate
    table already present; its marks bound the first batch.  Output:
    ``rate_date, currency, rate_per_eur, landed_at`` (the inserting batch).
    """
    rows = normalize_rate_feed(feed, keep=[BATCH])
    marks = None
    if stored is not None:
        marks = stored.groupBy("currency").agg(F.max("rate_date").alias("_hwm"))
    return replay_batches(rows, ["currency"], "rate_date", BATCH, ["rate_per_eur"], start, end, marks)


def rate_table(
    feed: DataFrame,
    source_label: str = PRIMARY,
    run_ts: dt.datetime | None = None,
    start: str = RATE_START,
    end: str = RATE_END,
) -> DataFrame:
    """The stored rate table after loading ``feed``: quotes plus ``_source`` and ``_ingested_at``."""
    stamp = utc_literal(run_ts) if run_ts else F.current_timestamp()
    return loaded_quotes(feed, start, end).select(
        "rate_date", "currency", "rate_per_eur", F.lit(source_label).alias("_source"), stamp.alias("_ingested_at")
    )


def _unseen_rows(feed: DataFrame, last_days: Mapping[str, dt.date]) -> DataFrame:
    """Feed rows that may be new, by conditions that Parquet scans can skip files with.

    Rows with a currency code not written as in the table stay for the exact test.
    """
    if not last_days or "CURRENCY" not in feed.columns:
        return feed
    code, day = F.col("CURRENCY"), F.col("TIME_PERIOD")
    newer = [(code == c) & (day > F.lit(last.isoformat())) for c, last in last_days.items()]
    return feed.where(reduce(lambda a, b: a | b, newer, code.isNull() | ~code.isin(list(last_days))))


def load_rates(
    spark: SparkSession,
    table: str,
    sources: Sequence[tuple[str, Callable[[SparkSession], DataFrame]]],
    loaded_at: dt.datetime,
    start: str = RATE_START,
    end: str = RATE_END,
) -> int:
    """Add the quotes after each currency's last stored day to ``table``; returns how many.

    The table is created if absent.  The first readable source is used, and its
    label and ``loaded_at`` are stored with each quote.  Stored quotes never change,
    so running it again on the same feed adds nothing.
    """
    create_table_if_absent(spark, table, RATE_SCHEMA)
    stored = spark.table(table)
    # One row per currency that the feed quotes.
    last_days = {r["currency"]: r["last"] for r in stored.groupBy("currency").agg(F.max("rate_date").alias("last")).collect()}
    last_days.pop(None, None)
    # The increment reads the table that it extends; it is written down before appending.
    label, fresh = first_loaded(spark, sources, lambda feed: loaded_quotes(_unseen_rows(feed, last_days), start, end, stored=stored))
    stamps = F.lit(label).alias("_source"), utc_literal(loaded_at).alias("_ingested_at")
    return append_table(fresh.select("rate_date", "currency", "rate_per_eur", *stamps), table)


def revision_report(feed: DataFrame, start: str = RATE_START, end: str = RATE_END) -> DataFrame:
    """Stored quotes that the feed re-sent later with a different value.

    For each stored (currency, rate_date), later rows are the normalized feed
    rows of that key landed after the batch that stored it.  One row per key
    with a differing later row: the stored rate, how many later rows differ,
    and the value of the latest-landed later row (ties to the larger value).
    """
    stored = loaded_quotes(feed, start, end).select(
        *RATE_KEY, F.col("rate_per_eur").alias("stored_rate"), F.col(BATCH).alias("_stored_at")
    )
    rows = normalize_rate_feed(feed, keep=[BATCH])
    later = rows.join(stored, RATE_KEY, "inner").where(F.col(BATCH) > F.col("_stored_at"))
    summary = later.groupBy(*RATE_KEY).agg(
        F.max("stored_rate").alias("stored_rate"),
        F.count_if(F.col("rate_per_eur") != F.col("stored_rate")).alias("revisions"),
        F.max(F.struct(BATCH, "rate_per_eur")).getField("rate_per_eur").alias("last_offered_rate"),
    )
    return summary.where(F.col("revisions") > 0).select(
        "currency", "rate_date", "stored_rate", F.col("revisions").cast("bigint"), "last_offered_rate"
    )


def export_rates_csv(daily_by_currency: DataFrame, currency: str, path: str) -> None:
    """Write one currency's quoted days as a headered CSV folder ``rate_date,currency,rate_per_eur``.

    ``daily_by_currency`` is the gap-filled series of every currency; filled
    days are left out.  Rows are written in date order; dates as
    ``yyyy-MM-dd`` and rates in a text form that reads back as the same double.
    """
    from kpiforge.functions.parsing import clean_code
    from kpiforge.sources.csv import write_csv

    quotes = daily_by_currency.where((F.col("currency") == clean_code(F.lit(currency))) & ~F.col("is_filled"))
    write_csv(
        quotes.orderBy("rate_date").select(
            F.date_format("rate_date", "yyyy-MM-dd").alias("rate_date"), "currency", "rate_per_eur"
        ),
        path,
    )
