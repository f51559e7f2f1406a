"""Keeps a stored exchange-rate table current and logs what each run added."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.plans.rates import BATCH, RATE_SCHEMA, RATE_START
from kpiforge.session import utc_literal
from kpiforge.sources.catalog import append_table, create_table_if_absent
from kpiforge.sources.rates import first_loaded, normalize_rate_feed

LOG_SCHEMA = "run int, currency string, requested_from date, source string, offered bigint, inserted bigint, stored bigint"
UP_TO_DATE = "up to date"


def requested_quotes(feed: DataFrame, first_days: Mapping[str, dt.date], last_day: dt.date) -> DataFrame:
    """The feed's quotes of each currency from its first requested day on.

    The span of all requests is tested on the feed's own column, so that scans skip other files.
    """
    span = F.col("TIME_PERIOD").between(min(first_days.values()).isoformat(), last_day.isoformat())
    wanted = [F.col("currency").eqNullSafe(c) & (F.col("rate_date") >= F.lit(day)) for c, day in first_days.items()]
    return normalize_rate_feed(feed.where(span), keep=[BATCH]).where(reduce(or_, wanted))


def sync_rates(
    spark: SparkSession,
    table: str,
    log: str,
    sources: Sequence[tuple[str, Callable[[SparkSession], DataFrame]]],
    currencies: Sequence[str],
    last_day: dt.date,
    loaded_at: dt.datetime,
    first_day: dt.date = dt.date.fromisoformat(RATE_START),
) -> None:
    """Add the quotes after each currency's latest stored day, up to ``last_day``, to ``table``.

    Both tables are created if absent.  Of a day's quotes the earliest landed is stored,
    of equally early ones the smallest; stored quotes never change.  The first source that
    can be read to its end is used, and none if every currency is up to date.  ``log``
    gets a row per currency with the rows offered and inserted and the rows then stored.
    """
    create_table_if_absent(spark, table, RATE_SCHEMA)
    create_table_if_absent(spark, log, LOG_SCHEMA)
    # One row per currency, here and below.
    before = spark.table(table).groupBy("currency").agg(F.max("rate_date").alias("last"), F.count("*").alias("n"))
    stored = {r["currency"]: r for r in before.collect()}
    requests = {c: stored[c]["last"] + dt.timedelta(days=1) if c in stored else first_day for c in currencies}
    due = {c: day for c, day in requests.items() if day <= last_day}
    source, added = UP_TO_DATE, {}
    if due:
        source, offered = first_loaded(spark, sources, lambda feed: requested_quotes(feed, due, last_day))
        counts = offered.groupBy("currency").agg(F.count("*").alias("offered"), F.count_distinct("rate_date").alias("inserted"))
        added = {r["currency"]: r for r in counts.collect()}
        earliest = F.min(F.struct(BATCH, "rate_per_eur"))["rate_per_eur"]
        fresh = offered.groupBy("rate_date", "currency").agg(earliest.alias("rate_per_eur"))
        append_table(fresh.select("*", F.lit(source).alias("_source"), utc_literal(loaded_at).alias("_ingested_at")), table)

    run = (spark.table(log).agg(F.max("run")).first()[0] or 0) + 1
    rows = []
    for c, day in requests.items():
        offered_rows, inserted = (added[c]["offered"], added[c]["inserted"]) if c in added else (0, 0)
        earlier = stored[c]["n"] if c in stored else 0
        rows.append((run, c, day, source if c in due else UP_TO_DATE, offered_rows, inserted, earlier + inserted))
    append_table(spark.createDataFrame(rows, LOG_SCHEMA), log)
