"""Central-bank rate feed: normalization and source fallback.

Feed rows carry ``TIME_PERIOD`` (business day), ``OBS_VALUE`` (units of the
currency per 1 EUR, as text) and ``CURRENCY``.  Normalized quotes are
``rate_date date, currency string, rate_per_eur double``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.functions.parsing import clean_code, finite_double, strict_date
from kpiforge.session import materialize

REQUIRED_FEED_COLUMNS = ("TIME_PERIOD", "OBS_VALUE")
QUOTE_COLUMNS = ["rate_date", "currency", "rate_per_eur"]


class FeedFormatError(ValueError):
    """The feed lacks columns needed to read quotes."""


def normalize_rate_feed(feed: DataFrame, currency: str | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Dated, typed quotes; rows without a valid date or a finite value are dropped.

    ``currency`` is used when the feed has no ``CURRENCY`` column.  Repeated
    and revised rows all stay.  ``keep`` lists feed columns to carry along
    (such as ``landed_at``).  Raises :class:`FeedFormatError` naming the
    missing columns before any data is read.
    """
    missing = [c for c in REQUIRED_FEED_COLUMNS if c not in feed.columns]
    if missing:
        raise FeedFormatError(f"rate feed lacks required column(s): {', '.join(missing)}")
    if "CURRENCY" in feed.columns:
        code = clean_code("CURRENCY")
    elif currency is not None:
        code = clean_code(F.lit(currency))
    else:
        raise FeedFormatError("rate feed has no CURRENCY column and no currency was given")
    quotes = feed.select(
        strict_date("TIME_PERIOD").alias("rate_date"),
        code.alias("currency"),
        finite_double("OBS_VALUE").alias("rate_per_eur"),
        *keep,
    )
    return quotes.where(F.col("rate_date").isNotNull() & F.col("rate_per_eur").isNotNull())


def first_loaded(
    spark: SparkSession,
    sources: Sequence[tuple[str, Callable[[SparkSession], DataFrame]]],
    wanted: Callable[[DataFrame], DataFrame],
) -> tuple[str, DataFrame]:
    """The label of the first source that can be read to its end, and what ``wanted`` takes from it.

    Each source is ``(label, reader)``.  The wanted rows are written to a work table, so a
    source that breaks halfway leads to the next one.  Raises when no source works.
    """
    errors = []
    for label, reader in sources:
        try:
            return label, materialize(wanted(reader(spark)), "rate-source")
        except Exception as err:
            errors.append(f"{label}: {type(err).__name__}: {str(err).splitlines()[0] if str(err) else ''}")
    raise RuntimeError("no rate source is readable; " + "; ".join(errors))


def load_with_fallback(
    spark: SparkSession,
    sources: Sequence[tuple[str, Callable[[SparkSession], DataFrame]]],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Normalized quotes of the first readable source, with ``_source`` naming it."""
    label, quotes = first_loaded(spark, sources, lambda feed: normalize_rate_feed(feed, keep=keep))
    return quotes.withColumn("_source", F.lit(label))
