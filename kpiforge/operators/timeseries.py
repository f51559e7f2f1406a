"""Calendar spines, forward-filled daily series and as-of lookups.

A daily series (one value per calendar day and series key) turns the as-of
question "latest value on or before day d" into an equi-join on the day.  The
dense series grows with the calendar span times the number of series, not
with the fact tables, which keeps it a broadcastable lookup side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def date_spine(df: DataFrame, date_col: str, keys: Sequence[str] = (), out_col: str | None = None) -> DataFrame:
    """Every calendar day from the first to the last non-NULL ``date_col`` (per ``keys``).

    Empty input (or only NULL dates) gives no rows.
    """
    keys = list(keys)
    out_col = out_col or date_col
    bounds = df.where(F.col(date_col).isNotNull()).groupBy(*keys).agg(
        F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi")
    )
    return bounds.select(
        *keys, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias(out_col)
    )


def forward_fill(
    df: DataFrame,
    date_col: str,
    value_col: str,
    keys: Sequence[str] = (),
    filled_col: str = "is_filled",
) -> DataFrame:
    """Densify a series to calendar days and carry the last value forward, with no gap limit.

    ``df`` holds at most one row per (``keys``, ``date_col``).  Output: one row
    per key and day from the key's first to last date; ``filled_col`` is true
    exactly for days without their own row.  Series never borrow from each
    other: the fill window is partitioned by ``keys``.
    """
    keys = list(keys)
    observed = df.select(*keys, date_col, value_col)
    spine = date_spine(observed, date_col, keys)
    w = Window.partitionBy(*keys).orderBy(date_col).rowsBetween(Window.unboundedPreceding, 0)
    joined = spine.join(observed.withColumn("_own", F.lit(True)), [*keys, date_col], "left")
    return joined.select(
        *keys,
        date_col,
        F.last(value_col, ignorenulls=True).over(w).alias(value_col),
        F.col("_own").isNull().alias(filled_col),
    )


def asof_lookup(
    facts: DataFrame,
    fact_day: str,
    daily: DataFrame,
    daily_day: str,
    value_col: str,
    out_col: str,
) -> DataFrame:
    """Attach the value of the dense daily series for each fact's day (left join).

    Facts whose day is NULL or outside the series' span get NULL.  The
    daily side has one row per calendar day, which bounds its size, so it is
    broadcast and the facts stay where they are.
    """
    lookup = daily.select(F.col(daily_day).alias("_asof_day"), F.col(value_col).alias(out_col))
    return facts.join(F.broadcast(lookup), F.col(fact_day) == F.col("_asof_day"), "left").drop("_asof_day")
