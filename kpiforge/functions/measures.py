"""Aggregate measures and calendar buckets used by every KPI table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag_rate(flag: Column | str, places: int = 4) -> Column:
    """Share of 1s among the non-NULL values of a 0/1 flag, rounded half up; NULL if none."""
    return F.round(F.avg(_col(flag)), places)


def mean(value: Column | str, places: int = 2) -> Column:
    """Mean of the non-NULL values rounded half up; NULL if none."""
    return F.round(F.avg(_col(value)), places)


def count_where(predicate: Column) -> Column:
    """Rows where ``predicate`` is true; NULL does not count, an empty group gives 0."""
    return F.count_if(predicate)


def sum_or_zero(value: Column | str, data_type: str) -> Column:
    """Sum skipping NULLs, 0 when nothing is summed."""
    return F.coalesce(F.sum(_col(value)), F.lit(0).cast(data_type))


def week_start(day: Column | str) -> Column:
    """Monday on or before ``day``."""
    return F.date_trunc("week", _col(day)).cast("date")


def month_start(day: Column | str) -> Column:
    """First day of the month of ``day``."""
    return F.trunc(_col(day), "month")


def in_period(day: Column | str, start: str, end: str) -> Column:
    """``day`` within ``[start, end]``, both ends included; NULL for a NULL day."""
    return _col(day).between(F.lit(start).cast("date"), F.lit(end).cast("date"))
