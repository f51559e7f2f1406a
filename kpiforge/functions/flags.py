"""Three-valued outcome flags: 1, 0, or NULL when the outcome cannot be measured."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def status_in(status: Column | str, *values: str) -> Column:
    """1 when the status is one of ``values``, 0 otherwise, NULL for a NULL status."""
    return _col(status).isin(*values).cast("int")


def not_after(actual: Column | str, due: Column | str) -> Column:
    """1 if ``actual`` is on or before ``due``, 0 if later, NULL if either is missing."""
    return (_col(actual) <= _col(due)).cast("int")


def on_time_by_day(actual_ts: Column | str, due_date: Column | str) -> Column:
    """Delivery on time: the calendar day of ``actual_ts`` is on or before ``due_date``."""
    return not_after(F.to_date(_col(actual_ts)), due_date)


def at_most(value: Column | str, threshold: int) -> Column:
    """1 if ``value`` is at most ``threshold``, 0 if above, NULL without a value."""
    return (_col(value) <= F.lit(threshold)).cast("int")


def days_between(start_ts: Column | str, end_ts: Column | str) -> Column:
    """Calendar days from ``start_ts`` to ``end_ts``; NULL when the end precedes the start."""
    start, end = _col(start_ts), _col(end_ts)
    return F.when(end >= start, F.datediff(F.to_date(end), F.to_date(start)))


def signed_days(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in days, negative when ``end`` is earlier; NULL if either is missing."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))
