"""Incremental loads: high-water-mark windows, insert-only merges and batch replay.

Without a transactional table format, an insert-only merge is an anti-join of
the incoming rows against the stored keys followed by an append; the append is
committed by Spark's output committer as one job, and re-running it inserts
nothing because every key is then stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.operators.dedup import first_per_key


def _date(value: str):
    return F.lit(value).cast("date")


def high_water_marks(target: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Latest stored ``date_col`` per key: one small row per series."""
    return target.groupBy(*keys).agg(F.max(date_col).alias("_hwm"))


def incremental_window(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    date_col: str,
    start: str,
    end: str,
) -> DataFrame:
    """Source rows newer than the target holds, per key, up to ``end``.

    Per key: rows dated after the key's latest target date, or on or after
    ``start`` when the target lacks the key, and on or before ``end``.
    Duplicates stay.  An up-to-date target gives no rows.
    """
    keys = list(keys)
    marks = high_water_marks(target, keys, date_col)
    after_mark = F.when(F.col("_hwm").isNull(), F.col(date_col) >= _date(start)).otherwise(
        F.col(date_col) > F.col("_hwm")
    )
    return (
        source.join(marks, keys, "left")
        .where(after_mark & (F.col(date_col) <= _date(end)))
        .drop("_hwm")
        .select(*source.columns)
    )


def new_keys_only(
    source: DataFrame, target: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Rows to insert: one per key absent from ``target``, the first under ``order_by``."""
    keys = list(keys)
    candidates = first_per_key(source, keys, order_by)
    return candidates.join(target.select(*keys).distinct(), keys, "left_anti")


def replay_batches(
    rows: DataFrame,
    keys: Sequence[str],
    date_col: str,
    batch_col: str,
    value_order: Sequence[str],
    start: str,
    end: str,
    stored_marks: DataFrame | None = None,
) -> DataFrame:
    """Final inserts of loading ``rows`` batch by batch with a per-key high-water mark.

    Batches are the distinct ``batch_col`` values in ascending order.  Each
    batch inserts, per key, the rows dated after the key's latest stored date
    (or from ``start`` when none) and not after ``end``; within a batch the
    first row under ``value_order`` wins per (key, date).  Stored rows never
    change, so later revisions of covered dates are ignored.

    The sequential loop has a closed form: the mark a batch sees is the
    running maximum of the in-range dates of all earlier batches (and of
    ``stored_marks``, the marks already in the table), because a batch that
    offers a date beyond the mark always inserts it.  So one aggregate per
    (key, batch), a running-max window over those small rows and a join give
    the result without a driver-side loop.  Output keeps ``rows``' columns;
    ``batch_col`` tells which batch inserted each row.
    """
    keys = list(keys)
    in_range = rows.where(F.col(date_col).between(_date(start), _date(end)))
    per_batch = in_range.groupBy(*keys, batch_col).agg(F.max(date_col).alias("_batch_max"))
    earlier = Window.partitionBy(*keys).orderBy(batch_col).rowsBetween(Window.unboundedPreceding, -1)
    marks = per_batch.select(*keys, batch_col, F.max("_batch_max").over(earlier).alias("_mark"))
    if stored_marks is not None:
        marks = marks.join(stored_marks, keys, "left").select(
            *keys, batch_col, F.greatest("_mark", "_hwm").alias("_mark")
        )
    eligible = in_range.join(marks, [*keys, batch_col], "inner").where(
        F.col("_mark").isNull() | (F.col(date_col) > F.col("_mark"))
    )
    return first_per_key(eligible.drop("_mark"), [*keys, date_col], [batch_col, *value_order]).select(
        *rows.columns
    )
