"""Deterministic one-row-per-key deduplication.

The survivor of each key is the row that sorts first under a given column
order (ascending, NULLs last).  It is computed as ``min(struct(...))`` in a
grouped aggregate rather than with a window: Spark then reduces every key to
one row per input partition before the shuffle (partial aggregation), so a key
holding a large share of all rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BEST = "_best"


def survivor_struct(order_by: Sequence[str], payload: Sequence[str]) -> Column:
    """A struct whose natural ordering is ``order_by`` ascending with NULLs last.

    Each ordering column is preceded by its NULL flag (false sorts before
    true), and the remaining ``payload`` columns break no ties but ride along.
    """
    fields: list[Column] = []
    for i, name in enumerate(order_by):
        fields.append(F.col(name).isNull().alias(f"_null{i}"))
        fields.append(F.col(name).alias(name))
    fields.extend(F.col(name).alias(name) for name in payload)
    return F.struct(*fields)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per distinct ``keys`` value (NULL is a value): the first under ``order_by``.

    Columns that are neither keys nor in ``order_by`` are carried from the
    survivor; when ``order_by`` covers every non-key column the result is fully
    deterministic.  Output keeps the input's column order.
    """
    keys = list(keys)
    order_by = [c for c in order_by if c not in keys]
    payload = [c for c in df.columns if c not in keys and c not in order_by]
    best = F.min(survivor_struct(order_by, payload)).alias(_BEST)
    return df.groupBy(*keys).agg(best).select(
        *[F.col(c) if c in keys else F.col(f"{_BEST}.{c}").alias(c) for c in df.columns]
    )
