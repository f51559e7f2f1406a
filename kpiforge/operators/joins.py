"""Join helper: existence markers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def mark_matches(
    left: DataFrame, right: DataFrame, keys: Sequence[str] | str, flag: str, right_keys: Sequence[str] | None = None
) -> DataFrame:
    """Add boolean ``flag``: whether some ``right`` row carries the row's key (never NULL).

    Several matches count as one: ``right`` is reduced to its distinct keys
    (a partial aggregate) before the left join, so the left side's row count
    never changes.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    right_keys = list(right_keys) if right_keys else keys
    present = (
        right.select(*[F.col(r).alias(k) for r, k in zip(right_keys, keys)])
        .distinct()
        .withColumn(flag, F.lit(True))
    )
    return left.join(present, keys, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
