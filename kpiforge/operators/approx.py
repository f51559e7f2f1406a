"""Approximate aggregates with stated error bounds.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``) with a
  relative standard deviation well inside the stated bound.
* Quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``); the
  rank error is at most ``n / accuracy``.
* Frequent items: a product's share of n rows is decided from per-key counts
  combined map-side; counts are exact, which satisfies any additive error bound
  and needs no per-partition sketch state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 0.5 % relative standard deviation: 2 % is four standard deviations.
DISTINCT_RSD = 0.005
# Rank error at most n / 10,000, far inside a 1 % rank tolerance.
QUANTILE_ACCURACY = 10_000


def approx_distinct(column: str, rsd: float = DISTINCT_RSD) -> Column:
    return F.approx_count_distinct(column, rsd).cast("double")


def approx_quantile(column: str, fraction: float, accuracy: int = QUANTILE_ACCURACY) -> Column:
    """A value of ``column`` whose rank is within ``n / accuracy`` of ``ceil(fraction * n)``."""
    return F.percentile_approx(column, fraction, accuracy)


def frequent_items(df: DataFrame, keys: Sequence[str], min_share: float, count_col: str = "items") -> DataFrame:
    """Keys whose row share is at least ``min_share``, with their row counts.

    Per-key counts are aggregated with map-side combining; the total row count
    is a scalar subquery over the same per-key counts, evaluated once and used
    as a constant in the filter.
    """
    keys = list(keys)
    counts = df.groupBy(*keys).agg(F.count("*").alias(count_col))
    total = counts.agg(F.sum(count_col)).scalar()
    return counts.where(F.col(count_col) >= F.lit(min_share) * total).select(*keys, F.col(count_col).cast("bigint"))
