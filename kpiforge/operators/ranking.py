"""Ranks and running totals over a whole table without sending it to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.session import materialize


def global_ranking(df: DataFrame, order: list[Column], running: dict[str, str], rank: str = "rank") -> DataFrame:
    """Add ``rank`` (from 1 in ``order``, which must be unique) and running sums up to each row.

    ``running`` maps a new column to the one it sums.  The rows are sorted into ranges,
    each range is numbered by itself, and the totals of the ranges before it, one row a
    range, are added.
    """
    ranges = materialize(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    sizes = ranges.groupBy("_range").agg(F.count("*").alias("_rows"), *(F.sum(c).alias(f"_{new}") for new, c in running.items()))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in sizes.columns[1:]))
    within = Window.partitionBy("_range").orderBy(*order)
    upto = within.rowsBetween(Window.unboundedPreceding, 0)
    return ranges.join(F.broadcast(offsets), "_range").select(
        *df.columns,
        (F.row_number().over(within) + F.col("_rows")).alias(rank),
        *((F.sum(c).over(upto) + F.col(f"_{new}")).alias(new) for new, c in running.items()),
    )
