"""A stored clean order table that grows by appending order export batches.

A batch is typed, reduced to one row per order and appended; stored files are never
rewritten.  So a batch costs what it holds, and a job stopped at any point loses
nothing.  Readers take per order the row that sorts first
(:data:`~kpiforge.plans.clean.ORDER_SURVIVOR_ORDER`): applying batches in another
split or order, or twice, gives the same orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.functions.flags import status_in
from kpiforge.functions.measures import flag_rate, week_start
from kpiforge.operators.dedup import first_per_key
from kpiforge.plans.clean import ORDER_SURVIVOR_ORDER, clean_orders
from kpiforge.plans.facts import CANCELED


def upsert_order_batch(path: str, raw_batch: DataFrame) -> None:
    """Add one batch of raw order export rows to the table at ``path``."""
    clean_orders(raw_batch).write.mode("append").parquet(path)


def stored_orders(spark: SparkSession, path: str) -> DataFrame:
    """The maintained clean orders, one row per order_id."""
    return first_per_key(spark.read.parquet(path), ["order_id"], ORDER_SURVIVOR_ORDER)


def compact_orders(spark: SparkSession, path: str, target: str) -> None:
    """Write the table at ``path`` to the new folder ``target`` without superseded rows.

    Run it now and then while no batch is being added, then use ``target`` as the
    table.  ``path`` stays as it is, so a stop in between changes nothing.
    """
    stored_orders(spark, path).write.mode("errorifexists").parquet(target)


def weekly_order_counts(orders: DataFrame) -> DataFrame:
    """Per purchase week: clean orders, canceled orders and the cancellation rate.

    The rate is canceled orders over orders with a status, 4 places; undated
    orders form one NULL week.
    """
    canceled = status_in("order_status", *CANCELED)
    return orders.groupBy(week_start(F.to_date("purchase_ts")).alias("week_start")).agg(
        F.count("*").alias("orders"),
        F.count_if(canceled == 1).alias("canceled_orders"),
        flag_rate(canceled).alias("cancellation_rate"),
    )
