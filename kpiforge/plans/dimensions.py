"""Customer, seller and product dimensions that hold a member for every row of the fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.plans.pipeline import OrderPipeline
from kpiforge.sources.catalog import overwrite_table, qualified

DIMENSIONS = ("customer", "seller", "product")


def dimension(listed: DataFrame, facts: DataFrame, member_id: str, group: str) -> DataFrame:
    """One row per ``member_id`` of the listing or the facts.

    An id listed repeatedly is one member with its smallest ``group``; ids found only in
    the facts are members without one.  Rows without an id share one member.  Both inputs
    are summed up per id before the shuffle, so an id with many facts is no burden.
    """
    members = listed.select(F.col(member_id).alias("member_id"), F.col(group).alias("group_name"), F.lit(True).alias("is_listed"), F.lit(0).alias("facts"))
    found = facts.select(member_id, F.lit(None).cast("string"), F.lit(False), F.lit(1))
    return members.unionAll(found).groupBy("member_id").agg(
        F.min("group_name").alias("group_name"), F.bool_or("is_listed").alias("is_listed"), F.sum("facts").alias("fact_rows")
    )


def store_dimensions(spark: SparkSession, namespace: str, tables: OrderPipeline) -> DataFrame:
    """Replace the tables ``dim_customer``, ``dim_seller`` and ``dim_product``; returns all members with their ``dimension``."""
    built = {
        "customer": dimension(tables.customers, tables.fact_orders, "customer_id", "state"),
        "seller": dimension(tables.sellers, tables.fact_order_items, "seller_id", "state"),
        "product": dimension(tables.products, tables.fact_order_items, "product_id", "category"),
    }
    members = None
    for name in DIMENSIONS:
        table = qualified(namespace, f"dim_{name}")
        overwrite_table(built[name], table)
        rows = spark.table(table).select(F.lit(name).alias("dimension"), "*")
        members = rows if members is None else members.unionAll(rows)
    return members
