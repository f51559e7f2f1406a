"""Breakdowns of the fact tables by customer state, seller state, category and buyer history.

Where a fact table meets a dimension, the facts are first aggregated per
dimension key (seller, product) into additive parts (counts and sums), and
only those small rows are joined and re-aggregated.  A seller or product that
holds a large share of all items is therefore never joined row by row.
Rates are recomputed from the additive parts exactly as ``avg`` would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.functions.measures import count_where, flag_rate, mean, month_start


def _rate(ones: str, measured: str, places: int = 4) -> F.Column:
    return F.round(F.sum(ones).cast("double") / F.sum(measured), places)


def _flag_parts(flag: str) -> list[F.Column]:
    return [F.sum(flag).alias(f"_{flag}_ones"), F.count(flag).alias(f"_{flag}_n")]


def customer_states(customers: DataFrame) -> DataFrame:
    """One state per customer_id: the smallest non-NULL one."""
    return customers.groupBy("customer_id").agg(F.min("state").alias("state"))


def seller_states(sellers: DataFrame) -> DataFrame:
    """One state per seller_id: the smallest non-NULL one."""
    return sellers.groupBy("seller_id").agg(F.min("state").alias("state"))


def otd_by_customer_state(fact_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer state: orders, delivered orders, on-time rate, late orders, mean lead time.

    Unknown or stateless customers form the NULL state; each order counts once.
    """
    joined = fact_orders.join(customer_states(customers), "customer_id", "left")
    return joined.groupBy("state").agg(
        F.count("*").alias("orders"),
        F.count("delivery_on_time").alias("delivered_orders"),
        flag_rate("delivery_on_time").alias("customer_otd"),
        count_where(F.col("delivery_on_time") == 0).alias("late_orders"),
        mean("lead_time_days").alias("avg_lead_time_days"),
    )


def seller_state_otd(fact_items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller state: items, sellers, EUR revenue, handover on-time rate and late handovers."""
    per_seller = fact_items.groupBy("seller_id").agg(
        F.count("*").alias("_items"),
        F.sum("price_eur").alias("_revenue"),
        *_flag_parts("handover_on_time"),
        count_where(F.col("handover_on_time") == 0).alias("_late"),
    )
    joined = per_seller.join(seller_states(sellers), "seller_id", "left")
    return joined.groupBy("state").agg(
        F.sum("_items").cast("bigint").alias("order_items"),
        F.count("seller_id").cast("bigint").alias("sellers"),
        F.sum("_revenue").cast("decimal(22,2)").alias("revenue_eur"),
        _rate("_handover_on_time_ones", "_handover_on_time_n").alias("supplier_otd"),
        F.sum("_late").cast("bigint").alias("late_handovers"),
    )


def category_monthly_revenue(fact_items: DataFrame, products: DataFrame) -> DataFrame:
    """Per English category and purchase month: items, EUR and BRL revenue, complaint rate over items.

    Items of products missing from the catalog get category NULL.
    """
    per_product = fact_items.groupBy("product_id", month_start("purchase_date").alias("month")).agg(
        F.count("*").alias("_items"),
        F.sum("price_eur").alias("_eur"),
        F.sum("price_brl").alias("_brl"),
        *_flag_parts("is_complaint"),
    )
    categories = products.groupBy("product_id").agg(F.min("category").alias("category"))
    joined = per_product.join(categories, "product_id", "left")
    return joined.groupBy("category", "month").agg(
        F.sum("_items").cast("bigint").alias("order_items"),
        F.sum("_eur").cast("decimal(22,2)").alias("revenue_eur"),
        F.sum("_brl").cast("decimal(22,2)").alias("revenue_brl"),
        _rate("_is_complaint_ones", "_is_complaint_n").alias("complaint_rate"),
    )


def repeat_customer_share(orders: DataFrame, customer_accounts: DataFrame) -> DataFrame:
    """Per purchase month: distinct buyers (persons), returning buyers and their share.

    A person is the smallest ``customer_unique_id`` of the order's
    ``customer_id``; orders of unknown customers and undated orders are left
    out.  Orders are reduced to distinct (person, month) pairs first, so each
    person contributes at most one row per month to the first-month window.
    """
    persons = customer_accounts.groupBy("customer_id").agg(F.min("customer_unique_id").alias("_person"))
    person_months = (
        orders.where(F.col("purchase_ts").isNotNull())
        .join(persons, "customer_id", "inner")
        .select("_person", month_start(F.to_date("purchase_ts")).alias("month"))
        .distinct()
    )
    first = F.min("month").over(Window.partitionBy("_person"))
    flagged = person_months.withColumn("_returning", F.col("month") > first)
    return flagged.groupBy("month").agg(
        F.count("*").alias("buyers"),
        count_where(F.col("_returning")).alias("returning_buyers"),
    ).withColumn("returning_share", F.round(F.col("returning_buyers") / F.col("buyers"), 4))


# Delivery delays beyond this many days either way are reported in the outermost band.
DELAY_BAND_LIMIT = 10


def review_score_by_delay(fact_orders: DataFrame, limit: int = DELAY_BAND_LIMIT) -> DataFrame:
    """How reviews react to late delivery: per days-late band, orders, mean worst score and complaint rate.

    Orders with a delivery and a review count; ``days_late`` (delivery day
    minus promised day, negative when early) is clipped to ``[-limit, limit]``.
    """
    rated = fact_orders.where(F.col("days_late").isNotNull() & F.col("review_score_min").isNotNull())
    band = F.greatest(F.lit(-limit), F.least(F.lit(limit), F.col("days_late"))).alias("days_late_band")
    return rated.groupBy(band).agg(
        F.count("*").alias("orders"),
        mean("review_score_min").alias("avg_worst_score"),
        flag_rate("is_complaint").alias("complaint_rate"),
    )


def delay_breakdown_by_seller(fact_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller and purchase month: where delivery time goes, seller versus carrier.

    ``avg_processing_days`` is approval to carrier handover (the seller's
    part), ``avg_carrier_days`` handover to delivery (the carrier's part, NULL
    when delivery precedes handover); ``late_item_rate`` is the share of items
    whose order arrived after the promised day.  Carrier days are computed per
    order first and joined by order id.
    """
    from kpiforge.functions.flags import days_between

    carrier = orders.select("order_id", days_between("delivered_carrier_ts", "delivered_customer_ts").alias("_carrier_days"))
    items = fact_items.join(carrier, "order_id", "left")
    return items.groupBy("seller_id", month_start("purchase_date").alias("month")).agg(
        F.count("*").alias("order_items"),
        mean("seller_processing_days").alias("avg_processing_days"),
        mean("_carrier_days").alias("avg_carrier_days"),
        F.round(F.avg(1 - F.col("delivery_on_time")), 4).alias("late_item_rate"),
    )


def late_rate_by_promise(fact_orders: DataFrame) -> DataFrame:
    """Share of orders delivered late per promised lead time (days from purchase to promised day)."""
    known = fact_orders.where(F.col("delivery_on_time").isNotNull())
    promised = F.datediff("estimated_delivery_date", "purchase_date").alias("promised_days")
    return known.groupBy(promised).agg(
        F.count("*").alias("orders"),
        count_where(F.col("delivery_on_time") == 0).alias("late_orders"),
        F.round(F.avg(1 - F.col("delivery_on_time")), 4).alias("late_rate"),
    )


def freight_share_by_state(fact_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer state and purchase month: orders with items, item value, freight and freight share.

    Orders without items are left out; the share is freight over item value
    (BRL, 4 places), NULL when the value is 0.  A customer_id listed several
    times takes its smallest non-NULL state; unknown customers form the NULL
    state.
    """
    with_items = fact_orders.where(F.col("item_count") > 0)
    joined = with_items.join(customer_states(customers), "customer_id", "left")
    summary = joined.groupBy("state", month_start("purchase_date").alias("month")).agg(
        F.count("*").alias("orders"),
        F.sum("order_value_brl").alias("value_brl"),
        F.sum("freight_brl").alias("freight_brl"),
    )
    share = F.when(F.col("value_brl") != 0, F.round(F.col("freight_brl").cast("double") / F.col("value_brl").cast("double"), 4))
    return summary.withColumn("freight_share", share)
