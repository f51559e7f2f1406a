"""Data-quality suites of the order pipeline.

Each suite evaluates all checks on one table in a single aggregate, and the
thirteen-check order suite needs one scan per table.  Building a suite runs
no Spark job; it is one lazy DataFrame.  Item checks are first
pre-aggregated per seller (one small row per seller), so the known-seller test
joins per-seller counts to the seller list instead of joining every item.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.operators import quality as q
from kpiforge.operators.joins import mark_matches
from kpiforge.plans.clean import review_score

# Raw table -> natural key columns (compared as text, exactly).
NATURAL_KEYS = {
    "order_headers": ["order_id"],
    "order_lines": ["order_id", "order_item_id"],
    "order_reviews": ["review_id"],
    "customer_accounts": ["customer_id"],
    "seller_accounts": ["seller_id"],
    "product_catalog": ["product_id"],
    "category_names": ["product_category_name"],
    "rate_quotes": ["CURRENCY", "TIME_PERIOD"],
}

# Order timeline pairs (earlier, later) that must not be reversed.
TIMELINE_PAIRS = [
    ("purchase_ts", "approved_ts"),
    ("approved_ts", "delivered_carrier_ts"),
    ("purchase_ts", "delivered_carrier_ts"),
    ("delivered_carrier_ts", "delivered_customer_ts"),
    ("purchase_ts", "delivered_customer_ts"),
]

# Every check of the order suite: its number, table, dimension and meaning, and the SQL aggregate
# that counts the failing rows.  The items come as counts per seller.
ORDER_CHECKS = [
    (1, "orders", "Completeness", "delivered at an unknown time", "count_if(order_status = 'delivered' AND delivered_customer_ts IS NULL)"),
    (2, "orders", "Completeness", "order without items", "count_if(NOT in_items)"),
    (3, "orders", "Completeness", "order without a review", "count_if(NOT in_reviews)"),
    (4, "orders", "Validity", "purchase time missing or unreadable", "count_if(purchase_ts IS NULL)"),
    (5, "orders", "Consistency", "handed over before it was approved", "count_if(delivered_carrier_ts < approved_ts)"),
    (6, "orders", "Consistency", "handed over before it was bought", "count_if(delivered_carrier_ts < purchase_ts)"),
    (7, "orders", "Consistency", "arrived before it was handed over", "count_if(delivered_customer_ts < delivered_carrier_ts)"),
    (8, "orders", "Consistency", "arrived, but has another status", "count_if(order_status <> 'delivered' AND delivered_customer_ts IS NOT NULL)"),
    (9, "order_items", "Validity", "price missing, zero or negative", "sum(unpriced)"),
    (10, "order_reviews", "Uniqueness", "further row of a review", "count(*) - count(DISTINCT struct(review_id))"),
    (11, "products", "Completeness", "no category", "count_if(category = 'unknown')"),
    (12, "products", "Completeness", "category missing from the translations", "count_if(category_not_translated = 1)"),
    (13, "order_items", "Integrity", "sold by an unlisted seller", "sum(items) FILTER (WHERE NOT in_sellers)"),
]


def order_suite(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per entry of ``ORDER_CHECKS``, with ``passed`` if no row fails.

    ``tables`` holds the clean ``orders``, ``order_items``, ``products`` and ``sellers``
    and the raw ``order_reviews``.  With their ``review_rollup``, reviewed orders are found
    in it instead of among all review rows.
    """
    orders, reviews = tables["orders"], tables["order_reviews"]
    for flag, table in (("in_items", tables["order_items"]), ("in_reviews", tables.get("review_rollup", reviews))):
        orders = mark_matches(orders, table, "order_id", flag)
    sold = tables["order_items"].groupBy("seller_id").agg(
        F.count("*").alias("items"), F.expr("count_if(price_brl IS NULL OR price_brl <= 0)").alias("unpriced")
    )
    checked = {
        "orders": (orders, "count(*)"),
        "order_items": (mark_matches(sold, tables["sellers"], "seller_id", "in_sellers"), "sum(items)"),
        "order_reviews": (reviews, "count(*)"),
        "products": (tables["products"], "count(*)"),
    }
    results = []
    for table, (rows, total) in checked.items():
        own = [c for c in ORDER_CHECKS if c[1] == table]
        counts = rows.agg(*(F.expr(f"coalesce({count}, 0)").alias(name) for name, count in [("total", total), *((f"failed{c[0]}", c[4]) for c in own)]))
        listed = [q.Check(number, table, meaning, dimension, F.col(f"failed{number}")) for number, _, dimension, meaning, _ in own]
        results.append(q.results_from_counts(counts, listed, "total"))
    return q.with_passed(q.combine(*results))


def _without_id(results: DataFrame) -> DataFrame:
    return q.with_passed(results).drop("check_id")


def not_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One completeness check per column of every table (empty text is not NULL)."""
    parts = [
        q.run_checks(df, [q.not_null(name, column) for column in df.columns]) for name, df in tables.items()
    ]
    return _without_id(q.combine(*parts))


def uniqueness_profile(tables: dict[str, DataFrame], keys: dict[str, list[str]] = NATURAL_KEYS) -> DataFrame:
    """Surplus rows per natural key of every table (NULL is a key value)."""
    parts = [q.run_checks(df, [q.unique(name, keys[name])]) for name, df in tables.items()]
    return _without_id(q.combine(*parts))


def range_suite(reviews_raw: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Review scores within [1, 5]; prices, freight and weights at least 0."""
    scores = reviews_raw.select(review_score().alias("review_score"))
    parts = [
        q.run_checks(scores, [q.in_range("order_reviews", "review_score", 1, 5)]),
        q.run_checks(items, [
            q.in_range("order_items", "price_brl", 0, None),
            q.in_range("order_items", "freight_brl", 0, None),
        ]),
        q.run_checks(products, [q.in_range("products", "weight_g", 0, None)]),
    ]
    return _without_id(q.combine(*parts))


def timeline_suite(orders: DataFrame) -> DataFrame:
    """The order timeline pairs on clean orders: later events never precede earlier ones."""
    checks = [q.not_before("orders", earlier, later) for earlier, later in TIMELINE_PAIRS]
    return _without_id(q.run_checks(orders, checks))
