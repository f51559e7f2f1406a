"""The order pipeline as one object: raw frames in, every derived table as a lazy property.

Each property builds its plan once and reuses it, so a caller that needs
several tables (the layer jobs, the gate) shares the plan objects.  Nothing is
executed until a caller writes or collects.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from kpiforge.plans import clean, facts, kpis, rates
from kpiforge.session import materialize, materialize_by
from kpiforge.sources.concurrent import run_together
from kpiforge.sources.tables import Inputs


class OrderPipeline:
    """Derived tables of the order analytics, from raw frames.

    ``raw`` maps the stored raw names (``order_headers``, ``order_lines``,
    ``order_reviews``, ``customer_accounts``, ``seller_accounts``,
    ``product_catalog``, ``category_names``) to frames; ``stored_rates`` is
    the stored rate table (``rate_date, currency, rate_per_eur``).
    """

    def __init__(self, raw, stored_rates: DataFrame | Callable[[], DataFrame]):
        self.raw = raw
        self._rates = stored_rates

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "OrderPipeline":
        """Raw tables from ``<folder>/<name>.parquet``; rates loaded from the landed feed."""
        inputs = Inputs(spark, folder)
        return cls(inputs, lambda: rates.rate_table(inputs.rate_quotes))

    def raw_table(self, name: str) -> DataFrame:
        return self.raw[name] if isinstance(self.raw, dict) else getattr(self.raw, name)

    def stored(self) -> "OrderPipeline":
        """The same tables over stored clean tables, for results that use them several times.

        Each raw table and the rate feed are read and cleaned once, into work tables.  Those
        with an order id are kept by it, so that the facts join them without a shuffle.
        """
        rates_ = materialize(self.stored_rates, "rates")
        kept = OrderPipeline(self.raw, rates_)
        kept.clean_orders, kept.review_rollup, kept.daily_rates = run_together({
            "orders": lambda: materialize_by(self.clean_orders, "clean-orders", "order_id"),
            "reviews": lambda: materialize_by(self.review_rollup, "review-rollup", "order_id"),
            "daily": lambda: materialize(clean.daily_rates(rates_), "daily-rates"),
        }).values()
        items = clean.clean_order_items(self.raw_table("order_lines"), kept.clean_orders, kept.daily_rates)
        kept.clean_order_items = materialize_by(items, "clean-order-items", "order_id")
        return kept

    @cached_property
    def stored_rates(self) -> DataFrame:
        """The rate table; a function given instead of it is called on first use."""
        return self._rates() if callable(self._rates) else self._rates

    @cached_property
    def daily_rates(self) -> DataFrame:
        return clean.daily_rates(self.stored_rates)

    @cached_property
    def clean_orders(self) -> DataFrame:
        return clean.clean_orders(self.raw_table("order_headers"))

    @cached_property
    def clean_order_items(self) -> DataFrame:
        return clean.clean_order_items(self.raw_table("order_lines"), self.clean_orders, self.daily_rates)

    @cached_property
    def review_rollup(self) -> DataFrame:
        return clean.review_rollup(self.raw_table("order_reviews"))

    @cached_property
    def products(self) -> DataFrame:
        return clean.translate_categories(self.raw_table("product_catalog"), self.raw_table("category_names"))

    @cached_property
    def customers(self) -> DataFrame:
        return clean.clean_customers(self.raw_table("customer_accounts"))

    @cached_property
    def sellers(self) -> DataFrame:
        return clean.clean_sellers(self.raw_table("seller_accounts"))

    @cached_property
    def fact_orders(self) -> DataFrame:
        return facts.fact_orders(self.clean_orders, self.clean_order_items, self.review_rollup)

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return facts.fact_order_items(self.clean_order_items, self.clean_orders, self.review_rollup)

    @cached_property
    def weekly_kpis(self) -> DataFrame:
        return kpis.weekly_kpis(self.fact_orders, self.fact_order_items)

    @cached_property
    def supplier_scorecard(self) -> DataFrame:
        return kpis.supplier_scorecard(self.fact_order_items)
