"""Layer jobs of the daily run, each reading and writing catalog tables in one namespace.

* raw layer: land the seven order exports unchanged (all text) with lineage,
  and load new rate quotes insert-only;
* clean layer: seven typed tables and one appended data-quality run;
* business layer: both fact tables, then weekly KPIs and the supplier
  scorecard from the stored facts, then descriptions;
* gate: reconcile control totals with expected values and fail on drift.

Every step is repeatable: tables are overwritten, the rate table only gains
new keys, and the quality history gains whole runs only (one append job per
run).  A stopped run can therefore simply be run again.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import partial
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.operators import quality as q
from kpiforge.operators.reconcile import enforce, expectations, reconcile_report
from kpiforge.plans import checks, facts, gate, kpis, rates
from kpiforge.plans.clean import (
    clean_customers,
    clean_order_items,
    clean_orders,
    clean_sellers,
    daily_rates,
    review_rollup,
    translate_categories,
)
from kpiforge.session import use_utc, utc_literal
from kpiforge.sources.catalog import (
    append_table,
    apply_comments,
    ensure_namespace,
    overwrite_table,
    qualified,
    row_counts,
)
from kpiforge.sources.concurrent import run_together
from kpiforge.sources.manifest import load_manifest

log = logging.getLogger(__name__)

# Landing file -> raw table.
RAW_FILES = {
    "orders.csv": "orders",
    "order_items.csv": "order_items",
    "order_reviews.csv": "order_reviews",
    "customers.csv": "customers",
    "sellers.csv": "sellers",
    "products.csv": "products",
    "category_translation.csv": "category_translation",
}
# Raw table -> the export it holds.
RAW_EXPORTS = {
    "orders": "order_headers",
    "order_items": "order_lines",
    "order_reviews": "order_reviews",
    "customers": "customer_accounts",
    "sellers": "seller_accounts",
    "products": "product_catalog",
    "category_translation": "category_names",
}
RATE_TABLE = "fx_rates"
CLEAN_TABLES = [
    "clean_orders",
    "clean_order_items",
    "review_rollup",
    "translate_categories",
    "clean_customers",
    "clean_sellers",
    "forward_fill_daily",
]
BUSINESS_TABLES = ["fact_orders", "fact_order_items", "weekly_kpis", "supplier_scorecard"]
HISTORY_TABLE = "dq_history"

TABLE_DESCRIPTIONS = {
    "fact_orders": "Purchases with their outcome: what was ordered, when it arrived, how it was reviewed",
    "fact_order_items": "Sold items with the seller's part of each delivery",
    "weekly_kpis": "Weekly figures of the marketplace for its management report",
    "supplier_scorecard": "Monthly figures per seller for supplier talks",
}
COLUMN_DESCRIPTIONS = {
    "weekly_kpis": {
        "customer_otd": "How many of the deliveries came by the promised day, from 0 to 1",
        "supplier_otd": "How many of the shipped items sellers handed over in time, from 0 to 1",
        "complaint_rate": "How many reviewed orders got one or two stars, from 0 to 1",
        "cancellation_rate": "How many orders never went out, from 0 to 1",
        "revenue_eur": "Sum of item prices in euros, without freight",
        "is_analysis_period": "Whether the week counts in comparisons between periods",
    },
    "fact_order_items": {
        "handover_on_time": "1 if the seller met the shipping limit, 0 if not; empty before the carrier has the item",
        "seller_processing_days": "How long the seller took once the payment was approved",
        "price_eur": "The item's price in euros on the day of purchase",
    },
}

Source = tuple[str, Callable[[SparkSession], DataFrame]]


def _t(namespace: str, table: str) -> str:
    return qualified(namespace, table)


def raw_layer(
    spark: SparkSession,
    namespace: str,
    landing: str,
    rate_sources: Sequence[Source],
    files: Mapping[str, str] = RAW_FILES,
    loaded_at: dt.datetime | None = None,
    start: str = rates.RATE_START,
    end: str = rates.RATE_END,
) -> DataFrame:
    """Land the exports and load the rate increment; returns ``table_name, rows`` per raw table.

    The manifest is checked before anything is written.  The rate table is
    created if absent; the first readable source is loaded batch by batch
    above each currency's stored high-water mark and appended insert-only.
    """
    use_utc(spark)
    loaded_at = loaded_at or q.utc_now()
    load_manifest(spark, landing, {f: _t(namespace, t) for f, t in files.items()}, loaded_at)
    rate_name = _t(namespace, RATE_TABLE)
    inserted = rates.load_rates(spark, rate_name, rate_sources, loaded_at, start, end)
    log.info("%d new rate quotes", inserted)
    return row_counts(spark, {t: _t(namespace, t) for t in [*files.values(), RATE_TABLE]})


def _raw_frames(spark: SparkSession, namespace: str) -> dict[str, DataFrame]:
    return {export: spark.table(_t(namespace, raw)) for raw, export in RAW_EXPORTS.items()}


def record_quality_run(
    spark: SparkSession, history: str, results: DataFrame, run_ts: dt.datetime | None = None
) -> DataFrame:
    """Append one stamped run of ``results`` to the history table; returns that run's rows.

    The run is one append job, so the history holds whole runs only.
    """
    run_ts = run_ts or q.utc_now()
    append_table(q.stamp_run(results.drop("passed"), run_ts), history)
    stored = spark.table(history)
    return stored.where(F.col("run_ts") == utc_literal(run_ts)).orderBy("check_id")


def clean_layer(spark: SparkSession, namespace: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Write the seven clean tables and append one quality run; returns ``table_name, rows``.

    The six tables that depend only on raw tables are written side by side;
    the items are written after them from the stored orders and daily rates,
    so the item conversion reuses them instead of recomputing.  Orders, items and
    reviews are stored by order, so that the facts join them without a shuffle.
    """
    use_utc(spark)
    raw = _raw_frames(spark, namespace)
    t = partial(_t, namespace)
    run_together({
        "clean_orders": lambda: overwrite_table(clean_orders(raw["order_headers"]), t("clean_orders"), "order_id"),
        "forward_fill_daily": lambda: overwrite_table(daily_rates(spark.table(t(RATE_TABLE))), t("forward_fill_daily")),
        "review_rollup": lambda: overwrite_table(review_rollup(raw["order_reviews"]), t("review_rollup"), "order_id"),
        "translate_categories": lambda: overwrite_table(
            translate_categories(raw["product_catalog"], raw["category_names"]), t("translate_categories")
        ),
        "clean_customers": lambda: overwrite_table(clean_customers(raw["customer_accounts"]), t("clean_customers")),
        "clean_sellers": lambda: overwrite_table(clean_sellers(raw["seller_accounts"]), t("clean_sellers")),
    })
    overwrite_table(
        clean_order_items(raw["order_lines"], spark.table(t("clean_orders")), spark.table(t("forward_fill_daily"))),
        t("clean_order_items"),
        "order_id",
    )

    stored = {
        "orders": "clean_orders", "order_items": "clean_order_items", "review_rollup": "review_rollup",
        "products": "translate_categories", "sellers": "clean_sellers",
    }
    suite = checks.order_suite({"order_reviews": raw["order_reviews"]} | {name: spark.table(t(table)) for name, table in stored.items()})
    run = record_quality_run(spark, t(HISTORY_TABLE), suite, run_ts)
    score = q.quality_score(run).first()
    log.info("quality run: %s failed of %s checked rows, score %s", score["failed_rows"], score["total_rows"], score["score"])
    return row_counts(spark, {name: t(name) for name in CLEAN_TABLES})


def business_layer(
    spark: SparkSession,
    namespace: str,
    table_descriptions: Mapping[str, str] = TABLE_DESCRIPTIONS,
    column_descriptions: Mapping[str, Mapping[str, str]] = COLUMN_DESCRIPTIONS,
    suffix: str = "",
) -> DataFrame:
    """Write both facts, then weekly KPIs and the scorecard from the stored facts, then descriptions.

    ``suffix`` is added to the names of the tables written, so that a build can stand beside an earlier one.
    """
    use_utc(spark)
    orders, items, reviews = (
        spark.table(_t(namespace, n)) for n in ("clean_orders", "clean_order_items", "review_rollup")
    )

    def t(name: str) -> str:
        return _t(namespace, name + suffix)

    run_together({
        "fact_orders": lambda: overwrite_table(facts.fact_orders(orders, items, reviews), t("fact_orders")),
        "fact_order_items": lambda: overwrite_table(facts.fact_order_items(items, orders, reviews), t("fact_order_items")),
    })
    fo, fi = spark.table(t("fact_orders")), spark.table(t("fact_order_items"))
    run_together({
        "weekly_kpis": lambda: overwrite_table(kpis.weekly_kpis(fo, fi), t("weekly_kpis")),
        "supplier_scorecard": lambda: overwrite_table(kpis.supplier_scorecard(fi), t("supplier_scorecard")),
    })
    apply_comments(
        spark,
        {t(name): text for name, text in table_descriptions.items()},
        {t(name): cols for name, cols in column_descriptions.items()},
    )
    return row_counts(spark, {name: t(name) for name in BUSINESS_TABLES})


def stored_gate_metrics(spark: SparkSession, namespace: str, suffix: str = "") -> DataFrame:
    """The seventeen control totals over the stored tables of ``namespace``, business tables by name plus ``suffix``."""
    def t(name: str) -> DataFrame:
        return spark.table(_t(namespace, name))

    return gate.gate_metrics(
        t("orders"),
        t("order_items"),
        t("order_reviews"),
        t(RATE_TABLE),
        t("fact_orders" + suffix),
        t("fact_order_items" + suffix),
        q.latest_run(t(HISTORY_TABLE)),
        t("weekly_kpis" + suffix),
    )


def quality_gate(spark: SparkSession, namespace: str, expected: Mapping[str, float]) -> DataFrame:
    """Reconcile stored control totals with ``expected``; raise naming every drifted test.

    Returns the report (FAIL rows first, then by test) when all tests pass.
    Quality-check findings alone never fail the gate.
    """
    use_utc(spark)
    report = reconcile_report(expectations(spark, expected), stored_gate_metrics(spark, namespace))
    return enforce(report)


def end_to_end(
    spark: SparkSession,
    namespace: str,
    landing: str,
    rate_sources: Sequence[Source],
    expected: Mapping[str, float],
    location: str | None = None,
    loaded_at: dt.datetime | None = None,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """The whole daily job; a failing step stops the later ones.

    Returns ``table_name, rows`` for every table written, plus the history.
    """
    ensure_namespace(spark, namespace, location)
    raw = raw_layer(spark, namespace, landing, rate_sources, loaded_at=loaded_at)
    clean = clean_layer(spark, namespace, run_ts)
    business = business_layer(spark, namespace)
    quality_gate(spark, namespace, expected)
    history = row_counts(spark, {HISTORY_TABLE: _t(namespace, HISTORY_TABLE)})
    return raw.unionByName(clean).unionByName(business).unionByName(history)
