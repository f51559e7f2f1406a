"""Ready-to-run queries over a folder of raw tables.

Each function takes ``(spark, folder)``, reads ``<folder>/<table>.parquet``
and returns the lazy result DataFrame.  The rate table is what the
insert-only, batch-by-batch load stores from the landed feed
(:func:`kpiforge.plans.rates.loaded_quotes`).  All run with a UTC session.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.functions.measures import week_start
from kpiforge.operators.approx import approx_distinct, approx_quantile, frequent_items
from kpiforge.operators.timeseries import date_spine as _date_spine
from kpiforge.plans import checks, gate, kpis, monitoring, planning, rates, reports
from kpiforge.plans.dimensions import store_dimensions
from kpiforge.plans.pipeline import OrderPipeline
from kpiforge.plans.rate_sync import sync_rates
from kpiforge.plans.risk import late_delivery_scores
from kpiforge.session import use_utc, work_folder
from kpiforge.sources.catalog import ensure_namespace, qualified
from kpiforge.sources.rates import normalize_rate_feed
from kpiforge.sources.tables import ORDER_EXPORTS, RATE_FEED, Inputs, read_table


def _pipeline(spark: SparkSession, folder: str) -> OrderPipeline:
    use_utc(spark)
    return OrderPipeline.from_folder(spark, folder)


# ---------------------------------------------------------------- clean layer

def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per order_id with a deterministic survivor."""
    return _pipeline(spark, folder).clean_orders


def clean_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order lines deduplicated on the typed key, converted to EUR at the purchase-day rate."""
    return _pipeline(spark, folder).clean_order_items


def review_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per order: worst and mean review score and the number of review rows."""
    return _pipeline(spark, folder).review_rollup


def translate_categories(spark: SparkSession, folder: str) -> DataFrame:
    """English category, untranslated flag and typed weight per product."""
    return _pipeline(spark, folder).products


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer rows renamed and normalized, without deduplication."""
    return _pipeline(spark, folder).customers


def clean_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Seller rows renamed and normalized, without deduplication."""
    return _pipeline(spark, folder).sellers


# ---------------------------------------------------------------- rates

def rate_feed_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Landed feed rows as dated, typed quotes; unusable values dropped."""
    use_utc(spark)
    return normalize_rate_feed(read_table(spark, folder, RATE_FEED))


def forward_fill_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free daily BRL-per-EUR series."""
    return _pipeline(spark, folder).daily_rates


def rate_revision_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rates the feed later re-sent with a different value."""
    use_utc(spark)
    return rates.revision_report(read_table(spark, folder, RATE_FEED))


def period_average_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Mean BRL-per-EUR rate over quoted days of each comparison period."""
    return kpis.period_average_rate(_pipeline(spark, folder).daily_rates)


# ---------------------------------------------------------------- facts and KPIs


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order-grain fact table."""
    return _pipeline(spark, folder).fact_orders


def fact_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Item-grain fact table."""
    return _pipeline(spark, folder).fact_order_items


def weekly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly customer and supplier KPIs side by side."""
    return _pipeline(spark, folder).weekly_kpis


def weekly_customer_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly customer KPIs at order grain."""
    return kpis.weekly_customer_kpis(_pipeline(spark, folder).fact_orders)


def weekly_supplier_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly supplier KPIs at item grain."""
    return kpis.weekly_supplier_kpis(_pipeline(spark, folder).fact_order_items)


def supplier_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly seller scorecard."""
    return _pipeline(spark, folder).supplier_scorecard


def date_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Every calendar day from the first to the last purchase day."""
    orders = _pipeline(spark, folder).clean_orders
    days = orders.select(F.to_date("purchase_ts").alias("day"))
    return _date_spine(days, "day")


def currency_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue growth between two periods in BRL and EUR, and the gap."""
    return kpis.currency_growth(_pipeline(spark, folder).fact_order_items)


def period_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Item revenue of purchases inside the analysis period."""
    return kpis.period_revenue(_pipeline(spark, folder).fact_order_items)


def extreme_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Top-revenue and lowest on-time weeks of the analysis period."""
    return kpis.extreme_weeks(_pipeline(spark, folder).weekly_kpis)


def supplier_otd_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month change of each seller's on-time rate and revenue."""
    return kpis.month_over_month(_pipeline(spark, folder).supplier_scorecard)


def top_sellers_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's ten sellers with the most EUR revenue."""
    return kpis.top_sellers(_pipeline(spark, folder).supplier_scorecard, 10)


def otd_by_customer_state(spark: SparkSession, folder: str) -> DataFrame:
    """Customer on-time delivery and lead time per customer state."""
    p = _pipeline(spark, folder)
    return reports.otd_by_customer_state(p.fact_orders, p.customers)


def seller_state_otd(spark: SparkSession, folder: str) -> DataFrame:
    """Seller handover timeliness and revenue per seller state."""
    p = _pipeline(spark, folder)
    return reports.seller_state_otd(p.fact_order_items, p.sellers)


def category_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Items, revenue and complaint rate per English category and month."""
    p = _pipeline(spark, folder)
    return reports.category_monthly_revenue(p.fact_order_items, p.products)


def repeat_customer_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, the buyers and the share of returning buyers."""
    p = _pipeline(spark, folder)
    return reports.repeat_customer_share(p.clean_orders, p.raw_table("customer_accounts"))


# ---------------------------------------------------------------- stored tables

def _new_namespace(spark: SparkSession, label: str) -> str:
    folder = work_folder(spark, label)
    name = folder.rpartition("/")[2].replace("-", "_")
    ensure_namespace(spark, name, folder)
    return name


def report_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, sellers and products with their group and number of fact rows, stored as a table each."""
    columns = ["dimension", "member_id", "group_name", "is_listed", "fact_rows"]
    return store_dimensions(spark, _new_namespace(spark, "dimensions"), _pipeline(spark, folder)).select(columns)


# ---------------------------------------------------------------- data quality

def order_suite_of(p: OrderPipeline) -> DataFrame:
    return checks.order_suite({
        "orders": p.clean_orders, "order_items": p.clean_order_items, "order_reviews": p.raw_table("order_reviews"),
        "review_rollup": p.review_rollup, "products": p.products, "sellers": p.sellers,
    })


def dq_order_suite(spark: SparkSession, folder: str) -> DataFrame:
    """The thirteen order checks, one row each."""
    return order_suite_of(_pipeline(spark, folder))


def _raw_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in (*ORDER_EXPORTS, RATE_FEED)}


def dq_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """A completeness check per column of every raw table."""
    use_utc(spark)
    return checks.not_null_profile(_raw_tables(spark, folder))


def dq_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Surplus rows per natural key of every raw table."""
    use_utc(spark)
    return checks.uniqueness_profile(_raw_tables(spark, folder))


def dq_range(spark: SparkSession, folder: str) -> DataFrame:
    """Review scores, prices, freight and weights within their bounds."""
    p = _pipeline(spark, folder)
    return checks.range_suite(p.raw_table("order_reviews"), p.clean_order_items, p.products)


def dq_not_before(spark: SparkSession, folder: str) -> DataFrame:
    """Order timeline events never precede their predecessors."""
    return checks.timeline_suite(_pipeline(spark, folder).clean_orders)


def gate_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The seventeen control totals of the reconciliation gate, over the folder's tables."""
    p = _pipeline(spark, folder).stored()
    # The suite computed here is the latest (and only) run.
    latest = order_suite_of(p)
    inputs = Inputs(spark, folder)
    return gate.gate_metrics(
        inputs.order_headers,
        inputs.order_lines,
        inputs.order_reviews,
        p.stored_rates,
        p.fact_orders,
        p.fact_order_items,
        latest,
        p.weekly_kpis,
    )


# ---------------------------------------------------------------- approximate and predictive

def approx_weekly_active_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly item count and an estimate of distinct active sellers (HyperLogLog++)."""
    items = _pipeline(spark, folder).fact_order_items
    return items.groupBy(week_start("purchase_date").alias("week_start")).agg(
        F.count("*").alias("order_items"), approx_distinct("seller_id").alias("active_suppliers_approx")
    )


def approx_lead_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly median and 90th-percentile delivery lead time from a quantile sketch."""
    orders = _pipeline(spark, folder).fact_orders.where(F.col("lead_time_days").isNotNull())
    return orders.groupBy(week_start("purchase_date").alias("week_start")).agg(
        F.count("*").alias("delivered_orders"),
        approx_quantile("lead_time_days", 0.5).cast("int").alias("p50_lead_days"),
        approx_quantile("lead_time_days", 0.9).cast("int").alias("p90_lead_days"),
    )


def approx_popular_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products with at least 0.5 % of all clean items, with their item counts."""
    return frequent_items(_pipeline(spark, folder).clean_order_items, ["product_id"], 0.005, "approx_items")


def late_delivery_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Late-delivery probability of 2018 orders from a model trained on earlier orders."""
    p = _pipeline(spark, folder)
    return late_delivery_scores(
        p.fact_orders,
        p.fact_order_items,
        p.clean_orders,
        reports.customer_states(p.customers),
        p.products.select("product_id", "category"),
    )


# ---------------------------------------------------------------- delay analyses

def review_score_by_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, mean worst review score and complaint rate per days-late band."""
    return reports.review_score_by_delay(_pipeline(spark, folder).fact_orders)


def seller_delay_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller and month: seller processing days versus carrier days, and the late item rate."""
    p = _pipeline(spark, folder)
    return reports.delay_breakdown_by_seller(p.fact_order_items, p.clean_orders)


def late_rate_by_promise(spark: SparkSession, folder: str) -> DataFrame:
    """Late delivery share per promised lead time in days."""
    return reports.late_rate_by_promise(_pipeline(spark, folder).fact_orders)


def freight_share_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer state and month: item value, freight and freight as a share of value."""
    p = _pipeline(spark, folder)
    return reports.freight_share_by_state(p.fact_orders, p.customers)


# ---------------------------------------------------------------- monitoring

def weekly_kpi_maturity(spark: SparkSession, folder: str) -> DataFrame:
    """On-time and complaint rates of each purchase week as known 0 to 12 weeks after its end."""
    p = _pipeline(spark, folder)
    return monitoring.weekly_kpi_maturity(p.clean_orders, p.raw_table("order_reviews"))


def supplier_complaint_pareto(spark: SparkSession, folder: str) -> DataFrame:
    """Sellers that make deliveries late, ranked by the complaints this brings."""
    p = _pipeline(spark, folder)
    return monitoring.supplier_complaint_pareto(p.fact_orders, p.fact_order_items)


def review_delay_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per purchase week: how late reviews are created and how long their answers take."""
    p = _pipeline(spark, folder)
    return monitoring.review_delay_report(p.clean_orders, p.raw_table("order_reviews"))


def weekly_kpi_control_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Weeks whose KPIs leave the range of their usual fluctuation."""
    return monitoring.weekly_kpi_control_chart(_pipeline(spark, folder).weekly_kpis)


def rejected_values(spark: SparkSession, folder: str) -> DataFrame:
    """Raw values that typing turns into NULL."""
    use_utc(spark)
    return monitoring.rejected_values({name: read_table(spark, folder, name) for name in monitoring.TYPED_COLUMNS})


def supplier_otd_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """What each seller, category and customer state added to the weekly change of the supplier on-time rate."""
    p = _pipeline(spark, folder)
    return monitoring.supplier_otd_change_drivers(p.fact_order_items, p.products, p.customers)


# ---------------------------------------------------------------- planning

def stock_for_service_level(spark: SparkSession, folder: str) -> DataFrame:
    """Units and capital needed per product for service levels of 90 to 99 percent."""
    return planning.stock_for_service_level(_pipeline(spark, folder).fact_order_items)


def category_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected weekly items per category for eight weeks from July 2018."""
    p = _pipeline(spark, folder)
    return planning.category_demand_forecast(p.fact_order_items, p.products)
