"""The seventeen control totals the reconciliation gate checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.operators.reconcile import metric_rows, union_metrics

GATE_TESTS = [
    "raw_orders_rows",
    "raw_items_rows",
    "raw_reviews_rows",
    "rate_rows",
    "fact_orders_rows",
    "fact_items_rows",
    "items_without_eur",
    "revenue_brl",
    "revenue_eur",
    "canceled_orders",
    "late_orders",
    "late_handovers",
    "customer_otd_pct",
    "supplier_otd_pct",
    "dq_checks_latest",
    "dq_failed_latest",
    "weekly_kpi_rows",
]


def _pct(flag: str) -> F.Column:
    return F.round(100 * F.sum(flag) / F.count(flag), 2)


def gate_metrics(
    raw_orders: DataFrame,
    raw_items: DataFrame,
    raw_reviews: DataFrame,
    rates: DataFrame,
    fact_orders: DataFrame,
    fact_items: DataFrame,
    dq_latest: DataFrame,
    weekly: DataFrame,
) -> DataFrame:
    """``(test, actual decimal(38,2))`` rows: one aggregate per table, unpivoted and stacked."""
    count = F.count("*")
    return union_metrics([
        metric_rows(raw_orders, {"raw_orders_rows": count}),
        metric_rows(raw_items, {"raw_items_rows": count}),
        metric_rows(raw_reviews, {"raw_reviews_rows": count}),
        metric_rows(rates, {"rate_rows": count}),
        metric_rows(fact_orders, {
            "fact_orders_rows": count,
            "canceled_orders": F.sum("is_canceled"),
            "late_orders": F.count_if(F.col("delivery_on_time") == 0),
            "customer_otd_pct": _pct("delivery_on_time"),
        }),
        metric_rows(fact_items, {
            "fact_items_rows": count,
            "items_without_eur": F.count_if(F.col("price_eur").isNull()),
            "revenue_brl": F.sum("price_brl"),
            "revenue_eur": F.sum("price_eur"),
            "late_handovers": F.count_if(F.col("handover_on_time") == 0),
            "supplier_otd_pct": _pct("handover_on_time"),
        }),
        metric_rows(dq_latest, {"dq_checks_latest": count, "dq_failed_latest": F.sum("failed_rows")}),
        metric_rows(weekly, {"weekly_kpi_rows": count}),
    ])
