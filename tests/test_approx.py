"""Approximate aggregates stay within their stated error bounds on whole tables."""

import math

from pyspark.sql import functions as F

from kpiforge.functions.measures import week_start
from kpiforge.plans import queries


def test_active_suppliers_within_two_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    approx = {r["week_start"]: r["active_suppliers_approx"] for r in queries.approx_weekly_active_suppliers(spark, folder).collect()}
    exact = {r["week_start"]: r["active_suppliers"] for r in queries.weekly_supplier_kpis(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[w] - exact[w]) <= 0.02 * exact[w] for w in exact)


def test_lead_time_quantiles_within_rank_error(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    orders = queries.fact_orders(spark, folder).where(F.col("lead_time_days").isNotNull())
    values = {}
    for r in orders.select(week_start("purchase_date").alias("w"), "lead_time_days").collect():
        values.setdefault(r["w"], []).append(r["lead_time_days"])
    for r in queries.approx_lead_time_quantiles(spark, folder).collect():
        xs = sorted(values[r["week_start"]])
        n = len(xs)
        assert r["delivered_orders"] == n
        for q, v in ((0.5, r["p50_lead_days"]), (0.9, r["p90_lead_days"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_popular_products_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    items = queries.clean_order_items(spark, folder)
    n = items.count()
    exact = {r["product_id"]: r["c"] for r in items.groupBy("product_id").agg(F.count("*").alias("c")).collect()}
    got = {r["product_id"]: r["approx_items"] for r in queries.approx_popular_products(spark, folder).collect()}
    assert all(p in got for p, c in exact.items() if c >= 0.005 * n)
    assert all(exact[p] >= 0.004 * n and abs(c - exact[p]) <= 0.001 * n for p, c in got.items())
