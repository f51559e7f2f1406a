"""Table comparison, stock levels and demand forecasts on small rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kpiforge.operators.compare import row_differences
from kpiforge.plans import planning
from kpiforge.plans.pipeline import OrderPipeline

ITEMS = "product_id string, purchase_date date, price_eur decimal(12,2)"


def test_differences_name_every_changed_value_and_lonely_row(spark):
    schema = "id string, line int, day date, amount decimal(12,2), note string"
    day = dt.date(2020, 1, 2)
    same = [("a", 1, day, Decimal("1.00"), "x"), ("a", None, None, None, None)]
    first = spark.createDataFrame([*same, ("b", 1, day, Decimal("2.50"), None), ("c", 1, None, None, "")], schema)
    second = spark.createDataFrame([*same, ("b", 1, None, Decimal("2.5"), ""), ("c", None, None, None, "")], schema)
    got = {tuple(r) for r in row_differences(first, second, ["id", "line"]).collect()}
    assert got == {
        ("b", 1, "changed", "day", "2020-01-02", None),
        ("b", 1, "changed", "note", None, ""),
        ("c", 1, "only_first", None, None, None),
        ("c", None, "only_second", None, None, None),
    }
    assert row_differences(first, first, ["id", "line"]).isEmpty()


def test_stock_covers_the_stated_share_of_windows(spark):
    start = dt.date(2020, 1, 1)
    sales = {"steady": [d for d in range(20)], "edges": [0, 0, 0, 19], "unpriced": [7] * 5, "outside": [25]}
    rows = [(p, start + dt.timedelta(d), None if p == "unpriced" else Decimal("2.00")) for p, days in sales.items() for d in days]
    got = planning.stock_for_service_level(spark.createDataFrame(rows, ITEMS), "2020-01-01", "2020-01-20", 3, (50, 100)).collect()
    want = {}
    for product, days in sales.items():
        demands = [sum(first <= d < first + 3 for d in days) for first in range(18)]
        for level in range(50, 101) if min(days) < 20 else ():
            want[product, level] = min(n for n in range(10) if 100 * sum(d <= n for d in demands) >= level * 18)
    assert {(r["product_id"], r["service_level_pct"]): r["stock_units"] for r in got} == want
    assert {r["unit_value_eur"] for r in got if r["product_id"] == "unpriced"} == {None}
    assert all(r["capital_eur"] == 2 * r["stock_units"] for r in got if r["product_id"] != "unpriced")
    with pytest.raises(ValueError):
        planning.stock_for_service_level(spark.createDataFrame(rows, ITEMS), "2020-01-01", "2020-01-02", 3)


def test_forecast_equals_smoothing_week_by_week(spark):
    monday = dt.date(2020, 3, 2)
    weekly = {"toys": [4, 0, 2, 6], "books": [3], "none": [5]}
    rows = [
        (name, monday - dt.timedelta(7 * (len(counts) - i) - i % 7), None)
        for name, counts in weekly.items() for i, count in enumerate(counts) for _ in range(count)
    ]
    rows += [("toys", monday, None), ("late", monday, None), ("toys", None, None)]
    products = spark.createDataFrame([("toys", "toys"), ("books", "books"), ("late", "late")], "product_id string, category string")
    got = planning.category_demand_forecast(spark.createDataFrame(rows, ITEMS), products, "2020-03-02", 2, 0.25).collect()
    want = {}
    for name in ("toys", "books"):
        weights = [0.75 ** age for age in range(len(weekly[name]))]
        level = sum(w * n for w, n in zip(weights, reversed(weekly[name]))) / sum(weights)
        want |= {(name, monday + dt.timedelta(7 * i)): pytest.approx(level) for i in range(2)}
    assert {(r["category"], r["week_start"]): r["forecast_items"] for r in got} == want


def test_forecast_beats_repeating_the_last_week(spark, data_dir):
    p = OrderPipeline.from_folder(spark, f"{data_dir}/sf0.01")
    categories = p.products.groupBy("product_id").agg(F.min("category").alias("category"))
    week = F.date_trunc("week", "purchase_date").cast("date").alias("week_start")
    sold = p.fact_order_items.join(categories, "product_id").groupBy("category", week).count()
    sold = {(r["category"], r["week_start"]): r["count"] for r in sold.collect()}
    forecast = planning.category_demand_forecast(p.fact_order_items, p.products).collect()
    assert len(forecast) == 8 * len({r["category"] for r in forecast}) > 0
    actual = [sold.get((r["category"], r["week_start"]), 0) for r in forecast]
    repeated = [sold.get((r["category"], dt.date(2018, 6, 25)), 0) for r in forecast]

    def error(guesses):
        return sum((guess - true) ** 2 for guess, true in zip(guesses, actual)) ** 0.5

    assert error([r["forecast_items"] for r in forecast]) < 0.9 * error(repeated)
