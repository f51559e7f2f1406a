"""Stock levels and demand forecasts from the items sold so far."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.functions.measures import in_period, week_start
from kpiforge.plans.kpis import ANALYSIS_END, ANALYSIS_START

RESTOCK_DAYS = 14
SERVICE_LEVELS = (90, 99)

FORECAST_FROM, FORECAST_WEEKS = "2018-07-02", 8
SMOOTHING = 0.2


def stock_for_service_level(
    fact_items: DataFrame,
    start: str = ANALYSIS_START,
    end: str = ANALYSIS_END,
    restock_days: int = RESTOCK_DAYS,
    levels: tuple[int, int] = SERVICE_LEVELS,
) -> DataFrame:
    """Per product and service level in percent: the stock that lasts until new goods arrive, and its value.

    A window is any ``restock_days`` consecutive days of the period.  The stock is the
    smallest number of units that covers the demand of at least that share of all windows;
    windows without sales count as demand 0.  A product's mean EUR price values the stock,
    NULL without any price.

    Items are first counted per product and day, and only windows that hold a sale are
    built, so a product has at most one row per day of the period, however much it sells.
    """
    windows = (dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days + 2 - restock_days
    if windows < 1:
        raise ValueError(f"the period {start} to {end} is shorter than {restock_days} days")
    day = F.datediff("purchase_date", F.lit(start).cast("date"))
    daily = fact_items.where(in_period("purchase_date", start, end)).groupBy("product_id", day.alias("day")).agg(
        F.count("*").alias("sold"), F.sum("price_eur").alias("value"), F.count("price_eur").alias("priced")
    )
    # A day belongs to the windows that start on it or up to restock_days - 1 days before; the prices
    # go to a row of their own, without a window, so that they count once.
    first = F.greatest(F.lit(0), F.col("day") - (restock_days - 1))
    last = F.least(F.lit(windows - 1), F.col("day"))
    starts = F.concat(F.sequence(first, last), F.array(F.lit(None).cast("int")))
    demand = daily.withColumn("window", F.explode(starts)).groupBy("product_id", "window").agg(
        F.sum("sold").alias("demand"), F.sum("value").alias("value"), F.sum("priced").alias("priced")
    )
    in_window = F.col("window").isNotNull()
    products = demand.groupBy("product_id").agg(
        F.sort_array(F.collect_list(F.when(in_window, F.col("demand")))).alias("demands"),
        (F.max(F.when(~in_window, F.col("value"))).cast("double") / F.max(F.when(~in_window, F.nullif("priced", F.lit(0))))).alias("unit_value_eur"),
    )
    levelled = products.withColumn("service_level_pct", F.explode(F.sequence(*(F.lit(level) for level in levels))))
    covered = F.ceil(F.col("service_level_pct") * windows / F.lit(100)).cast("int")
    position = covered - (windows - F.size("demands"))
    stock = F.when(position > 0, F.get("demands", position - 1)).otherwise(0).cast("bigint")
    return levelled.withColumn("stock_units", stock).select(
        "product_id",
        "service_level_pct",
        "stock_units",
        "unit_value_eur",
        (F.col("stock_units") * F.col("unit_value_eur")).alias("capital_eur"),
    )


def category_demand_forecast(
    fact_items: DataFrame,
    products: DataFrame,
    first_week: str = FORECAST_FROM,
    weeks: int = FORECAST_WEEKS,
    smoothing: float = SMOOTHING,
) -> DataFrame:
    """Expected items per category for each of ``weeks`` weeks from the Monday ``first_week``.

    Simple exponential smoothing of the weekly demand: the latest week before
    ``first_week`` weighs most, and each earlier one ``1 - smoothing`` times the next.
    Weeks without items count as 0, from a category's first sale on.  A week's weight
    depends on its age alone, so the forecast is one weighted sum over items and needs no
    table of all weeks.  Later orders have no influence; items without a category are left out.
    """
    monday = F.lit(first_week).cast("date")
    sold = fact_items.where(F.col("purchase_date") < monday)
    age = (F.datediff(monday, week_start("purchase_date")) / 7 - 1).cast("int").alias("age")
    per_product = sold.groupBy("product_id", age).agg(F.count("*").alias("items"))
    categories = products.groupBy("product_id").agg(F.min("category").alias("category")).where("category IS NOT NULL")
    kept = F.lit(1 - smoothing)
    levels = per_product.join(categories, "product_id").groupBy("category").agg(
        (smoothing * F.sum(F.col("items") * F.pow(kept, "age")) / (1 - F.pow(kept, F.max("age") + 1))).alias("forecast_items")
    )
    ahead = F.explode(F.transform(F.sequence(F.lit(0), F.lit(weeks - 1)), lambda week: F.date_add(monday, week * 7)))
    return levels.select("category", ahead.alias("week_start"), "forecast_items")
