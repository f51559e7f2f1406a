"""Weekly KPIs, the monthly supplier scorecard and period analyses.

Weeks start on Monday (``week_start`` is the Monday on or before the purchase
day) and months on their first day.  Undated rows form a NULL bucket.  Rates
are shares of 1s among non-NULL 0/1 flags (4 places), means skip NULLs
(2 places); both round half up.  Every aggregate is a grouped aggregate with
partial (map-side) aggregation, so a seller or week holding a large share of
all rows is reduced before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.functions.measures import count_where, flag_rate, in_period, mean, month_start, week_start

# Weeks whose Monday falls in this span are reported (the edges have too few orders).
ANALYSIS_START, ANALYSIS_END = "2017-01-01", "2018-08-31"


@dataclass(frozen=True)
class Period:
    """A named, inclusive day range."""

    name: str
    start: str
    end: str


# Same months of two consecutive years, compared by currency growth and average rate.
PERIOD_A = Period("A", "2017-01-01", "2017-08-31")
PERIOD_B = Period("B", "2018-01-01", "2018-08-31")


def weekly_customer_kpis(fact_orders: DataFrame) -> DataFrame:
    """Per purchase week at order grain: orders, cancellation, on-time, late, lead time, complaints."""
    return fact_orders.groupBy(week_start("purchase_date").alias("week_start")).agg(
        F.count("*").alias("orders"),
        flag_rate("is_canceled").alias("cancellation_rate"),
        flag_rate("delivery_on_time").alias("customer_otd"),
        count_where(F.col("delivery_on_time") == 0).alias("late_orders"),
        mean("lead_time_days").alias("avg_lead_time_days"),
        flag_rate("is_complaint").alias("complaint_rate"),
    )


def weekly_supplier_kpis(fact_items: DataFrame) -> DataFrame:
    """Per purchase week at item grain: items, revenue, handover on-time, processing days, sellers.

    Revenue sums item prices (freight excluded, canceled orders included).
    ``active_suppliers`` is an exact distinct count; Spark plans it as a
    second aggregation level keyed by (week, seller), which is pre-combined
    per partition like every other aggregate.
    """
    return fact_items.groupBy(week_start("purchase_date").alias("week_start")).agg(
        F.count("*").alias("order_items"),
        F.sum("price_eur").alias("revenue_eur"),
        F.sum("price_brl").alias("revenue_brl"),
        flag_rate("handover_on_time").alias("supplier_otd"),
        count_where(F.col("handover_on_time") == 0).alias("late_handovers"),
        mean("seller_processing_days").alias("avg_seller_processing_days"),
        F.count_distinct("seller_id").alias("active_suppliers"),
    )


def weekly_kpis(
    fact_orders: DataFrame,
    fact_items: DataFrame,
    start: str = ANALYSIS_START,
    end: str = ANALYSIS_END,
) -> DataFrame:
    """Customer and supplier KPIs side by side per week.

    A full outer join of the two weekly aggregates: a week present on one side
    only keeps NULLs (not 0) for the other side, and the two NULL weeks do not
    match each other.  ``is_analysis_period`` flags weeks whose Monday lies in
    ``[start, end]``.
    """
    customer = weekly_customer_kpis(fact_orders)
    supplier = weekly_supplier_kpis(fact_items)
    joined = customer.join(supplier, "week_start", "full")
    return joined.withColumn("is_analysis_period", in_period("week_start", start, end)).orderBy("week_start")


def supplier_scorecard(fact_items: DataFrame) -> DataFrame:
    """Per seller and purchase month: items, EUR revenue, handover on-time, processing days, complaints.

    The complaint rate is taken over items, so an order weighs by its item count.
    """
    return fact_items.groupBy("seller_id", month_start("purchase_date").alias("month")).agg(
        F.count("*").alias("order_items"),
        F.sum("price_eur").alias("revenue_eur"),
        flag_rate("handover_on_time").alias("supplier_otd"),
        count_where(F.col("handover_on_time") == 0).alias("late_handovers"),
        mean("seller_processing_days").alias("avg_seller_processing_days"),
        flag_rate("is_complaint").alias("complaint_rate"),
    )


def _sum_in(period: Period, value: str) -> F.Column:
    return F.sum(F.when(in_period("purchase_date", period.start, period.end), F.col(value)))


def currency_growth(fact_items: DataFrame, a: Period = PERIOD_A, b: Period = PERIOD_B) -> DataFrame:
    """Revenue of two periods in BRL and EUR, growth in each currency and the gap in points.

    One conditional-sum aggregate over the items; growth is NULL when the base is 0.
    """
    money = "decimal(38,2)"
    sums = fact_items.agg(
        _sum_in(a, "price_brl").alias("brl_a"),
        _sum_in(b, "price_brl").alias("brl_b"),
        _sum_in(a, "price_eur").alias("eur_a"),
        _sum_in(b, "price_eur").alias("eur_b"),
    ).select(*[F.coalesce(F.col(c), F.lit(0)).cast(money).alias(c) for c in ("brl_a", "brl_b", "eur_a", "eur_b")])

    def growth(base: str, later: str) -> F.Column:
        ratio = F.col(later).cast("double") / F.col(base).cast("double")
        return F.when(F.col(base) != 0, 100 * (ratio - 1))

    return sums.select(
        "*",
        growth("brl_a", "brl_b").alias("growth_brl_pct"),
        growth("eur_a", "eur_b").alias("growth_eur_pct"),
    ).withColumn("gap_pp", F.col("growth_brl_pct") - F.col("growth_eur_pct"))


def period_average_rate(daily: DataFrame, periods: tuple[Period, ...] = (PERIOD_A, PERIOD_B)) -> DataFrame:
    """Mean rate over quoted (not filled) days of each period: ``period, quoted_days, avg_rate``.

    Every period gets a row, with 0 days and a NULL mean when it has no quotes.
    """
    quoted = daily.where(~F.col("is_filled"))
    period_of = F.lit(None).cast("string")
    for p in reversed(periods):
        period_of = F.when(in_period("rate_date", p.start, p.end), F.lit(p.name)).otherwise(period_of)
    stats = quoted.select(period_of.alias("period"), "rate_per_eur").where(F.col("period").isNotNull())
    stats = stats.groupBy("period").agg(F.count("*").alias("quoted_days"), F.avg("rate_per_eur").alias("avg_rate"))
    names = daily.sparkSession.createDataFrame([(p.name,) for p in periods], "period string")
    return names.join(F.broadcast(stats), "period", "left").select(
        "period", F.coalesce(F.col("quoted_days"), F.lit(0)).cast("bigint").alias("quoted_days"), "avg_rate"
    )


def period_revenue(fact_items: DataFrame, start: str = ANALYSIS_START, end: str = ANALYSIS_END) -> DataFrame:
    """Items and EUR and BRL price sums of purchases inside ``[start, end]``; 0 if none."""
    inside = fact_items.where(in_period("purchase_date", start, end))
    return inside.agg(
        F.count("*").alias("items"),
        F.coalesce(F.sum("price_eur"), F.lit(0)).cast("decimal(38,2)").alias("revenue_eur"),
        F.coalesce(F.sum("price_brl"), F.lit(0)).cast("decimal(38,2)").alias("revenue_brl"),
    )


def extreme_weeks(weekly: DataFrame) -> DataFrame:
    """The top-revenue week and the lowest customer on-time week of the analysis period.

    NULL values are never chosen and ties go to the earliest week; a kind with
    no candidate gives no row.  Both weeks come from one aggregate, so the weekly
    table is computed once.
    """
    week = F.struct("week_start", "orders", "revenue_eur", "customer_otd", "late_orders")
    earlier_first = -F.unix_date("week_start")

    def best(value: Column) -> Column:
        return F.max_by(week, F.when(value.isNotNull(), F.struct(value, earlier_first)))

    found = weekly.where("is_analysis_period").agg(
        best(F.col("revenue_eur")).alias("top_revenue"), best(-F.col("customer_otd")).alias("lowest_otd")
    )
    kinds = F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("week")) for kind in found.columns))
    return found.select(F.inline(kinds)).where("week IS NOT NULL").select("kind", "week.*")


def month_over_month(scorecard: DataFrame) -> DataFrame:
    """Each seller's change of on-time rate and revenue against the previous calendar month.

    Rows without a month are left out.  A row is produced only when the same
    seller also has a row for the month before, so a gap gives no row.
    """
    by_month = Window.partitionBy("seller_id").orderBy("month")
    dated = scorecard.where(F.col("month").isNotNull() & F.col("seller_id").isNotNull())
    before = dated.withColumn("_before", F.lag(F.struct("month", "supplier_otd", "revenue_eur")).over(by_month))
    return before.where(F.col("_before.month") == F.add_months("month", -1)).select(
        "seller_id",
        "month",
        "supplier_otd",
        F.col("_before.supplier_otd").alias("prev_supplier_otd"),
        (F.col("supplier_otd") - F.col("_before.supplier_otd")).alias("otd_change"),
        "revenue_eur",
        F.col("_before.revenue_eur").alias("prev_revenue_eur"),
        (F.col("revenue_eur") - F.col("_before.revenue_eur")).alias("revenue_change"),
    )


def top_sellers(scorecard: DataFrame, k: int = 10) -> DataFrame:
    """Per month, the ``k`` sellers with the most EUR revenue (ties by seller_id).

    Ranking is partitioned by month over the scorecard (one row per seller and
    month); Spark keeps at most ``k`` rows per month and partition before the
    shuffle.
    """
    dated = scorecard.where(F.col("month").isNotNull() & F.col("revenue_eur").isNotNull())
    w = Window.partitionBy("month").orderBy(F.col("revenue_eur").desc(), F.col("seller_id").asc())
    ranked = dated.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "month", F.col("rank").cast("int"), "seller_id", "revenue_eur", "order_items", "supplier_otd"
    )
