"""Keeps the stored fact tables and weekly KPIs current from newly arrived orders and reviews.

The facts are stored by purchase week.  New rows are merged with what is stored of the
same orders, their facts are rebuilt, and only weeks with a fact that really changed
are written again.  Every step gives the same tables when repeated, so a stopped
refresh is simply run again with the same rows.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.functions.measures import week_start
from kpiforge.operators.dedup import first_per_key
from kpiforge.plans import clean, facts, kpis
from kpiforge.session import materialize, use_utc
from kpiforge.sources.catalog import overwrite_table, qualified

WEEK = "purchase_week"
# Stored beside the business tables: order rows and worst review scores as they came, lines and daily rates.
ORDER_ROWS, REVIEW_SCORES, LINES, RATES = "order_rows", "review_scores", "order_line_rows", "daily_rates"
# The items of the first build, stored by order so that both facts join them without a shuffle.
FIRST_ITEMS = "first_order_items"
FACTS = ("fact_orders", "fact_order_items")


def _by_week(fact: DataFrame) -> DataFrame:
    return fact.withColumn(WEEK, week_start("purchase_date"))


def _worst_scores(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("order_id").agg(F.min(clean.review_score()).alias("review_score_min"))


def create_business_tables(
    spark: SparkSession, namespace: str, orders: DataFrame, lines: DataFrame, reviews: DataFrame, daily_rates: DataFrame
) -> None:
    """Build and store the facts and weekly KPIs from raw orders, lines and reviews, with what a refresh needs."""
    use_utc(spark)
    t = partial(qualified, namespace)
    overwrite_table(clean.clean_orders(orders), t(ORDER_ROWS), "order_id")
    overwrite_table(_worst_scores(reviews), t(REVIEW_SCORES), "order_id")
    overwrite_table(lines, t(LINES))
    overwrite_table(daily_rates, t(RATES))
    known, scores = spark.table(t(ORDER_ROWS)), spark.table(t(REVIEW_SCORES))
    overwrite_table(clean.clean_order_items(spark.table(t(LINES)), known, spark.table(t(RATES))), t(FIRST_ITEMS), "order_id")
    items = spark.table(t(FIRST_ITEMS))
    built = {"fact_orders": facts.fact_orders(known, items, scores), "fact_order_items": facts.fact_order_items(items, known, scores)}
    for name, fact in built.items():
        weekly = _by_week(fact).repartition(WEEK, F.pmod(F.xxhash64("order_id"), F.lit(8)))
        weekly.write.mode("overwrite").partitionBy(WEEK).format("parquet").saveAsTable(t(name))
    overwrite_table(kpis.weekly_kpis(*(spark.table(t(name)).drop(WEEK) for name in FACTS)), t("weekly_kpis"))


def _in_weeks(weeks: list[dt.date | None], column: str = WEEK) -> Column:
    """A filter on partitions; None stands for undated rows."""
    dated = F.col(column).isin([w for w in weeks if w is not None])
    return F.coalesce(dated, F.lit(False)) | F.col(column).isNull() if None in weeks else dated


def _replace_orders(spark: SparkSession, table: str, changed: DataFrame, fresh: DataFrame, weeks: list[dt.date | None]) -> None:
    """Write the given weeks of a fact table again, with the ``fresh`` rows in place of those of ``changed`` orders."""
    stored = spark.table(table)
    others = stored.where(_in_weeks(weeks)).join(changed, "order_id", "left_anti").select(*stored.columns)
    rows = others.unionByName(_by_week(fresh.join(changed, "order_id", "left_semi")))
    rows = materialize(rows, "changed-weeks")
    left = {r[0] for r in rows.select(WEEK).distinct().collect()}  # one row a week
    spread = rows.select(*stored.columns).repartition(WEEK, F.pmod(F.xxhash64("order_id"), F.lit(8)))
    mode = "spark.sql.sources.partitionOverwriteMode"  # inserts into a table read it from the session only
    earlier = spark.conf.get(mode)
    spark.conf.set(mode, "dynamic")
    try:
        spread.write.mode("overwrite").insertInto(table)
    finally:
        spark.conf.set(mode, earlier)
    held = {r[0] for r in stored.where(_in_weeks(weeks)).select(WEEK).distinct().collect()}
    for week in held - left:
        value = "NULL" if week is None else f"DATE'{week}'"
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({WEEK} = {value})")


def refresh_business_tables(spark: SparkSession, namespace: str, new_orders: DataFrame, new_reviews: DataFrame) -> DataFrame:
    """Bring the stored tables up to date with new raw order and review rows; lists the orders that changed.

    Returns, for every order whose fact is new (``change`` is ``insert``) or differs in
    any column (``update``), its ``order_id``, ``change``, ``week_start``,
    ``order_status``, ``delivery_on_time`` and ``is_complaint``.  Afterwards all tables
    equal a full build from all rows.  Reviews and lines may arrive before their order.
    """
    use_utc(spark)
    t = partial(qualified, namespace)
    scores = _worst_scores(new_reviews)
    arrived = materialize(new_orders.select("order_id").unionByName(scores.select("order_id")).distinct(), "arrived")

    def stored(name: str) -> DataFrame:
        return spark.table(t(name)).join(arrived, "order_id", "left_semi")

    all_rows = stored(ORDER_ROWS).unionByName(clean.typed_orders(new_orders))
    orders = materialize(first_per_key(all_rows, ["order_id"], clean.ORDER_SURVIVOR_ORDER), "orders")
    worst = stored(REVIEW_SCORES).unionByName(scores).groupBy("order_id").agg(F.min("review_score_min").alias("review_score_min"))
    worst = materialize(worst, "scores")
    items = materialize(clean.clean_order_items(stored(LINES), orders, spark.table(t(RATES))), "items")
    fresh = {
        "fact_orders": materialize(facts.fact_orders(orders, items, worst), "fact-orders"),
        "fact_order_items": materialize(facts.fact_order_items(items, orders, worst), "fact-items"),
    }
    before = {name: stored(name).select(*fresh[name].columns) for name in FACTS}

    values = F.struct(*fresh["fact_orders"].columns)
    old = before["fact_orders"].select("order_id", values.alias("old"))
    compared = fresh["fact_orders"].select("*", values.alias("new")).join(old, "order_id", "left")
    changes = compared.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "order_id",
        F.when(F.col("old").isNull(), "insert").otherwise("update").alias("change"),
        week_start("purchase_date").alias("week_start"),
        "order_status",
        "delivery_on_time",
        "is_complaint",
    )
    changes = materialize(changes, "changes")

    # Items also hold times that the order's own fact does not show.
    now, then = fresh["fact_order_items"], before["fact_order_items"]
    differing = now.exceptAll(then).unionByName(then.exceptAll(now)).select("order_id")
    changed = materialize(changes.select("order_id").unionByName(differing).distinct(), "changed")
    versions = [df.join(changed, "order_id", "left_semi") for df in (fresh["fact_orders"], before["fact_orders"])]
    weeks = versions[0].unionByName(versions[1]).select(week_start("purchase_date")).distinct()
    weeks = [r[0] for r in weeks.collect()]  # one row a week

    known = [c for c in orders.columns if c != "order_id"]
    new_rows = materialize(orders.exceptAll(stored(ORDER_ROWS).select("order_id", *known)), "new-orders")
    new_scores = materialize(worst.exceptAll(stored(REVIEW_SCORES)), "new-scores")
    for name, rows in ((ORDER_ROWS, new_rows), (REVIEW_SCORES, new_scores)):  # in the buckets that the table has
        rows.select(*spark.table(t(name)).columns).write.insertInto(t(name))
    if weeks:
        for name in FACTS:
            _replace_orders(spark, t(name), changed, fresh[name], weeks)
        renewed = kpis.weekly_kpis(*(spark.table(t(name)).where(_in_weeks(weeks)).drop(WEEK) for name in FACTS))
        kept = spark.table(t("weekly_kpis")).where(~_in_weeks(weeks, "week_start") | (F.col("week_start").isNull() & F.lit(None not in weeks)))
        overwrite_table(materialize(kept.unionByName(renewed), "weekly-kpis"), t("weekly_kpis"))
    return changes
