"""Reports that tell when figures can be trusted, what stands out and who causes it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.functions.measures import flag_rate, mean, week_start
from kpiforge.functions.parsing import date_prefix, plain_decimal, strict_int, strict_timestamp
from kpiforge.operators.ranking import global_ranking
from kpiforge.plans.clean import review_score
from kpiforge.plans.facts import COMPLAINT_MAX_SCORE, delivery_on_time

CHART_KPIS = (
    "cancellation_rate", "customer_otd", "avg_lead_time_days", "complaint_rate", "supplier_otd", "avg_seller_processing_days",
)
# Limits of a chart of single values lie this many mean steps from the centre (three standard deviations).
STEPS_TO_LIMIT = 2.66


def weekly_kpi_maturity(orders: DataFrame, reviews: DataFrame, weeks: int = 12) -> DataFrame:
    """What was known of each purchase week's deliveries and complaints 0 to ``weeks`` weeks after its end.

    An order counts as delivered, reviewed or complained about from one week on: the
    first whose cut-off day is not before that delivery or review.  So each order is
    counted once per fact, and running sums over the few rows of a week give all cut-offs.
    """
    created = F.to_date(strict_timestamp("review_creation_date"))
    scored = reviews.select("order_id", review_score().alias("score"), created.alias("created"))
    scored = scored.where("score IS NOT NULL AND created IS NOT NULL").groupBy("order_id").agg(
        F.min("created").alias("reviewed"),
        F.min(F.when(F.col("score") <= COMPLAINT_MAX_SCORE, F.col("created"))).alias("complained"),
    )
    dated = orders.where("purchase_ts IS NOT NULL").withColumn("week_start", week_start("purchase_ts"))

    def known_after(day: Column) -> Column:
        late = F.datediff(day, F.date_add("week_start", 6))
        return F.when(late <= 0, 0).otherwise(F.ceil(late / 7)).cast("int")

    on_time = delivery_on_time()
    delivered = F.when(on_time.isNotNull(), F.to_date("delivered_customer_ts"))
    days = {
        "delivered": delivered,
        "on_time": F.when(on_time == 1, delivered),
        "reviewed": F.col("reviewed"),
        "complained": F.col("complained"),
    }
    facts = (F.struct(F.lit(what).alias("what"), known_after(day).alias("weeks_later")) for what, day in days.items())
    events = dated.join(scored, "order_id", "left").select("week_start", F.inline(F.array(*facts)))
    counts = events.groupBy("week_start", "weeks_later").agg(*(F.count_if(F.col("what") == k).alias(k) for k in days))
    grid = counts.select("week_start").distinct().withColumn("weeks_later", F.explode(F.sequence(F.lit(0), F.lit(weeks))))
    upto = Window.partitionBy("week_start").orderBy("weeks_later")
    known = grid.join(counts, ["week_start", "weeks_later"], "left")
    known = known.select("week_start", "weeks_later", *(F.coalesce(F.sum(k).over(upto), F.lit(0)).alias(k) for k in days))

    def share(part: str, whole: str) -> Column:
        return F.when(F.col(whole) > 0, F.round(F.col(part) / F.col(whole), 4))

    return known.select(
        "week_start",
        "weeks_later",
        F.col("delivered").alias("delivered_orders"),
        share("on_time", "delivered").alias("customer_otd"),
        F.col("reviewed").alias("reviewed_orders"),
        share("complained", "reviewed").alias("complaint_rate"),
    )


def supplier_complaint_pareto(fact_orders: DataFrame, fact_items: DataFrame) -> DataFrame:
    """Sellers whose late handovers made orders late, ranked by the complaints about these orders.

    ``excess_complaints`` is how many more there were than the complaint rate of
    punctual orders would give.  An order counts once for each seller that delayed it.
    """
    late = fact_items.where("delivery_on_time = 0 AND handover_on_time = 0")
    late = late.groupBy("seller_id", "order_id").agg(F.max("is_complaint").alias("is_complaint"))
    sellers = late.groupBy("seller_id").agg(
        F.count("*").alias("late_orders"),
        F.coalesce(F.sum("is_complaint"), F.lit(0)).alias("complaints"),
        F.count("is_complaint").alias("judged"),
    )
    usual = fact_orders.where("delivery_on_time = 1").agg(F.avg("is_complaint").alias("usual"))
    order = [F.desc("complaints"), F.desc("late_orders"), F.asc("seller_id")]
    ranked = global_ranking(sellers, order, {"so_far": "complaints"})
    total = sellers.agg(F.sum("complaints").alias("total"))
    return ranked.join(F.broadcast(usual)).join(F.broadcast(total)).select(
        F.col("rank").cast("bigint").alias("rank"),
        "seller_id",
        "late_orders",
        "complaints",
        (F.col("complaints") - F.col("judged") * F.col("usual")).alias("excess_complaints"),
        F.when(F.col("total") > 0, F.col("so_far") / F.col("total")).alias("cumulative_share"),
    )


def review_delay_report(orders: DataFrame, reviews: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per purchase week: days from delivery to review, the share later than ``late_after_days``, hours to the answer.

    Exact repeats of a review row count once.  Reviews from before the delivery have no delay.
    """
    created, answered = strict_timestamp("review_creation_date"), strict_timestamp("review_answer_timestamp")
    days = F.datediff(F.to_date("created"), F.to_date("delivered_customer_ts"))
    seconds = F.unix_timestamp("answered") - F.unix_timestamp("created")
    timed = reviews.distinct().select("order_id", created.alias("created"), answered.alias("answered")).join(orders, "order_id")
    timed = timed.select(
        week_start("purchase_ts").alias("week_start"),
        F.when(days >= 0, days).alias("delay"),
        F.when(seconds >= 0, seconds).alias("seconds"),
    )
    return timed.groupBy("week_start").agg(
        F.count("*").alias("reviews"),
        mean("delay").alias("avg_delay_days"),
        flag_rate((F.col("delay") > late_after_days).cast("int")).alias("late_share"),
        (F.avg("seconds") / 3600).alias("avg_answer_hours"),
    )


def weekly_kpi_control_chart(weekly: DataFrame) -> DataFrame:
    """Centre, limits and a signal for every week of six weekly KPIs inside the analysis period.

    The limits follow from the mean step between neighbouring known weeks.  A KPI has
    one row a week, so each series is small enough for one task.
    """
    series = weekly.where("is_analysis_period").select(
        "week_start", F.inline(F.array(*(F.struct(F.lit(k).alias("kpi"), F.col(k).cast("double").alias("value")) for k in CHART_KPIS)))
    )
    series = series.where("value IS NOT NULL")
    step = F.abs(F.col("value") - F.lag("value").over(Window.partitionBy("kpi").orderBy("week_start")))
    whole = Window.partitionBy("kpi")
    charted = series.withColumn("step", step).select(
        "kpi", "week_start", "value", F.avg("value").over(whole).alias("center"), (STEPS_TO_LIMIT * F.avg("step").over(whole)).alias("reach")
    )
    above, below = (F.col("value") - F.col("center"), F.col("center") - F.col("value"))
    margin = F.col("reach") + 0.000001
    return charted.select(
        "kpi",
        "week_start",
        "value",
        "center",
        (F.col("center") - F.col("reach")).alias("lower_limit"),
        (F.col("center") + F.col("reach")).alias("upper_limit"),
        F.when(above > margin, "above").when(below > margin, "below").otherwise("none").alias("signal"),
    )


# Per source table: the column that names a record and how each checked column is typed.
TYPED_COLUMNS = {
    "order_headers": ("order_id", {
        "order_purchase_timestamp": strict_timestamp,
        "order_approved_at": strict_timestamp,
        "order_delivered_carrier_date": strict_timestamp,
        "order_delivered_customer_date": strict_timestamp,
        "order_estimated_delivery_date": date_prefix,
    }),
    "order_lines": ("order_id", {
        "order_item_id": strict_int,
        "shipping_limit_date": strict_timestamp,
        "price": plain_decimal,
        "freight_value": plain_decimal,
    }),
    "order_reviews": ("review_id", {"review_score": strict_int}),
    "product_catalog": ("product_id", {"product_weight_g": strict_int}),
}


def rejected_values(raw: dict[str, DataFrame]) -> DataFrame:
    """Every raw value that typing turns into NULL, with its record and how many rows hold it.

    ``raw`` maps the names in ``TYPED_COLUMNS`` to their tables; each is read once.
    """
    found = None
    for table, (record, parsers) in TYPED_COLUMNS.items():
        bad = [
            F.when(F.col(c).isNotNull() & parse(c).isNull(), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")))
            for c, parse in parsers.items()
        ]
        rows = raw[table].select(F.lit(table).alias("table_name"), F.col(record).alias("record_id"), F.inline(F.array_compact(F.array(*bad))))
        found = rows if found is None else found.unionAll(rows)
    return found.groupBy("table_name", "record_id", "column_name", "raw_value").agg(F.count("*").alias("occurrences"))


def supplier_otd_change_drivers(fact_items: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Which sellers, categories and customer states moved the weekly supplier on-time rate.

    For each week whose preceding week also has measured items, the change of the on-time
    rate is split over the members of each dimension.  A member contributes by its own rate
    and by its weight among all items, both against the earlier overall rate, so a growing
    share of a punctual seller counts as well.  Contributions of a dimension add up to the change.

    The items are read once and counted per week and id; only these counts meet the
    categories and states.  Each count is dealt to its own week and, as the past, to the next.
    """
    ids = {"seller": "seller_id", "category": "product_id", "customer_state": "customer_id"}
    measured = fact_items.where("purchase_date IS NOT NULL AND handover_on_time IS NOT NULL")
    measured = measured.select(week_start("purchase_date").alias("week_start"), "handover_on_time", *ids.values())
    # Bits of the grouping id, from the left: 0 for a column that the row is grouped by.
    level = F.grouping_id()
    counts = measured.groupingSets([["week_start", i] for i in ids.values()], "week_start", *ids.values()).agg(
        F.count("*").alias("items"), F.sum("handover_on_time").alias("on_time"), level.alias("level")
    )
    dimension = F.element_at(F.create_map(F.lit(3), F.lit("seller"), F.lit(5), F.lit("category"), F.lit(6), F.lit("customer_state")), F.col("level").cast("int"))
    counts = counts.select("week_start", dimension.alias("dimension"), F.coalesce(*ids.values()).alias("id"), "items", "on_time")
    named = products.groupBy(F.lit("category").alias("dimension"), F.col("product_id").alias("id")).agg(F.min("category").alias("name"))
    named = named.unionByName(
        customers.groupBy(F.lit("customer_state").alias("dimension"), F.col("customer_id").alias("id")).agg(F.min("state").alias("name"))
    )
    member = F.when(F.col("dimension") == "seller", F.col("id")).otherwise(F.col("name")).alias("member")
    members = counts.join(named, ["dimension", "id"], "left").groupBy("week_start", "dimension", member).agg(
        F.sum("items").alias("items"), F.sum("on_time").alias("on_time")
    )
    nothing = F.lit(0).cast("bigint")
    now = F.struct("week_start", "items", "on_time", nothing.alias("prev_items"), nothing.alias("prev_on_time"))
    later = F.struct(F.date_add("week_start", 7).alias("week_start"), nothing.alias("items"), nothing.alias("on_time"),
                     F.col("items").alias("prev_items"), F.col("on_time").alias("prev_on_time"))
    figures = ("items", "on_time", "prev_items", "prev_on_time")
    pairs = members.select("dimension", "member", F.inline(F.array(now, later))).groupBy("week_start", "dimension", "member").agg(
        *(F.sum(c).alias(c) for c in figures)
    )
    everyone = Window.partitionBy("week_start", "dimension")
    pairs = pairs.select("*", *(F.sum(c).over(everyone).alias(f"all_{c}") for c in figures)).where("all_items > 0 AND all_prev_items > 0")
    # One exact fraction, so that halves round up: each side is (on time - items * earlier rate) / all items.
    n, k, n0, k0, total, total0, hits0 = (
        F.col(c).cast("decimal(12,0)") for c in (*figures, "all_items", "all_prev_items", "all_prev_on_time")
    )
    upper = total0 * (k * total0 - n * hits0) - total * (k0 * total0 - n0 * hits0)
    contribution = upper.cast("double") / (total * total0 * total0).cast("double")
    return pairs.select("week_start", "dimension", "member", "items", "prev_items", F.round(contribution, 9).alias("contribution"))
