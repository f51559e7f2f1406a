"""Refreshed tables equal a full build; only checked tables are published."""

import uuid

import pytest
from pyspark.sql import functions as F

from kpiforge.operators.reconcile import GateFailure
from kpiforge.plans import layers, publish, refresh
from kpiforge.plans.pipeline import OrderPipeline
from kpiforge.session import use_utc
from kpiforge.sources.catalog import ensure_namespace, overwrite_table, qualified


@pytest.fixture
def namespace(spark, scratch):
    name = f"t_{uuid.uuid4().hex[:8]}"
    ensure_namespace(spark, name, scratch)
    return name


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refresh_equals_a_full_build(spark, data_dir, namespace, folder):
    use_utc(spark)
    p = OrderPipeline.from_folder(spark, f"{data_dir}/{folder}")
    orders, reviews = p.raw_table("order_headers"), p.raw_table("order_reviews")
    late_order = F.coalesce(F.col("order_delivered_customer_date") >= "2018-05-01", F.lit(False))
    late_review = F.coalesce(F.col("review_creation_date") >= "2018-05-01", F.lit(False))
    first, score = orders.where(~late_order), reviews.where(~late_review)
    refresh.create_business_tables(spark, namespace, first, p.raw_table("order_lines"), score, p.daily_rates)
    before = {r["order_id"]: r for r in spark.table(qualified(namespace, "fact_orders")).drop(refresh.WEEK).collect()}

    changes = refresh.refresh_business_tables(spark, namespace, orders.where(late_order), reviews.where(late_review))
    after = {r["order_id"]: r for r in p.fact_orders.collect()}
    expected = {i: "update" if i in before else "insert" for i, r in after.items() if before.get(i) != r}
    assert {r["order_id"]: r["change"] for r in changes.collect()} == expected and changes.count() == len(expected)
    assert {"insert", "update"} == set(expected.values())

    full = {"fact_orders": p.fact_orders, "fact_order_items": p.fact_order_items, "weekly_kpis": p.weekly_kpis}
    for _ in range(2):
        for name, table in full.items():
            assert rows(spark.table(qualified(namespace, name)).select(*table.columns)) == rows(table), name
        again = refresh.refresh_business_tables(spark, namespace, orders.where(late_order), reviews.where(late_review))
        assert again.count() == 0


def test_a_week_that_loses_its_only_order(spark, namespace):
    """Made-up orders: a corrected purchase day moves one from a week of its own."""
    columns = [
        "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
        "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
    ]
    schema = ", ".join(f"{c} string" for c in columns)
    order = ("a", "c", "created", "2017-05-10 10:00:00", None, None, None, "2017-06-01")
    moved = ("a", "c", "created", "2017-03-01 10:00:00", None, None, None, "2017-06-01")
    undated = ("b", "c", "created", None, None, None, None, None)
    lines = spark.createDataFrame(
        [("a", "1", "p", "s", None, "5.00", "1.00")],
        "order_id string, order_item_id string, product_id string, seller_id string, shipping_limit_date string, price string, freight_value string",
    )
    reviews = spark.createDataFrame([], "order_id string, review_score string")
    rates = spark.createDataFrame([], "rate_date date, rate_per_eur double")
    refresh.create_business_tables(spark, namespace, spark.createDataFrame([order, undated], schema), lines, reviews, rates)
    changes = refresh.refresh_business_tables(spark, namespace, spark.createDataFrame([moved], schema), reviews)
    assert [(r["order_id"], r["change"], str(r["week_start"])) for r in changes.collect()] == [("a", "update", "2017-02-27")]
    for name, column in (("fact_orders", refresh.WEEK), ("fact_order_items", refresh.WEEK), ("weekly_kpis", "week_start")):
        weeks = {str(r[0]) for r in spark.table(qualified(namespace, name)).select(column).collect()}
        assert weeks == ({"2017-02-27"} if name == "fact_order_items" else {"2017-02-27", "None"})


def test_failed_totals_publish_nothing(spark, data_dir, namespace):
    use_utc(spark)
    p = OrderPipeline.from_folder(spark, f"{data_dir}/sf0.001")
    for raw, export in layers.RAW_EXPORTS.items():
        overwrite_table(p.raw_table(export), qualified(namespace, raw))
    overwrite_table(p.stored_rates, qualified(namespace, layers.RATE_TABLE))
    layers.clean_layer(spark, namespace)
    with pytest.raises(LookupError):
        publish.published(spark, namespace, "fact_orders")
    orders, items = p.fact_orders.count(), p.fact_order_items.count()
    good = {"fact_orders_rows": orders, "fact_items_rows": items}
    publish.publish_checked(spark, namespace, good)
    first = publish.current_version(spark, namespace)

    none = spark.createDataFrame([], spark.table(qualified(namespace, "clean_order_items")).schema)
    overwrite_table(none, qualified(namespace, "clean_order_items"))
    with pytest.raises(GateFailure) as failure:
        publish.publish_checked(spark, namespace, good)
    assert "fact_items_rows" in str(failure.value) and "fact_orders_rows" not in str(failure.value)
    assert publish.current_version(spark, namespace) == first
    for name in layers.BUSINESS_TABLES:
        assert publish.published(spark, namespace, name).count() > 0
    reports = spark.table(qualified(namespace, publish.REPORTS))
    assert sorted(r["published"] for r in reports.collect()) == [False, False, True, True]
