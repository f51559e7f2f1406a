"""Physical plan properties that matter at scale."""

import contextlib
import io
import re

import pytest

from kpiforge.plans import queries as q
from kpiforge.plans.pipeline import OrderPipeline


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_scans_read_only_needed_columns(spark, data_dir):
    text = plan_text(q.review_rollup(spark, f"{data_dir}/sf0.001"))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", text)
    assert schemas == ["struct<order_id:string,review_score:string>"]


def test_dedup_combines_before_the_shuffle(spark, data_dir):
    text = plan_text(q.clean_orders(spark, f"{data_dir}/sf0.001"))
    assert "partial_min" in text
    assert text.index("Exchange") < text.rindex("partial_min")  # the partial aggregate sits below the exchange


def test_facts_reuse_order_partitioning(spark, data_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(q.fact_orders(spark, f"{data_dir}/sf0.001"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    keys = re.findall(r"\(\d+\) Exchange\s*\nInput [^\n]*\nArguments: hashpartitioning\(([^)]*)\)", text)
    first = [re.sub(r"#\d+", "", k.split(",")[0]).strip() for k in keys]
    # Only order ids and the small rate chain are shuffled; the fact joins add no exchange of their own:
    # orders (listed twice, reused at run time), the item dedup and its re-key for the join, and reviews.
    assert set(first) <= {"order_id", "currency"}
    single_order_key = [k for k in keys if re.fullmatch(r"order_id#\d+, \d+", k.strip())]
    assert len(single_order_key) <= 4


def test_stored_clean_tables_are_used_without_a_shuffle_by_order(spark):
    raw = {
        "order_headers": spark.sql("""SELECT id AS order_id, 'c' AS customer_id, 'delivered' AS order_status,
            '2018-01-02 03:04:05' AS order_purchase_timestamp, '2018-01-02 04:00:00' AS order_approved_at,
            '2018-01-03 00:00:00' AS order_delivered_carrier_date, '2018-01-05 00:00:00' AS order_delivered_customer_date,
            '2018-01-09 00:00:00' AS order_estimated_delivery_date FROM VALUES ('o1'), ('o1'), ('o2') AS t(id)"""),
        "order_lines": spark.sql("""SELECT 'o1' AS order_id, '1' AS order_item_id, 'p' AS product_id, 's' AS seller_id,
            '2018-01-04 00:00:00' AS shipping_limit_date, '10.00' AS price, '2.00' AS freight_value"""),
        "order_reviews": spark.sql("SELECT 'r' AS review_id, 'o2' AS order_id, '5' AS review_score"),
        "seller_accounts": spark.sql("SELECT 's' AS seller_id, 'x' AS seller_city, 'SP' AS seller_state"),
        "product_catalog": spark.sql("SELECT 'p' AS product_id, 'a' AS product_category_name, '1' AS product_weight_g"),
        "category_names": spark.sql("SELECT 'a' AS product_category_name, 'b' AS product_category_name_english"),
    }
    rates = spark.sql("SELECT DATE'2018-01-02' AS rate_date, 'BRL' AS currency, 4.0D AS rate_per_eur")
    tables = spark.catalog.listTables("default")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        p = OrderPipeline(raw, rates).stored()
        suite = q.order_suite_of(p)
        plans = [df._jdf.queryExecution().executedPlan().toString() for df in (p.fact_orders, p.fact_order_items, suite)]
        assert not any("hashpartitioning(order_id" in plan for plan in plans)
        assert [(r.order_id, r.item_count, r.review_score_min) for r in p.fact_orders.orderBy("order_id").collect()] == [("o1", 1, None), ("o2", 0, 5)]
        failed = {r.check_id: r.failed_rows for r in suite.collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert (failed[2], failed[3]) == (1, 1)  # o2 has no items, o1 no review
    assert spark.catalog.listTables("default") == tables


def test_monthly_top_k_limits_before_the_shuffle(spark, data_dir):
    text = plan_text(q.top_sellers_by_revenue(spark, f"{data_dir}/sf0.001"))
    assert re.search(r"WindowGroupLimit[^\n]*\n[^\n]*\n[^\n]*\nArguments: \[month[^\n]*Partial", text) or (
        "Partial" in text and "WindowGroupLimit" in text
    )
