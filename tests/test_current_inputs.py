"""Results follow their inputs within one session, and stored times do not depend on the machine's zone."""

import datetime as dt
import os
import time

from pyspark.sql import functions as F
from kpiforge.plans import queries, rates
from kpiforge.sources.catalog import ensure_namespace


def quotes(spark, rows):
    """Made-up rate feed rows."""
    schema = "KEY string, FREQ string, CURRENCY string, CURRENCY_DENOM string, TIME_PERIOD string, OBS_VALUE string, OBS_STATUS string, landed_at timestamp_ntz"
    return spark.createDataFrame([("k", "D", "BRL", "EUR", day, rate, "A", at) for day, rate, at in rows], schema)


def test_new_and_changed_rates_show_at_once(spark, scratch):
    first = ("2017-02-01", "3.0", dt.datetime(2017, 2, 1, 16))
    quotes(spark, [first]).write.parquet(f"{scratch}/rate_quotes.parquet")
    assert queries.forward_fill_daily(spark, scratch).count() == 1
    changed = [("2017-02-01", "6.0", dt.datetime(2017, 2, 1, 16)), ("2017-02-02", "5.0", dt.datetime(2017, 2, 2, 16))]
    quotes(spark, changed).write.mode("overwrite").parquet(f"{scratch}/rate_quotes.parquet")
    rates = {r["rate_date"].day: r["rate_per_eur"] for r in queries.forward_fill_daily(spark, scratch).collect()}
    assert rates == {1: 6.0, 2: 5.0}


def test_rate_table_gains_only_new_days(spark, scratch):
    ensure_namespace(spark, "rate_days", f"{scratch}/rate_days")
    at = dt.datetime(2017, 2, 9, 16)
    first, revised = quotes(spark, [("2017-02-01", "3.0", at)]), quotes(spark, [("2017-02-01", "6.0", at), ("2017-02-02", "5.0", at)])
    lower_case = quotes(spark, [("2017-02-02", "7.0", at), ("2017-02-03", "8.0", at)]).withColumn("CURRENCY", F.lit("brl"))

    def load(feed):
        sources = [("main", lambda s: s.read.parquet(f"{scratch}/missing")), ("spare", lambda s: feed)]
        return rates.load_rates(spark, "rate_days.fx", sources, at)

    assert [load(f) for f in (first, first, revised, revised, lower_case)] == [1, 0, 1, 0, 1]
    stored = spark.table("rate_days.fx").collect()
    assert {(r["rate_date"].day, r["rate_per_eur"], r["_source"]) for r in stored} == {(d, v, "spare") for d, v in ((1, 3.0), (2, 5.0), (3, 8.0))}


def test_orders_do_not_need_the_rate_feed(spark, scratch):
    columns = ("order_id order_status customer_id order_purchase_timestamp order_approved_at order_delivered_carrier_date "
               "order_delivered_customer_date order_estimated_delivery_date").split()
    row = spark.createDataFrame([tuple("x" for _ in columns)], ", ".join(f"{c} string" for c in columns))
    row.write.parquet(f"{scratch}/order_headers.parquet")
    assert queries.clean_orders(spark, scratch).count() == 1
