"""Upserts and streams converge to the batch result whatever the batch split or repetition."""

import random
from pathlib import Path
from kpiforge.plans.snapshots import  upsert_order_batch
from kpiforge.streaming import jobs

ORDER_COLS = (
    "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
    "order_approved_at string, order_delivered_carrier_date string, order_delivered_customer_date string, "
    "order_estimated_delivery_date string"
)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def made_up_orders(spark, n=40, seed=3):
    """Random order snapshots: repeated ids, older statuses, missing times (made up for the tests)."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        oid = f"o{rnd.randrange(12)}"
        status = rnd.choice(["delivered", "shipped", " Canceled", None])
        day = rnd.randrange(1, 28)
        delivered = f"2018-02-{day:02d} 10:00:00" if rnd.random() < 0.5 else None
        rows.append((oid, f"c{rnd.randrange(3)}", status, f"2018-01-{day:02d} 09:00:00", None, None, delivered,
                     f"2018-02-{day:02d} 00:00:00"))
    return spark.createDataFrame(rows, ORDER_COLS), rows


def test_upsert_leaves_stored_files_alone(spark, scratch):
    _, rows = made_up_orders(spark)
    path = f"{scratch}/orders"

    def files():
        return {f.name: f.stat().st_mtime_ns for f in Path(path).glob("part-*")}

    upsert_order_batch(path, spark.createDataFrame(rows[:30], ORDER_COLS))
    before = files()
    upsert_order_batch(path, spark.createDataFrame(rows[30:31], ORDER_COLS))
    assert before.items() < files().items()


def land(spark, rows, folder, chunks):
    size = -(-len(rows) // chunks)
    for i in range(chunks):
        spark.createDataFrame(rows[i * size:(i + 1) * size], ORDER_COLS).coalesce(1).write.mode("append").parquet(folder)


def test_rate_stream_keeps_first_landed_quote(spark, scratch):
    import datetime as dt

    t = [dt.datetime(2024, 1, d) for d in range(1, 5)]
    schema = "CURRENCY string, TIME_PERIOD string, OBS_VALUE string, landed_at timestamp"
    batches = [
        [("BRL", "2018-01-02", "4.0", t[0]), ("BRL", "2018-01-03", "NaN", t[0])],
        [("BRL", "2018-01-02", "4.1", t[1]), ("BRL", "2018-01-03", "4.2", t[1]), ("BRL", "2018-01-02", "4.0", t[1])],
        [("BRL", "2018-01-01", "3.9", t[2]), ("USD", "2018-01-01", "1.1", t[2])],
    ]
    landing, table, checkpoint = f"{scratch}/in", f"{scratch}/rates", f"{scratch}/chk"
    for b in batches:
        spark.createDataFrame(b, schema).coalesce(1).write.mode("append").parquet(landing)
    jobs.rate_stream(spark, landing, table, checkpoint, files_per_batch=1)
    jobs.rate_stream(spark, landing, table, checkpoint, files_per_batch=1)
    got = {(r["currency"], str(r["rate_date"])): r["rate_per_eur"] for r in jobs.stored_stream_rates(spark.read.parquet(table)).collect()}
    assert got == {("BRL", "2018-01-02"): 4.0, ("BRL", "2018-01-03"): 4.2, ("BRL", "2018-01-01"): 3.9,
                   ("USD", "2018-01-01"): 1.1}


def test_rate_stream_tie_split_across_batches_keeps_smaller_value(spark, scratch):
    import datetime as dt

    at = dt.datetime(2024, 1, 1, 16, 5)
    schema = "CURRENCY string, TIME_PERIOD string, OBS_VALUE string, landed_at timestamp"
    landing, table, checkpoint = f"{scratch}/in", f"{scratch}/rates", f"{scratch}/chk"
    # One landing time whose two values for the same day arrive in different micro-batches.
    for batch in ([("BRL", "2018-01-02", "4.5", at)], [("BRL", "2018-01-02", "4.2", at), ("BRL", "2018-01-02", "4.9", at)]):
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(landing)
    jobs.rate_stream(spark, landing, table, checkpoint, files_per_batch=1)
    rows = jobs.stored_stream_rates(spark.read.parquet(table)).collect()
    assert [(r["currency"], r["rate_per_eur"]) for r in rows] == [("BRL", 4.2)]
