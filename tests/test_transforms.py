"""Clean layer, facts and weekly KPIs on small rows made up for the tests."""

import datetime as dt
import random
from decimal import Decimal

import pytest

ORDER_COLS = (
    "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
    "order_approved_at string, order_delivered_carrier_date string, order_delivered_customer_date string, "
    "order_estimated_delivery_date string"
)
ITEM_COLS = (
    "order_id string, order_item_id string, product_id string, seller_id string, shipping_limit_date string, "
    "price string, freight_value string"
)


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


TIME = "%Y-%m-%d %H:%M:%S"


@pytest.fixture(scope="module")
def random_rows():
    """Made-up exports drawn at random, with every id once per order so that no row is dropped."""
    pick = random.Random(11)

    def moment():
        time = dt.datetime(2017, 2, 1) + dt.timedelta(minutes=pick.randrange(60 * 24 * 40))
        return pick.choice([time.strftime(TIME)] * 7 + [None, "", time.strftime("%d.%m.%Y")])

    statuses = ["delivered", "Shipped ", "\tCANCELED", "unavailable\n", None]
    orders = [(f"o{i}", f"c{i % 9}", pick.choice(statuses), *(moment() for _ in range(5))) for i in range(120)]
    lines = [(f"o{pick.randrange(125)}", str(i), f"p{i % 7}", f"s{i % 5}", moment(), pick.choice(["9.90", "250", "x"]), "4.00") for i in range(200)]
    reviews = [(f"o{pick.randrange(125)}", pick.choice(["1", " 2", "3", "5", "good", None])) for _ in range(150)]
    return orders, lines, reviews


def plain_time(text):
    try:
        return dt.datetime.strptime(text or "", TIME)
    except ValueError:
        return None


def flag(known, value):
    return int(value()) if all(k is not None for k in known) else None


def plain_facts(orders, lines, reviews):
    """The rules of both fact tables, row by row."""
    order_facts, item_facts = {}, {}
    for order_id, _, status, *texts in orders:
        bought, approved, picked_up, arrived, _ = times = [plain_time(t) for t in texts]
        due = plain_time((texts[4] or "")[:10] + " 00:00:00")
        scores = [int(s) for o, s in reviews if o == order_id and s and s.strip().isdigit()]
        worst = min(scores, default=None)
        outcome = (flag([arrived, due], lambda: arrived.date() <= due.date()), flag([worst], lambda: worst <= 2))
        mine = [x for x in lines if x[0] == order_id]
        lead = (arrived.date() - bought.date()).days if bought and arrived and arrived >= bought else None
        late = (arrived.date() - due.date()).days if arrived and due else None
        canceled = flag([status], lambda: status.strip().lower() in ("canceled", "unavailable"))
        value = sum((Decimal(x[5]) for x in mine if x[5] != "x"), Decimal(0))
        priced = not mine or any(x[5] != "x" for x in mine)
        order_facts[order_id] = (times[0] and bought.date(), canceled, *outcome, lead, late, len(mine), value if priced else Decimal(0))
        for _, number, _, _, limit, *_ in mine:
            limit = plain_time(limit)
            days = (picked_up.date() - approved.date()).days if approved and picked_up and picked_up >= approved else None
            item_facts[order_id, int(number)] = (flag([picked_up, limit], lambda: picked_up <= limit), days, *outcome)
    return order_facts, item_facts


def test_strict_parsing_edges(spark):
    df = spark.createDataFrame([
        ("2018-01-05 10:00:00", " 7 ", "01", "12.345"),
        ("2018-1-05 10:00:00", "4.5", "+2", "1e2"),
        (" 2018-01-05 10:00:00", "x", "", "12,50"),
        ("2018-02-30 10:00:00", "", None, "-1.00"),
        ("2018-01-05T10:00:00", "99999999999", "007", "12345678901.00"),
    ], "ts string, score string, item string, price string")
    from kpiforge.functions.parsing import plain_decimal, strict_int, strict_timestamp

    rows = df.select(
        strict_timestamp("ts").alias("ts"), strict_int("score").alias("score"),
        strict_int("item").alias("item"), plain_decimal("price").alias("price"),
    ).collect()
    assert [r["ts"] for r in rows] == [dt.datetime(2018, 1, 5, 10), None, None, None, None]
    assert [r["score"] for r in rows] == [7, None, None, None, None]
    assert [r["item"] for r in rows] == [1, 2, None, None, 7]
    assert [r["price"] for r in rows] == [Decimal("12.35"), None, None, Decimal("-1.00"), None]
