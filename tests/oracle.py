"""Helpers comparing a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "order_headers", "order_lines", "order_reviews", "customer_accounts", "seller_accounts",
    "product_catalog", "category_names", "rate_quotes",
)


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01"))) if v == v.quantize(decimal.Decimal("0.01")) else str(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    return v


def spark_rows(df, columns: list[str]) -> list[tuple]:
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def differences(spark_df, folder: str, sql: str, limit: int = 5) -> list[str]:
    """Rows present on one side only (as multisets), over the SQL's columns."""
    cols, expected = duckdb_rows(folder, sql)
    got = spark_rows(spark_df, cols)
    want = Counter(tuple(_norm(v) for v in row) for row in expected)
    have = Counter(tuple(_norm(v) for v in row) for row in got)
    missing = list((want - have).elements())
    extra = list((have - want).elements())
    out = []
    if missing or extra:
        out.append(f"{len(expected)} expected rows, {len(got)} rows; {len(missing)} missing, {len(extra)} extra")
        out += [f"missing {r}" for r in missing[:limit]]
        out += [f"extra   {r}" for r in extra[:limit]]
    return out
