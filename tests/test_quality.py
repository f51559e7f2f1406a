"""Data-quality checks, history, alerts and the reconciliation gate (rows made up for the tests)."""

import datetime as dt
import random

import pytest
from kpiforge.operators.reconcile import GateFailure, enforce, expectations, reconcile_report

SCHEMA = "shelf string, box int, grams int, packed date, opened date"


def single(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_reconcile_tolerance_missing_and_extra(spark):
    actual = spark.createDataFrame(
        [("a", 10.0), ("b", 10.0), ("c", 10.0), ("extra", 1.0)], "test string, actual double"
    )
    expected = expectations(spark, {"a": 10.004, "b": 10.006, "c": 10.005, "missing": 1.0})
    report = {r["test"]: r for r in reconcile_report(expected, actual).collect()}
    assert set(report) == {"a", "b", "c", "missing"}
    assert report["a"]["result"] == "PASS"
    assert report["b"]["result"] == "FAIL" and report["c"]["result"] == "FAIL"
    assert report["missing"]["result"] == "FAIL" and report["missing"]["actual"] is None
    ordered = [r["result"] for r in reconcile_report(expected, actual).collect()]
    assert ordered == sorted(ordered)
    with pytest.raises(GateFailure) as err:
        enforce(reconcile_report(expected, actual))
    assert err.value.failed == ["b", "c", "missing"]


def test_gate_passes_when_all_match(spark):
    actual = spark.createDataFrame([("a", 1.0)], "test string, actual double")
    assert enforce(reconcile_report(expectations(spark, {"a": 1.0}), actual)).count() == 1
