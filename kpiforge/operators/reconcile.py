"""Control totals and the reconciliation gate.

Control totals are named scalar aggregates.  Each table's totals are computed
in one aggregate and unpivoted to ``(test, actual)`` rows; the report joins
expectations to actuals and marks each test PASS or FAIL.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ACTUAL_TYPE = "decimal(38,2)"
TOLERANCE = 0.005


class GateFailure(RuntimeError):
    """Raised when control totals drift from their expected values."""

    def __init__(self, failed: list[str]):
        self.failed = failed
        super().__init__(f"quality gate failed for {len(failed)} test(s): {', '.join(failed)}")


def metric_rows(df: DataFrame, metrics: Mapping[str, Column]) -> DataFrame:
    """One aggregate over ``df`` unpivoted to ``(test, actual)``, actual rounded to cents."""
    names = list(metrics)
    agg = df.agg(*[metrics[n].alias(f"_m{i}") for i, n in enumerate(names)])
    entries = [
        F.struct(F.lit(n).alias("test"), F.round(F.col(f"_m{i}"), 2).cast(ACTUAL_TYPE).alias("actual"))
        for i, n in enumerate(names)
    ]
    return agg.select(F.inline(F.array(*entries)))


def union_metrics(parts: Iterable[DataFrame]) -> DataFrame:
    parts = list(parts)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def expectations(spark: SparkSession, expected: Mapping[str, float] | Iterable[tuple[str, float]]) -> DataFrame:
    """Expected values as a ``(test string, expected double)`` frame."""
    items = expected.items() if isinstance(expected, Mapping) else expected
    return spark.createDataFrame([(str(t), float(v)) for t, v in items], "test string, expected double")


def reconcile_report(expected: DataFrame, actual: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """One row per expected test: PASS when ``|actual - expected| < tolerance``.

    A missing or NULL actual is FAIL; actual tests without expectation are
    ignored.  FAIL rows come first, then by test name.
    """
    report = expected.join(
        actual.select("test", F.col("actual").cast("double").alias("actual")), "test", "left"
    )
    passed = F.abs(F.col("actual") - F.col("expected")) < F.lit(tolerance)
    return report.select(
        "test",
        "expected",
        "actual",
        F.when(passed, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("result"),
    ).orderBy("result", "test")


def enforce(report: DataFrame) -> DataFrame:
    """Raise :class:`GateFailure` naming every FAIL test; return the report otherwise.

    The report has one row per expectation, so collecting the failures is
    bounded by the expectation list.
    """
    failed = [r["test"] for r in report.where(F.col("result") == "FAIL").select("test").collect()]
    if failed:
        raise GateFailure(sorted(failed))
    return report
