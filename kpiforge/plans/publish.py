"""Publishes new business tables only after their control totals are checked.

Every build writes the four business tables under names of its own.  Readers find them
through :func:`published`, which follows the newest row of one small table.  Adding
that row is the single step that shows all four new tables at once, so readers never
see tables of two builds, nor any that failed.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.operators import quality as q
from kpiforge.operators.reconcile import enforce, expectations, reconcile_report
from kpiforge.plans import layers
from kpiforge.session import materialize, use_utc, utc_literal
from kpiforge.sources.catalog import append_table, create_table_if_absent, qualified

VERSIONS, REPORTS = "published_versions", "gate_reports"


def current_version(spark: SparkSession, namespace: str) -> str | None:
    """The build that readers see; None before the first one."""
    name = qualified(namespace, VERSIONS)
    create_table_if_absent(spark, name, "version string, published_at timestamp")
    newest = spark.table(name).agg(F.max_by("version", F.struct("published_at", "version"))).first()
    return newest[0]


def published(spark: SparkSession, namespace: str, table: str) -> DataFrame:
    """A business table as last published."""
    version = current_version(spark, namespace)
    if version is None:
        raise LookupError(f"nothing is published in {namespace} yet")
    return spark.table(qualified(namespace, f"{table}_{version}"))


def publish_checked(spark: SparkSession, namespace: str, expected: Mapping[str, float]) -> DataFrame:
    """Build the business tables from the stored clean tables and publish them if all totals are as expected.

    The report (``version``, ``test``, ``expected``, ``actual``, ``result``,
    ``published``) is added to the table ``gate_reports`` either way.  With a failed
    test nothing is published and :class:`GateFailure` names every failed one;
    otherwise returns the report.
    """
    use_utc(spark)
    t = partial(qualified, namespace)
    version = uuid.uuid4().hex[:12]
    layers.business_layer(spark, namespace, suffix=f"_{version}")
    report = reconcile_report(expectations(spark, expected), layers.stored_gate_metrics(spark, namespace, f"_{version}"))
    report = materialize(report, "gate-report")
    passed = report.where("result = 'FAIL'").isEmpty()
    rows = report.select(F.lit(version).alias("version"), "*", F.lit(passed).alias("published"))
    append_table(rows, t(REPORTS))
    enforce(report)
    create_table_if_absent(spark, t(VERSIONS), "version string, published_at timestamp")
    append_table(spark.range(1, numPartitions=1).select(F.lit(version).alias("version"), utc_literal(q.utc_now()).alias("published_at")), t(VERSIONS))
    return rows
