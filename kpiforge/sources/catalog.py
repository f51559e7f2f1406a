"""Catalog tables: namespaces, overwrite and append sinks, descriptions and row counts.

Tables are Parquet tables in the session catalog.  Overwrite replaces rows
and schema; append keeps earlier rows.  Row counts of a write are taken with
``observe`` while writing, so no second scan is needed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kpiforge.session import PARQUET_CODEC


def quote_ident(name: str) -> str:
    """Back-quote an identifier part."""
    return "`" + name.replace("`", "``") + "`"


def qualified(namespace: str, table: str) -> str:
    """``namespace.table`` with each part quoted; ``namespace`` may be ``catalog.schema``."""
    return ".".join(quote_ident(p) for p in [*namespace.split("."), table])


def sql_string(text: str) -> str:
    """A Spark SQL string literal for ``text``; quotes and backslashes survive."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create the namespace if absent (optionally stored under ``location``)."""
    where = f" LOCATION {sql_string(location)}" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {'.'.join(quote_ident(p) for p in namespace.split('.'))}{where}")


def create_table_if_absent(spark: SparkSession, name: str, schema_ddl: str) -> None:
    """Create an empty Parquet table with ``schema_ddl`` unless ``name`` exists."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}) USING parquet")


def _write(df: DataFrame, name: str, mode: str, bucket_by: str | None = None) -> int:
    seen = Observation()
    observed = df.observe(seen, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode(mode).format("parquet").option("compression", PARQUET_CODEC)
    if bucket_by:
        writer = writer.bucketBy(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), bucket_by)
    writer.saveAsTable(name)
    return int(seen.get["rows"])


def overwrite_table(df: DataFrame, name: str, bucket_by: str | None = None) -> int:
    """Replace the table's rows and schema with ``df``; returns the rows written.

    ``df`` must not read ``name`` itself (checkpoint it first if it does).  Tables with
    the same ``bucket_by`` column are later joined and grouped by it without a shuffle.
    Give it only where ``df`` was joined or grouped by that column, so that its rows
    already lie together.
    """
    return _write(df, name, "overwrite", bucket_by)


def append_table(df: DataFrame, name: str) -> int:
    """Append ``df`` to the table (created on first use); returns the rows written."""
    return _write(df, name, "append")


def apply_comments(
    spark: SparkSession,
    table_comments: Mapping[str, str],
    column_comments: Mapping[str, Mapping[str, str]],
) -> None:
    """Set table and column descriptions; names are qualified table names."""
    for table, text in table_comments.items():
        spark.sql(f"COMMENT ON TABLE {table} IS {sql_string(text)}")
    for table, columns in column_comments.items():
        for column, text in columns.items():
            spark.sql(f"ALTER TABLE {table} ALTER COLUMN {quote_ident(column)} COMMENT {sql_string(text)}")


def read_comments(spark: SparkSession, tables: Mapping[str, str]) -> DataFrame:
    """Descriptions read back from the catalog: ``table_name, column_name, comment``.

    ``tables`` maps a reported table name to its qualified name.  A table
    description has an empty ``column_name``.  Only tables and columns with a
    description are listed.
    """
    rows = []
    for label, name in tables.items():
        meta = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
        in_columns = True
        for r in meta:
            col_name = r["col_name"] or ""
            if col_name.startswith("#") or col_name == "":
                in_columns = False
                continue
            if in_columns and r["comment"]:
                rows.append((label, col_name, r["comment"]))
            if not in_columns and col_name == "Comment":
                rows.append((label, "", r["data_type"]))
    return spark.createDataFrame(rows, "table_name string, column_name string, comment string")


def row_counts(spark: SparkSession, tables: Mapping[str, str] | Iterable[tuple[str, str]]) -> DataFrame:
    """``table_name, rows`` for each (reported name, qualified name); one lazy count per table."""
    items = tables.items() if isinstance(tables, Mapping) else tables
    parts = [spark.table(name).agg(F.count("*").alias("rows")).select(F.lit(label).alias("table_name"), "rows")
             for label, name in items]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def with_suffix(name: str, suffix: str) -> str:
    """A qualified table name with ``suffix`` added to its last part."""
    return f"{name[:-1]}{suffix}`" if name.endswith("`") else name + suffix


def _view_text(spark: SparkSession, name: str) -> str | None:
    meta = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    return meta.get("View Text")


def show_together(spark: SparkSession, tables: Mapping[str, str]) -> None:
    """Make every name a view of the table it maps to, or leave all names as they were.

    Only catalog entries change, so no rows are moved.  A plain table that already has one of
    the names is kept as ``<name>_before_<id>``.
    """
    undo: list[str] = []
    try:
        for name, table in tables.items():
            if not spark.catalog.tableExists(name):
                undo.append(f"DROP VIEW IF EXISTS {name}")
            elif earlier := _view_text(spark, name):
                undo.append(f"CREATE OR REPLACE VIEW {name} AS {earlier}")
            else:
                aside = with_suffix(name, f"_before_{uuid.uuid4().hex[:8]}")
                spark.sql(f"ALTER TABLE {name} RENAME TO {aside}")
                undo += [f"ALTER TABLE {aside} RENAME TO {name}", f"DROP VIEW IF EXISTS {name}"]
            spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {table}")
    except Exception:
        for statement in reversed(undo):
            spark.sql(statement)
        raise


def insert_new_keys(spark: SparkSession, table: str, source: DataFrame, keys: list[str], order_by: list[str]) -> int:
    """Insert-only merge: append, per key absent from ``table``, the first ``source`` row under ``order_by``.

    Stored rows never change; running it again inserts nothing.  The new rows
    are checkpointed before the append because they are computed from the
    table being extended.  Assumes a single writer per table.
    """
    from kpiforge.operators.incremental import new_keys_only

    stored = spark.table(table)
    fresh = new_keys_only(source.select(*stored.columns), stored, keys, order_by)
    return append_table(fresh.checkpoint(eager=True), table)
