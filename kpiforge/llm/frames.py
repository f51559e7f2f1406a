"""Small helpers for DataFrames with unknown extra columns and for sorted groups in tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores appended until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def ddl(df: DataFrame) -> str:
    """The schema of ``df`` as DDL text with quoted names."""
    return ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in df.schema)


@contextmanager
def batches_of(spark: SparkSession, size: int) -> Iterator[None]:
    """Plans run inside hand Python batches of about ``size`` bytes, or one row if that is larger."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    earlier = spark.conf.get(setting)
    spark.conf.set(setting, size)
    try:
        yield
    finally:
        spark.conf.set(setting, earlier)


def texts_by(batch: pa.RecordBatch, column: str, step: int = 256) -> Iterator[tuple[object, bytes | None]]:
    """The rows of a batch as ``(column, UTF-8 text)``, few at a time, as a batch may hold many long texts."""
    for start in range(0, batch.num_rows, step):
        part = batch.slice(start, step)
        yield from zip(part.column(column).to_pylist(), part.column("text").cast(pa.large_binary()).to_pylist())


def sorted_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[tuple, pa.Table]]:
    """Groups of equal ``keys`` from the batches of a partition that is sorted by them.

    Holds one group at a time, which may span many batches.
    """
    current, parts = None, []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(batch.schema.get_field_index(k)).to_pylist() for k in keys]
        values = list(zip(*columns))
        start = 0
        for i in range(1, len(values) + 1):
            if i == len(values) or values[i] != values[start]:
                if values[start] != current and parts:
                    yield current, pa.Table.from_batches(parts)
                    parts = []
                current = values[start]
                parts.append(batch.slice(start, i - start))
                start = i
    if parts:
        yield current, pa.Table.from_batches(parts)
