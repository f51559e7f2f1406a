"""Lineage columns: when a row was loaded and from which file."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.session import utc_literal


def stamp_lineage(df: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Add ``_ingested_at`` (one load time for all rows) and ``_source_file`` (bare file name).

    ``df`` must come straight from a file scan; the file name is Spark's
    ``_metadata.file_name`` column.  Without ``loaded_at`` the query's start
    time is used, which is the same for every row of one query.
    """
    stamp = utc_literal(loaded_at) if loaded_at else F.current_timestamp()
    return df.select("*", stamp.alias("_ingested_at"), F.col("_metadata.file_name").alias("_source_file"))
