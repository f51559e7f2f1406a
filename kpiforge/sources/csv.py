"""Headered CSV exports: raw scans that keep every value as text, and CSV writes.

Raw exports hold free text with line breaks, carriage returns and doubled
quotes inside quoted fields, so the scan parses records across lines
(``multiLine``).  Such files cannot be split inside, so many files read in
parallel but a single huge file reads in one task: land large exports as
several files (or convert them to Parquet once, as the raw layer does).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

_COMMON = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_raw_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Every row of headered CSV files, columns named by the header, all text.

    No type inference; quoted fields may span lines; values keep surrounding
    spaces, quotes, ``\\r`` and any Unicode.  NULL and empty text both read as
    NULL.
    """
    reader = spark.read.options(**_COMMON, multiLine="true", inferSchema="false", mode="PERMISSIVE")
    return reader.csv(paths if isinstance(paths, str) else list(paths))


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", compression: str = "none") -> None:
    """Write ``df`` as a headered CSV folder: every field quoted, inner quotes doubled, spaces kept.

    With ``compression`` (such as ``gzip``) the files take less room; :func:`read_raw_csv` reads them alike.
    """
    df.write.mode(mode).options(**_COMMON, quoteAll="true", compression=compression).csv(path)
