"""File-to-table manifests: check every file first, then load all of them."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from kpiforge.sources.catalog import overwrite_table, show_together, with_suffix
from kpiforge.sources.concurrent import DEFAULT_PARALLEL_JOBS, run_together
from kpiforge.sources.csv import read_raw_csv
from kpiforge.sources.lineage import stamp_lineage


class MissingFilesError(FileNotFoundError):
    """Some files listed in a manifest are absent; nothing was loaded."""

    def __init__(self, folder: str, missing: list[str]):
        self.missing = missing
        super().__init__(f"{len(missing)} manifest file(s) missing in {folder}: {', '.join(missing)}")


def is_present(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` (a file or a folder of part files) exists.

    Resolution goes through Spark's file index, which lists large folders in
    parallel; only the existence is used, nothing is read or collected.
    """
    try:
        spark.read.format("binaryFile").load(path)
        return True
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def check_manifest(spark: SparkSession, folder: str, manifest: Mapping[str, str]) -> None:
    """Raise :class:`MissingFilesError` naming every listed file absent from ``folder``."""
    base = folder.rstrip("/")
    missing = sorted(name for name in manifest if not is_present(spark, f"{base}/{name}"))
    if missing:
        raise MissingFilesError(folder, missing)


def load_manifest(
    spark: SparkSession,
    folder: str,
    manifest: Mapping[str, str],
    loaded_at: dt.datetime | None = None,
    parallel: int = DEFAULT_PARALLEL_JOBS,
) -> DataFrame:
    """Check the manifest, then replace the rows of every table by its file's rows and lineage, or of none.

    ``manifest`` maps file names (inside ``folder``) to qualified table names.  Each file
    is written to a new table, ``<table>_<load id>``.  Once all are complete, the names in
    the manifest become views of them; after a failed write they still show the earlier
    rows.  Earlier loads stay stored, so that running readers can finish.
    Returns ``file_name, table_name, rows`` per entry; the counts are observed
    during the writes.
    """
    check_manifest(spark, folder, manifest)
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    load_id = uuid.uuid4().hex[:12]
    new = {table: with_suffix(table, f"_{load_id}") for table in manifest.values()}

    def load(file_name: str, table: str):
        rows = read_raw_csv(spark, f"{folder.rstrip('/')}/{file_name}")
        return overwrite_table(stamp_lineage(rows, loaded_at), new[table])

    try:
        written = run_together({f: partial(load, f, t) for f, t in manifest.items()}, parallel)
        show_together(spark, new)
    except Exception:
        for table in new.values():
            spark.sql(f"DROP TABLE IF EXISTS {table}")
        raise
    counts = [(f, t, written[f]) for f, t in manifest.items()]
    return spark.createDataFrame(counts, "file_name string, table_name string, rows bigint")
