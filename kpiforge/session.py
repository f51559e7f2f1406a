"""Session settings the library relies on.

All timestamps in the order exports are wall-clock UTC text, so every job runs
with a UTC session time zone; day boundaries (purchase day, week, month) are
taken in UTC.
"""

from __future__ import annotations

import datetime as dt
import math
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UTC_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
}

# Settings for a production session; applied by build_session and safe to set
# at runtime on an existing session.
RUNTIME_SETTINGS = {
    **UTC_SETTINGS,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (idempotent)."""
    for key, value in UTC_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def utc_literal(moment: dt.datetime) -> Column:
    """``moment`` as a timestamp column; a time without a zone is UTC on every machine."""
    return F.lit(moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc)).cast("timestamp")


MB = 1024 * 1024
#: Codec of stored tables: ids are long random text, which it halves.
PARQUET_CODEC = "zstd"
# Shuffled rows are mostly such ids too.  Spark takes this setting only when a session starts.
START_SETTINGS = {"spark.io.compression.codec": "zstd", "spark.ui.enabled": "false"}


def scale_settings(
    input_bytes: int,
    executor_cores: int,
    shuffle_fraction: float = 0.3,
    target_partition_bytes: int = 128 * MB,
) -> dict[str, str]:
    """Shuffle and scan sizing for a run over ``input_bytes`` of Parquet on ``executor_cores`` cores.

    Column pruning and map-side aggregation shrink what is shuffled, so the
    shuffle volume is estimated as ``shuffle_fraction`` of the input.  Shuffle
    partitions aim at ``target_partition_bytes`` each (at least two waves of
    tasks); adaptive execution coalesces small ones
    and splits skewed join partitions above four times the target.
    """
    wanted = math.ceil(input_bytes * shuffle_fraction / target_partition_bytes)
    partitions = max(2 * executor_cores, wanted)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(2 * target_partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    }


def build_session(app_name: str = "kpiforge", master: str | None = None, **conf: str) -> SparkSession:
    """Create or get a session with the settings the jobs expect.

    Extra ``conf`` entries are passed through, e.g.
    ``build_session(master="local[8]", **{"spark.sql.shuffle.partitions": "8"})``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RUNTIME_SETTINGS, **START_SETTINGS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables.

    Reads ``spark.checkpoint.dir`` (or the SparkContext checkpoint directory).
    Jobs that must cut lineage or stage files write below it; it must be
    visible to every executor (HDFS, object store or a shared mount).
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            folder = None
    if not folder and spark.conf.get("spark.master", "").partition("[")[0] == "local":
        # One process holds the session and all tasks, so a folder of this machine is shared.
        folder = tempfile.mkdtemp(prefix="run-")
        spark.conf.set("spark.checkpoint.dir", folder)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for work tables")
    return folder.rstrip("/")


def work_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the checkpoint directory for one run's files."""
    return f"{checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str, **options: str | int) -> DataFrame:
    """Write ``df`` as Parquet in a new folder below the checkpoint folder and read it back.

    Cuts the lineage for frames that are read many times (model training)
    without holding them in executor memory; executors lost later re-read
    the files instead of recomputing the plan.  ``options`` go to the Parquet writer.
    """
    spark = df.sparkSession
    path = work_folder(spark, label)
    df.write.options(**{"compression": PARQUET_CODEC} | options).parquet(path)
    return spark.read.parquet(path)


def materialize_by(df: DataFrame, label: str, key: str) -> DataFrame:
    """Like :func:`materialize`, in buckets by ``key``: later joins and groups by it need no shuffle.

    Give it frames that were joined or grouped by ``key``.  Spark knows buckets of tables
    only, so the files are a table until the frame is read; then just its catalog entry goes.
    """
    spark = df.sparkSession
    path = work_folder(spark, label)
    table = "spark_catalog.default." + path.rpartition("/")[2].replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.format("parquet").options(compression=PARQUET_CODEC, path=path).bucketBy(buckets, key).saveAsTable(table)
    kept = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return kept
