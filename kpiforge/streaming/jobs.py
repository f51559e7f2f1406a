"""Continuous ingestion with Structured Streaming.

Each job reads newly arriving files of a landing folder as a stream and
adds every micro-batch with ``foreachBatch`` to a stored table.  Progress is kept
in a checkpoint folder, so a stopped job resumes where it left off.  A batch only
adds files (or replaces its own), and readers settle repeated rows, so a batch
replayed after a failure changes nothing twice.  No row is dropped for arriving
late: there is no watermark.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from kpiforge.operators.dedup import first_per_key
from kpiforge.plans.clean import review_score
from kpiforge.plans.snapshots import upsert_order_batch
from kpiforge.sources.rates import normalize_rate_feed

BATCH_ID = "batch_id"
RATE_KEY = ["currency", "rate_date"]
RATE_ORDER = ["landed_at", "rate_per_eur"]


def file_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """New Parquet files of ``folder`` as a stream; the schema is taken from the files present."""
    schema = spark.read.parquet(folder).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run(
    stream: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    until_caught_up: bool = True,
    name: str | None = None,
    output_mode: str = "append",
):
    """Start the stream; with ``until_caught_up`` process what is there and stop.

    Returns the streaming query (already terminated when ``until_caught_up``).
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(apply_batch)
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    if until_caught_up:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def _read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table, or None before the first write."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_ID)
        .parquet(path)
    )


# ---------------------------------------------------------------- clean orders

def clean_orders_stream(
    spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int | None = None, **kw
):
    """Keep the clean order table at ``table`` current from order export files in ``landing``.

    Read it with :func:`kpiforge.plans.snapshots.stored_orders`; its weekly counts
    are those of :func:`kpiforge.plans.snapshots.weekly_order_counts`.
    """
    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_order_batch(table, batch)

    return run(file_stream(spark, landing, files_per_batch), apply_batch, checkpoint, **kw)


# ---------------------------------------------------------------- review rollup

# Large per-key state (one entry per order, kept without a lateness cut-off)
# belongs in the RocksDB state store rather than on the executor heap.
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def review_rollup_stream(
    spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int | None = None, **kw
):
    """Keep the per-order review rollup at ``table`` current as review files arrive.

    A stateful streaming aggregation per order (worst score, score sum and
    count, row count) runs in update mode; each micro-batch's updated orders
    are appended to the table.  The state lives in the checkpoint, so a resumed
    or replayed batch emits the same totals again and nothing is counted twice.
    """
    score = review_score()
    totals = file_stream(spark, landing, files_per_batch).groupBy("order_id").agg(
        F.min(score).alias("review_score_min"),
        F.sum(score).alias("_score_sum"),
        F.count(score).alias("_scored"),
        F.count("*").alias("review_count"),
    )

    def apply_batch(updated: DataFrame, batch_id: int) -> None:
        rollup = updated.select(
            "order_id",
            "review_score_min",
            F.round(F.col("_score_sum") / F.col("_scored"), 2).alias("review_score_avg"),
            F.col("review_count").cast("bigint").alias("review_count"),
        )
        rollup.write.mode("append").parquet(table)

    writer_kw = {"output_mode": "update", **kw}
    before = spark.conf.get(STATE_STORE_SETTING)
    spark.conf.set(STATE_STORE_SETTING, ROCKSDB_STATE_STORE)
    try:  # a query keeps the settings it started with
        return run(totals, apply_batch, checkpoint, **writer_kw)
    finally:
        spark.conf.set(STATE_STORE_SETTING, before)


def stored_review_rollup(spark: SparkSession, table: str) -> DataFrame:
    """The maintained review rollup: ``order_id, review_score_min, review_score_avg, review_count``.

    An order's totals only grow, so its latest row is the one with the most reviews.
    """
    totals = F.struct("review_count", "review_score_min", "review_score_avg")
    latest = spark.read.parquet(table).groupBy("order_id").agg(F.max(totals).alias("latest"))
    return latest.select("order_id", "latest.review_score_min", "latest.review_score_avg", "latest.review_count")


# ---------------------------------------------------------------- rates

def rate_stream(
    spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int | None = None, **kw
):
    """Store the first valid quote per (currency, rate_date) from feed files, append-only.

    A batch stores, per key, its earliest-landed row (ties to the smaller
    value) when the key is not stored yet by an earlier batch, or when it ties
    a stored row's landing time with a smaller value; re-sends and revisions
    add nothing.
    """
    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        quotes = normalize_rate_feed(batch, keep=["landed_at"])
        firsts = first_per_key(quotes, RATE_KEY, RATE_ORDER)
        stored = _read_stored(spark, table)
        if stored is not None:
            best = first_per_key(
                stored.where(F.col(BATCH_ID) < batch_id).select(*RATE_KEY, *RATE_ORDER), RATE_KEY, RATE_ORDER
            ).select(*RATE_KEY, F.col("landed_at").alias("_at"), F.col("rate_per_eur").alias("_value"))
            firsts = firsts.join(best, RATE_KEY, "left").where(
                F.col("_at").isNull()
                | ((F.col("landed_at") == F.col("_at")) & (F.col("rate_per_eur") < F.col("_value")))
            ).drop("_at", "_value")
        _write_batch_partition(firsts.select("rate_date", "currency", "rate_per_eur", "landed_at"), table, batch_id)

    return run(file_stream(spark, landing, files_per_batch), apply_batch, checkpoint, **kw)


def stored_stream_rates(stored: DataFrame) -> DataFrame:
    """One quote per (currency, rate_date): the earliest-landed stored row, ties to the smaller value."""
    return first_per_key(stored.select("rate_date", "currency", "rate_per_eur", "landed_at"), RATE_KEY, RATE_ORDER).select(
        "rate_date", "currency", "rate_per_eur"
    )
