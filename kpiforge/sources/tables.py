"""Named input tables stored as one Parquet dataset each in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The seven order exports plus the rate feed, by their stored names.
ORDER_EXPORTS = (
    "order_headers",
    "order_lines",
    "order_reviews",
    "customer_accounts",
    "seller_accounts",
    "product_catalog",
    "category_names",
)
RATE_FEED = "rate_quotes"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` as a DataFrame."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Inputs:
    """Lazy accessor for the raw tables of one folder: ``Inputs(spark, folder).order_headers``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
