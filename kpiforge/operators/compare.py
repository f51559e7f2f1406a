"""Row-by-row comparison of two versions of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_differences(first: DataFrame, second: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys``, ``difference, column_name, first_value, second_value``: one row per difference.

    ``keys`` are unique in both tables; a NULL key matches NULL.  ``changed`` names a column
    whose values differ, with both values as text; NULL equals only NULL.  ``only_first`` and
    ``only_second`` mark rows without a partner and have no column or values.  Both
    tables have the same columns.  One full join on the keys finds everything.
    """
    a, b = (df.select(F.struct(*first.columns).alias(side)) for side, df in (("a", first), ("b", second)))
    matches = [F.col(f"a.{key}").eqNullSafe(F.col(f"b.{key}")) for key in keys]
    both = a.join(b, matches, "full")

    def entry(kind: str, column: str | None = None):
        values = (F.col(f"{side}.{column}").cast("string") if column else F.lit(None).cast("string") for side in "ab")
        return F.struct(
            F.lit(kind).alias("difference"),
            F.lit(column).cast("string").alias("column_name"),
            *(value.alias(name) for value, name in zip(values, ("first_value", "second_value"))),
        )

    changes = [
        F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), entry("changed", c)) for c in first.columns if c not in keys
    ]
    found = (
        F.when(F.col("b").isNull(), F.array(entry("only_first")))
        .when(F.col("a").isNull(), F.array(entry("only_second")))
        .otherwise(F.array_compact(F.array(*changes)))
    )
    own = (F.when(F.col("a").isNull(), F.col(f"b.{key}")).otherwise(F.col(f"a.{key}")).alias(key) for key in keys)
    return both.select(*own, F.inline(found))
