"""Required-column checks.

``null_counts`` reports NULLs per required column; ``guard_not_null`` makes any NULL in a
required column fail the query that writes the frame, inside the same pass, so a violating
write never commits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_counts(df: DataFrame, table_name: str, required: Sequence[str]) -> DataFrame:
    """One row per required column: table_name, column_name, null_count, ok."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required])
    stacked = agg.unpivot([], list(required), "column_name", "null_count")
    return stacked.select(F.lit(table_name).alias("table_name"), "column_name",
                          F.col("null_count").cast("bigint").alias("null_count"),
                          (F.col("null_count") == 0).alias("ok"))


def guard_not_null(df: DataFrame, table_name: str, required: Sequence[str]) -> DataFrame:
    """The same rows, failing at run time if a required column holds NULL."""
    if not required:
        return df
    bad = None
    for c in required:
        cond = F.col(c).isNull()
        bad = cond if bad is None else bad | cond
    which = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in required])
    msg = F.concat(F.lit(f"NOT NULL violated in {table_name}: "), which)
    return df.where(F.when(bad, F.raise_error(msg)).otherwise(F.lit(True)))
