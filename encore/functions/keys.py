"""Dense surrogate keys without funnelling rows through one partition.

A global ``row_number()`` needs a window with no partition, which moves every row into a single
task. Instead rows are bucketed by their leading sort column (whole-second start times for the
fact table): bucket sizes are counted, a running sum over the small bucket table gives each
bucket's first id, and ``row_number()`` numbers rows inside each bucket. The running sum is
itself two-level (per day, then per bucket within the day), so no step ever sees more than the
small count tables in one partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_dense_ids(df: DataFrame, name: str, order_by: Sequence[str], start: int | Column = 0,
                   coarse: Column | None = None) -> DataFrame:
    """Add ``name`` numbering rows densely from ``start`` in ``order_by`` order
    (ascending, NULLs first, binary string order). Rows equal in every order column take
    their ids in any order among themselves.

    ``order_by[0]`` is the bucket column and must not be NULL; ``coarse`` maps it to a coarser
    group for the two-level running sum (default: its calendar date, for timestamp buckets).

    The input is read twice: the counts need its bucket column alone, and the numbering sorts
    the rows once. Store it first if it is costly.
    """
    bucket = order_by[0]
    rest = [F.col(c).asc_nulls_first() for c in order_by[1:]] or [F.lit(1)]
    coarse_expr = coarse if coarse is not None else F.to_date(F.col(bucket))
    start_col = start if isinstance(start, Column) else F.lit(start)

    ranked = (df.repartition(bucket)
              .withColumn("_rn", F.row_number().over(Window.partitionBy(bucket).orderBy(*rest))))

    counts = (df.groupBy(bucket).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_grp", coarse_expr))
    grp_offsets = (counts.groupBy("_grp").agg(F.sum("_n").alias("_gn"))
                   .select("_grp", F.coalesce(F.sum("_gn").over(
                       Window.orderBy(F.col("_grp").asc_nulls_first())
                       .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_goff")))
    in_grp = counts.select(
        bucket, "_grp",
        F.coalesce(F.sum("_n").over(
            Window.partitionBy("_grp").orderBy(F.col(bucket))
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_boff"))
    offsets = (in_grp.join(grp_offsets, in_grp["_grp"].eqNullSafe(grp_offsets["_grp"]))
               .select(F.col(bucket).alias("_bkey"),
                       (F.col("_goff") + F.col("_boff")).alias("_off")))

    numbered = ranked.join(offsets, ranked[bucket] == offsets["_bkey"])
    return numbered.select(
        (start_col + F.col("_off") + F.col("_rn") - 1).cast("bigint").alias(name), *df.columns)
