"""Helpers that several text operators share: computed columns, stored intermediates, dense numbers."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.llm.words import text_slices
from encore.plans.warehouse import stored

__all__ = ["dense_number", "free_name", "stored", "text_columns", "text_function",
           "with_text_columns"]


SPARK_BATCH_BYTES, BATCH_BYTES = "67108864b", 1 << 23


def limit_batches() -> None:
    """Lets at most ``BATCH_BYTES`` go to Python at a time in this session, unless it has a limit of
    its own: batches of Spark's default size take hundreds of megabytes outside the heap."""
    conf, key = SparkSession.active().conf, "spark.sql.execution.arrow.maxBytesPerBatch"
    if conf.get(key) == SPARK_BATCH_BYTES:
        conf.set(key, str(BATCH_BYTES))


def text_function(fields: str, compute: Callable[[pa.Array], list]) -> Callable[[Column], Column]:
    """A function of a text column that gives a struct of ``fields`` (a DDL string). ``compute`` makes
    them from a few megabytes of text at a time. Only the text goes to Python, and only the fields
    come back."""
    schema = T.StructType.fromDDL(fields)
    limit_batches()

    def run(texts: pa.Array) -> pa.Array:
        parts = [part for _, part in text_slices(texts)] or [texts]
        return pa.concat_arrays([pa.StructArray.from_arrays(
            [x if isinstance(x, pa.Array) else pa.array(x) for x in compute(part)],
            names=schema.names) for part in parts])

    # Otherwise a filter on a field would run the function a second time.
    return F.arrow_udf(run, schema).asNondeterministic()


def with_text_columns(df: DataFrame, text: str, fields: str,
                      compute: Callable[[pa.Array], list]) -> DataFrame:
    """All columns of ``df`` and the fields of a ``text_function``. A column that has the name of a
    new one is replaced, as with ``withColumn``."""
    names = {f.name.lower() for f in T.StructType.fromDDL(fields)}
    old = [c for c in df.columns if c.lower() not in names]
    new = free_name(df)
    made = text_function(fields, compute)(F.col(f"`{text}`")).alias(new)
    return df.select("*", made).select(*[F.col(f"`{c}`") for c in old], f"{new}.*")


def text_columns(df: DataFrame, text: str, fields: str,
                 compute: Callable[[pa.Array], list]) -> DataFrame:
    """Like ``with_text_columns``, but without the text. Results leave as soon as they are made, so
    they may be as large as the texts."""
    old = [c for c in df.columns if c != text]
    schema = T.StructType([df.schema[c] for c in old] + list(T.StructType.fromDDL(fields)))
    limit_batches()

    def run(batches):
        for batch in batches:
            for at, part in text_slices(batch.column(len(old))):
                cols = [batch.column(i).slice(at, len(part)) for i in range(len(old))]
                yield pa.RecordBatch.from_arrays(
                    cols + [x if isinstance(x, pa.Array) else pa.array(x) for x in compute(part)],
                    names=schema.names)

    return df.select(*[F.col(f"`{c}`") for c in [*old, text]]).mapInArrow(run, schema)


def free_name(df: DataFrame) -> str:
    """A column name that ``df`` does not have."""
    name = "_made"
    while name in {c.lower() for c in df.columns}:
        name += "_"
    return name


def dense_number(df: DataFrame, name: str, groups: list[str], order: Column | None = None,
                 chunk_rows: int = 50_000) -> DataFrame:
    """Adds ``name``: 0, 1, 2... without gaps within each combination of ``groups`` (none may be
    null), lower ``order`` first (a small integer). No window sees a whole group: rows are numbered
    in hashed chunks of about ``chunk_rows``, and each chunk starts after the chunks before it.
    ``df`` should be stored, as it is read twice."""
    n = df.count()
    chunks = max(1, n // chunk_rows)
    keyed = df.withColumns({"_order": order if order is not None else F.lit(0),
                            "_chunk": F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]),
                                             F.lit(chunks))})
    keys = [*groups, "_order", "_chunk"]
    # Running sums in two steps, so that no task gets the counts of all chunks of a large group.
    counts = keyed.groupBy(*keys).agg(F.count("*").alias("_n")).withColumn(
        "_block", F.floor(F.col("_chunk") / 1000))
    blocks = counts.groupBy(*groups, "_order", "_block").agg(F.sum("_n").alias("_bn"))
    whole = (Window.partitionBy(*groups).orderBy("_order", "_block")
             .rowsBetween(Window.unboundedPreceding, -1))
    inner = (Window.partitionBy(*groups, "_order", "_block").orderBy("_chunk")
             .rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.select(*groups, "_order", "_block",
                           F.coalesce(F.sum("_bn").over(whole), F.lit(0)).alias("_before"))
    starts = (counts.join(blocks, [*groups, "_order", "_block"])
              .select(*keys, (F.col("_before") + F.coalesce(F.sum("_n").over(inner), F.lit(0)))
                      .alias("_start")))
    row = F.row_number().over(Window.partitionBy(*keys).orderBy(F.lit(0)))
    return (keyed.withColumn("_row", row).join(starts, keys)
            .withColumn(name, F.col("_start") + F.col("_row") - 1)
            .select(*df.columns, name))
