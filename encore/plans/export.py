"""Exports of the star schema as partitioned Parquet files that other tools can read.

Each export writes a folder of its own, and its last step adds a row to the small table ``exports``
beside it. Readers follow the newest row, so they never see half an export, nothing has to be removed
from the target folder, and a repeated export leaves no row twice.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.plans.incremental import read_or_none
from encore.plans.warehouse import Warehouse
from encore.schemas import BY_NAME, MODEL_TABLES, SONG, SONGPLAY, TIME

EXPORTS = "number bigint, folder string"
# Columns that split a table's files. The fact table has none of its own for it.
PARTS = {SONGPLAY.name: ["start_year", "start_month"], TIME.name: ["year", "month"],
         SONG.name: ["year"]}


def _newest(spark: SparkSession, root: str) -> Row | None:
    """The number and folder of the current export."""
    exports = read_or_none(spark, f"{root}/exports")
    return None if exports is None else exports.orderBy(F.desc("number")).first()


def export_star_schema(wh: Warehouse, root: str) -> None:
    """Write the five model tables to a new folder under ``root`` and make it the current export."""
    root = root.rstrip("/")
    folder = f"{root}/data/{uuid.uuid4().hex[:12]}"
    for spec in MODEL_TABLES:
        table, parts = wh.table(spec.name), PARTS.get(spec.name, [])
        if spec is SONGPLAY:
            table = table.withColumns({"start_year": F.year("start_time"),
                                       "start_month": F.month("start_time")})
        if parts:  # few files a part, and several for a large one
            table = table.hint("rebalance", *parts)
        table.write.partitionBy(*parts).parquet(f"{folder}/{spec.name}")
    newest = _newest(wh.spark, root)
    number = newest["number"] + 1 if newest else 1
    wh.spark.createDataFrame([(number, folder)], EXPORTS).coalesce(1).write.mode("append").parquet(
        f"{root}/exports")


def read_export(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the current export with its own columns and types."""
    spec = BY_NAME[name]
    extra = [T.StructField(c, T.IntegerType()) for c in PARTS.get(name, [])
             if c not in spec.column_names]
    folder = _newest(spark, root.rstrip("/"))["folder"]
    return spark.read.schema(T.StructType([*spec.schema.fields, *extra])).parquet(f"{folder}/{name}")


def exported_parts(spark: SparkSession, root: str) -> DataFrame:
    """table_name, year, month and row_count of each part of the current export."""
    found = []
    for spec in MODEL_TABLES:
        year, month = [*PARTS.get(spec.name, []), None, None][:2]
        columns = [(F.col(c) if c else F.lit(None)).cast("int").alias(n)
                   for c, n in ((year, "year"), (month, "month"))]
        found.append(read_export(spark, root, spec.name).groupBy(*columns).agg(
            F.count("*").alias("row_count")).select(
                F.lit(spec.name).alias("table_name"), "year", "month", "row_count"))
    return reduce(DataFrame.unionByName, found)
