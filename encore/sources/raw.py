"""Readers for raw landing data.

Raw datasets are JSON-lines objects under a key prefix. They can be read either from a lines
table (``file_key, line_no, line``: one row per line of each object, as a landing job or a
crawler stores them) or straight from text files. Both give the same three columns, so every
load downstream works on either.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.schemas import RAW_LINES

LOG_PREFIX = "app-logs/"
SONG_PREFIX = "song-catalog/"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_lines_table(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """Lines table with the raw-lines schema, read with column pruning and pushdown.

    The scan's own partitioning is kept. ``partitions`` spreads the lines over so many tasks
    first, which helps a small table that lies in one file.
    """
    df = spark.read.parquet(path).select(*[F.col(f.name).cast(f.dataType) for f in RAW_LINES])
    return df.repartition(partitions) if partitions else df


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of every text file under ``path`` (nested folders included).

    ``file_key`` is the file's full path; ``line_no`` is unknown for a file scan and NULL.
    Spark skips empty files and names starting with ``_`` or ``.``.
    """
    df = spark.read.option("recursiveFileLookup", "true").text(path)
    return df.select(F.col("_metadata.file_path").alias("file_key"),
                     F.lit(None).cast("int").alias("line_no"),
                     F.col("value").alias("line"))


def read_prefix(spark: SparkSession, prefix: str) -> DataFrame:
    """Raw lines of every text file whose address starts with ``prefix``, at any depth. The prefix
    may end within a name: ``.../app-logs/2024/1`` covers the folders 10, 11 and 12."""
    return read_text_lines(spark, re.sub(r"([\\\[\]{}*?])", r"\\\1", prefix) + "*")


def mapping_document(spark: SparkSession, address: str) -> list[str]:
    """JSON paths of one mapping document: a file that holds one JSON object, over any number of
    lines, with the paths in order under ``jsonpaths``."""
    rows = (spark.read.option("multiLine", "true").schema("jsonpaths array<string>").json(address)
            .take(2))
    if len(rows) != 1 or not rows[0]["jsonpaths"]:
        raise ValueError(f"{address} is not one mapping document with a list of jsonpaths")
    return rows[0]["jsonpaths"]


def read_listing(spark: SparkSession, path: str) -> DataFrame:
    """Storage listing: key, bucket, size_bytes, last_modified."""
    return spark.read.parquet(path).select("key", "bucket", "size_bytes", "last_modified")


def read_mappings(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("mapping", "position", "json_path")


def mapping_paths(mappings: DataFrame, name: str) -> list[str]:
    """Ordered JSON paths of one named mapping (a small configuration list)."""
    rows = (mappings.where(F.col("mapping") == name)
            .select("position", "json_path").distinct()
            .orderBy("position").collect())
    if not rows:
        raise ValueError(f"mapping {name!r} not found")
    positions = [r["position"] for r in rows]
    if positions != list(range(1, len(rows) + 1)):
        raise ValueError(f"mapping {name!r} has positions {positions}, expected 1..{len(rows)}")
    return [r["json_path"] for r in rows]


def key_date(key: Column) -> Column:
    """Date written in a log key as ``.../YYYY/MM/DD/...``; NULL when the key has none
    or names no day of the calendar."""
    ymd = F.regexp_extract(key, r"(\d{4})/(\d{2})/(\d{2})/", 0)
    return F.when(ymd != "", F.try_to_timestamp(F.substring(ymd, 1, 10), F.lit("yyyy/MM/dd")).cast("date"))
