"""The check reports: the play report, the row-count audit, ad-hoc SQL and previews."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def song_play_report(songplay: DataFrame, artist: DataFrame, song: DataFrame,
                     limit: int = 100) -> DataFrame:
    """Songs with artist name, title and joined play count, greatest song ids first.

    The count is the size of the join fact ⋈ artist (inner, on artist_id) ⟕ song (left, on
    song_id) per (song_id, artist name, title): plays x artist rows x max(1, song rows). That
    inflation is the report's definition. Each side is first counted by its join keys and the
    products summed, which gives exactly the joined row counts without materialising the
    fan-out, and keeps hot artists or songs to one partial-aggregate row per task.
    """
    p = songplay.groupBy("song_id", "artist_id").agg(F.count(F.lit(1)).alias("_np"))
    a = artist.groupBy("artist_id", "name").agg(F.count(F.lit(1)).alias("_na"))
    s = song.groupBy("song_id", "title").agg(F.count(F.lit(1)).alias("_ns"))
    pa = p.join(a, "artist_id", "inner")
    pas = pa.join(s, "song_id", "left")
    grouped = pas.groupBy("song_id", "name", "title").agg(
        F.sum(F.col("_np") * F.col("_na") * F.coalesce(F.col("_ns"), F.lit(1))).alias("times_played"))
    out = grouped.select("song_id", F.col("name").alias("artist_name"),
                         F.col("title").alias("song_name"),
                         F.col("times_played").cast("bigint").alias("times_played"))
    return out.orderBy(F.col("song_id").desc_nulls_last(), F.col("artist_name").asc_nulls_last(),
                       F.col("song_name").asc_nulls_last()).limit(limit)


def table_counts(songplay: DataFrame, time: DataFrame, artist: DataFrame, users: DataFrame,
                 song: DataFrame) -> DataFrame:
    """One row of five row counts; an empty table counts 0."""
    named = [("songplay", songplay), ("time", time), ("artist_", artist), ("users_", users),
             ("song_", song)]
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("t"), "n")
             for name, df in named]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.agg(*[F.max(F.when(F.col("t") == name, F.col("n"))).cast("bigint").alias(name)
                         for name, _ in named])


def run_sql(spark: SparkSession, query: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run SQL text against the given tables by name. They are temporary views only while the
    query is resolved; the caller's own views of those names are put back."""
    own = {v.name: spark.table(v.name) for v in spark.catalog.listTables()
           if v.isTemporary and v.name in tables}
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    try:
        return spark.sql(query)
    finally:
        for name in tables:
            if name in own:
                own[name].createOrReplaceTempView(name)
            else:
                spark.catalog.dropTempView(name)


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """A few rows for a quick look; pass ``order_by`` for a repeatable choice."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)
