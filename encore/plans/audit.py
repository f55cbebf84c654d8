"""Audits of the stored model and of candidate rows before they are written."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators import model
from encore.operators.checks import null_counts
from encore.plans.warehouse import Warehouse, stored
from encore.schemas import (ALL_TABLES, ARTIST, SONG, SONGPLAY, STAGING_EVENTS, STAGING_SONGS, TIME,
                            USERS)


def required_column_nulls(events: DataFrame, songs: DataFrame) -> DataFrame:
    """NULL counts of every required column over each table's candidate rows.

    Fact candidates are counted before the NOT NULL guard, so a violation shows up here
    instead of failing the query. A time that is not an integer counts as NULL.
    """
    fact = stored(model.songplay_rows(events, songs, strict=False).select(*SONGPLAY.required),
                  "fact-candidates")
    parts = [
        null_counts(events, STAGING_EVENTS.name, STAGING_EVENTS.required),
        null_counts(songs, STAGING_SONGS.name, STAGING_SONGS.required),
        null_counts(fact, SONGPLAY.name, SONGPLAY.required),
        null_counts(model.build_users(events), USERS.name, USERS.required),
        null_counts(model.build_song(songs), SONG.name, SONG.required),
        null_counts(model.build_artist(songs), ARTIST.name, ARTIST.required),
        null_counts(model.build_time(fact), TIME.name, TIME.required),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _scalars(named: dict[str, DataFrame]) -> DataFrame:
    """One row holding several one-row aggregates side by side (no join needed)."""
    stacked = None
    for name, df in named.items():
        part = df.select(F.lit(name).alias("_k"), F.col("v").cast("bigint").alias("_v"))
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked.agg(*[F.max(F.when(F.col("_k") == k, F.col("_v"))).alias(k) for k in named])


def model_invariants(wh: Warehouse) -> DataFrame:
    """Row-count and key invariants between the stored tables; passed = actual == expected."""
    t = wh.table

    def rows(name: str) -> DataFrame:
        return t(name).agg(F.count(F.lit(1)).alias("v"))

    fact = t("songplay")
    wide = _scalars({
        "fact_rows": rows("songplay"),
        "fact_ids": fact.agg(F.count_distinct("songplay_id").alias("v")),
        "fact_dense": fact.agg(F.coalesce(F.max("songplay_id") + 1, F.lit(0)).alias("v")),
        "time_rows": rows("time"), "song_rows": rows("song"), "artist_rows": rows("artist"),
        "users_rows": rows("users"), "staged_songs": rows("staging_songs"),
        "staged_users": t("staging_events").agg(F.count_if(F.col("userId").isNotNull()).alias("v")),
    })
    pairs = [("time_rows", "time_rows", "fact_rows"), ("song_rows", "song_rows", "staged_songs"),
             ("artist_rows", "artist_rows", "staged_songs"),
             ("users_rows", "users_rows", "staged_users"),
             ("songplay_id_unique", "fact_ids", "fact_rows"),
             ("songplay_id_dense", "fact_dense", "fact_rows")]
    checks = F.array(*[F.struct(F.lit(name).alias("check_name"), F.col(a).alias("actual"),
                                F.col(e).alias("expected")) for name, a, e in pairs])
    return wide.select(F.inline(checks)).select(
        "check_name", F.col("actual").cast("bigint"), F.col("expected").cast("bigint"),
        (F.col("actual") == F.col("expected")).alias("passed"))


def compare_warehouses(a: Warehouse, b: Warehouse) -> DataFrame:
    """Per table: its rows in two stored warehouses, and the rows of each without a counterpart in
    the other. Counterparts are equal in every column but the surrogate id, and repeats count.
    Copies are added up before the shuffle; neither warehouse is written to."""
    parts = []
    for spec in ALL_TABLES:
        columns = [f.name for f in spec.schema.fields if f.name != "songplay_id"]
        sides = [wh.table(spec.name).select(*columns, F.lit(x).alias("_a"), F.lit(1 - x).alias("_b"))
                 for wh, x in ((a, 1), (b, 0))]
        rows = sides[0].unionByName(sides[1]).groupBy(*columns).agg(
            F.sum("_a").alias("_a"), F.sum("_b").alias("_b"))
        more = F.col("_a") - F.col("_b")
        parts.append(rows.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(name) for name, c in (
            ("rows_a", F.col("_a")), ("rows_b", F.col("_b")),
            ("only_a", F.greatest(more, F.lit(0))), ("only_b", F.greatest(-more, F.lit(0))))])
            .select(F.lit(spec.name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)
