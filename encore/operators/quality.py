"""Data-quality analyses of the raw and staged data: duplicates, spellings, late files,
column profiles, catalog coverage and near misses of the exact catalog match."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.timeparts import epoch_ms_to_timestamp, utc_date
from encore.operators.activity import SKETCH_RSD, _ranked
from encore.operators.model import length_number, play_events
from encore.plans.warehouse import stored
from encore.schemas import EVENT_COLUMNS
from encore.sources.raw import key_date


def duplicate_log_records(lines: DataFrame) -> DataFrame:
    """Non-empty raw lines whose exact text occurs more than once, with copy and file counts."""
    per_file = (lines.where(F.col("line") != "").groupBy("line", "file_key")
                .agg(F.count(F.lit(1)).alias("_n")))
    return (per_file.groupBy("line")
            .agg(F.sum("_n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("files"))
            .where(F.col("copies") > 1))


def duplicate_catalog_keys(songs: DataFrame) -> DataFrame:
    return (songs.groupBy("song_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("duration").alias("durations"),
                 F.count_distinct("title").alias("titles"))
            .where(F.col("rows") > 1))


def artist_name_variants(songs: DataFrame) -> DataFrame:
    """Artists with two or more distinct name spellings (bounded per artist)."""
    return (songs.groupBy("artist_id")
            .agg(F.sort_array(F.collect_set("artist_name")).alias("names"),
                 F.count(F.lit(1)).alias("rows"))
            .where(F.size("names") >= 2))


def artist_catalog_summary(songs: DataFrame) -> DataFrame:
    known_year = F.when((F.col("year") != 0), F.col("year"))
    return (songs.groupBy("artist_id")
            .agg(F.count(F.lit(1)).alias("catalog_rows"),
                 F.count_distinct("song_id").alias("songs"),
                 F.sort_array(F.collect_set("artist_name")).alias("names"),
                 F.min(known_year).alias("min_year"), F.max(known_year).alias("max_year")))


def late_arrivals(events_with_source: DataFrame) -> DataFrame:
    """Per file date: accepted events, those from an earlier day, and the greatest delay."""
    e = events_with_source.select(
        key_date(F.col("file_key")).alias("file_date"),
        utc_date(epoch_ms_to_timestamp(F.col("ts"))).alias("_d"))
    late_days = F.datediff(F.col("file_date"), F.col("_d"))
    return (e.groupBy("file_date")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("_d") < F.col("file_date")).alias("late_events"),
                 F.coalesce(F.max(F.when(late_days > 0, late_days)), F.lit(0))
                 .cast("int").alias("max_days_late")))


def _distinct_basis(c: str):
    """Values whose distinct count a profile estimates; numeric texts compare as numbers."""
    if c in ("length", "registration"):
        num = F.col(c).try_cast("double")
        return F.when(num.isNotNull(), F.concat(F.lit("n:"), num.cast("string"))).otherwise(
            F.concat(F.lit("t:"), F.col(c)))
    return F.col(c)


def profile_staging_events(events: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """One row per staged column: rows, NULLs, empty strings and an estimated distinct count.

    Each event is unpivoted into one (column, value) pair per column and a single grouped
    aggregation with four small aggregates runs over them; partial aggregation reduces every
    task to 18 rows of counts and HLL++ sketches before the shuffle.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"),
                               _distinct_basis(c).alias("basis")) for c in EVENT_COLUMNS])
    return (events.select(F.inline(pairs)).groupBy("column_name")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("value").isNull()).alias("nulls"),
                 F.count_if(F.col("value") == "").alias("empties"),
                 F.approx_count_distinct("basis", rsd).cast("double").alias("distinct_estimate")))


def distinct_user_ids_per_file(events_with_source: DataFrame) -> DataFrame:
    return events_with_source.select("file_key", F.col("userId").alias("user_id")).distinct()


def dedup_staged_events(events: DataFrame) -> DataFrame:
    return events.select(*EVENT_COLUMNS).distinct()


def _song_keys(songs: DataFrame) -> DataFrame:
    return songs.select(F.col("artist_name").alias("_a"), F.col("title").alias("_t"),
                        F.col("duration").alias("_d")).distinct()


def _match_cond(e: DataFrame, k: DataFrame):
    return (e["artist"] == k["_a"]) & (e["song"] == k["_t"]) & (length_number(e["length"]) == k["_d"])


def catalog_match_rate(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Daily share of play events with at least one exact catalog match.

    Plays are left-joined to the distinct catalog keys, so each event appears once and the
    matched flag is whether a key was found; one grouped pass then gives both counts.
    """
    plays = play_events(events).select("ts", "artist", "song", "length")
    keys = _song_keys(songs)
    j = plays.join(keys, _match_cond(plays, keys), "left")
    return (j.groupBy(utc_date(epoch_ms_to_timestamp(F.col("ts"))).alias("play_date"))
            .agg(F.count(F.lit(1)).alias("plays"), F.count_if(F.col("_a").isNotNull()).alias("matched"))
            .withColumn("match_rate", (F.col("matched") / F.col("plays")).cast("double")))


def unmatched_plays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Play events that match no catalog row exactly."""
    return _without_key(play_events(events), _song_keys(songs))


def _without_key(plays: DataFrame, keys: DataFrame) -> DataFrame:
    return plays.join(keys, _match_cond(plays, keys), "left_anti")


def top_unmatched_songs(events: DataFrame, songs: DataFrame, n: int = 100) -> DataFrame:
    um = unmatched_plays(events, songs).where(F.col("artist").isNotNull() & F.col("song").isNotNull())
    counts = um.groupBy("artist", "song").agg(F.count(F.lit(1)).alias("plays"))
    order = [F.col("plays").desc(), F.col("artist").asc(), F.col("song").asc()]
    return _ranked(counts.orderBy(*order).limit(n), order).select("rank", "artist", "song", "plays")


@F.pandas_udf(T.StringType())
def fold_text(s: pd.Series) -> pd.Series:
    """NFC-normalise, trim white space at both ends and lower-case (Arrow-batched)."""
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).strip().lower())


def match_near_misses(events: DataFrame, songs: DataFrame, tolerance: str = "0.05") -> DataFrame:
    """Unmatched play events that match some catalog row after folding text (kind 'text') or
    within a small length difference on exact text (kind 'length').

    Events are first reduced to distinct (artist, song, length) with their counts, and the
    catalog to distinct keys, so text folding runs once per distinct string pair and the joins
    see no repeats.
    """
    keys = stored(_song_keys(songs), "song-keys")
    um = (_without_key(play_events(events), keys)
          .select("artist", "song", length_number(F.col("length")).alias("length"))
          .where(F.col("artist").isNotNull() & F.col("song").isNotNull()
                 & F.col("length").isNotNull())
          .groupBy("artist", "song", "length").agg(F.count(F.lit(1)).alias("events")))
    um = stored(um, "unmatched-songs")  # each kind reads them

    um_f = um.withColumn("_fa", fold_text("artist")).withColumn("_ft", fold_text("song"))
    keys_f = (keys.select(fold_text("_a").alias("_ka"), fold_text("_t").alias("_kt"), "_d")
              .distinct())
    text_hits = (um_f.join(keys_f, (um_f["_fa"] == keys_f["_ka"]) & (um_f["_ft"] == keys_f["_kt"])
                           & (um_f["length"] == keys_f["_d"]), "left_semi")
                 .select("artist", "song", "length", F.lit("text").alias("kind"), "events"))

    tol = F.lit(tolerance).cast("decimal(10,4)")
    diff = F.abs(F.col("_d").try_cast("decimal(24,8)") - F.col("length").try_cast("decimal(24,8)"))
    length_hits = (um.join(keys, (um["artist"] == keys["_a"]) & (um["song"] == keys["_t"]), "inner")
                   .where(diff <= tol)
                   .select("artist", "song", "length", "events").distinct()
                   .select("artist", "song", "length", F.lit("length").alias("kind"), "events"))
    return text_hits.unionByName(length_hits)
