"""De-duplicated dimensions where the latest record wins.

Each is one grouped aggregation keeping, per key, the maximum of a struct whose leading fields
are the recency order and whose trailing fields are the attributes. ``max`` of a struct is
associative and commutative, so the result does not depend on batch boundaries or arrival
order, partial aggregation keeps hot keys cheap, and an upsert is the same aggregation over the
stored table united with the new rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.timeparts import epoch_ms_to_timestamp, ts_as_long

USERS_LATEST_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level", "location",
                        "updated_at"]
SONGS_LATEST_COLUMNS = ["song_id", "title", "artist_id", "year", "duration", "source_key"]
ARTISTS_LATEST_COLUMNS = ["artist_id", "name", "location", "latitude", "longitude", "source_key",
                          "songs"]


def user_candidates(events: DataFrame) -> DataFrame:
    """Per-event user rows ranked by (ts, level, first_name, last_name, gender, location)."""
    e = events.where(F.col("userId").isNotNull() & (F.col("userId") != ""))
    return e.select(
        F.col("userId").alias("user_id"),
        F.struct(ts_as_long(F.col("ts")).alias("t"), F.col("level").alias("level"),
                 F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
                 F.col("gender").alias("gender"), F.col("location").alias("location"),
                 F.col("ts").alias("ts")).alias("_r"))


def best_candidates(candidates: DataFrame, key: str) -> DataFrame:
    """Keep the greatest ranked record per key; the form stored for later upserts."""
    return candidates.groupBy(key).agg(F.max("_r").alias("_r"))


def latest_users(candidates: DataFrame) -> DataFrame:
    best = best_candidates(candidates, "user_id")
    return best.select(
        "user_id", F.col("_r.first_name").alias("first_name"),
        F.col("_r.last_name").alias("last_name"), F.col("_r.gender").alias("gender"),
        F.col("_r.level").alias("level"), F.col("_r.location").alias("location"),
        epoch_ms_to_timestamp(F.col("_r.ts")).alias("updated_at"))


def users_latest(events: DataFrame) -> DataFrame:
    """One row per registered user with attributes from their latest event."""
    return latest_users(user_candidates(events))


def _record_rank(listing: DataFrame | None, recs: DataFrame) -> DataFrame:
    """Attach the recency rank of each record's file: listed first, then last_modified,
    file_key and line_no, all greater = newer."""
    if listing is not None:
        lst = listing.select(F.col("key").alias("_key"), F.col("last_modified").alias("_lm"))
        recs = recs.join(lst, recs["file_key"] == lst["_key"], "left")
    else:
        recs = recs.withColumn("_key", F.lit(None).cast("string")).withColumn(
            "_lm", F.lit(None).cast("timestamp"))
    return recs.withColumn("_listed", F.col("_key").isNotNull())


def song_candidates(songs_with_source: DataFrame, listing: DataFrame | None) -> DataFrame:
    r = _record_rank(listing, songs_with_source)
    return r.select(
        "song_id",
        F.struct(F.col("_listed").alias("listed"), F.col("_lm").alias("lm"),
                 F.col("file_key").alias("fk"), F.col("line_no").alias("ln"),
                 "title", "artist_id", "year", "duration").alias("_r"))


def latest_songs(candidates: DataFrame) -> DataFrame:
    best = best_candidates(candidates, "song_id")
    return best.select("song_id", F.col("_r.title").alias("title"),
                       F.col("_r.artist_id").alias("artist_id"), F.col("_r.year").alias("year"),
                       F.col("_r.duration").alias("duration"),
                       F.col("_r.fk").alias("source_key"))


def songs_latest(songs_with_source: DataFrame, listing: DataFrame | None) -> DataFrame:
    """One row per song_id from the record in the most recently written file."""
    return latest_songs(song_candidates(songs_with_source, listing))


def artist_candidates(songs_with_source: DataFrame, listing: DataFrame | None) -> DataFrame:
    r = _record_rank(listing, songs_with_source)
    return r.select("artist_id", "song_id", F.struct(F.col("_listed").alias("listed"), F.col("_lm").alias("lm"),
                   F.col("file_key").alias("fk"), F.col("line_no").alias("ln"),
                   F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
                   F.col("artist_latitude").alias("latitude"),
                   F.col("artist_longitude").alias("longitude")).alias("_r"))


def latest_artists(best: DataFrame, artist_songs: DataFrame) -> DataFrame:
    """Latest artist rows from stored best records and distinct (artist_id, song_id) pairs."""
    songs = artist_songs.groupBy("artist_id").agg(F.count_distinct("song_id").alias("songs"))
    best = best.join(songs, "artist_id", "left")
    return best.select("artist_id", F.col("_r.name").alias("name"),
                       F.col("_r.location").alias("location"),
                       F.col("_r.latitude").alias("latitude"),
                       F.col("_r.longitude").alias("longitude"),
                       F.col("_r.fk").alias("source_key"),
                       F.coalesce(F.col("songs"), F.lit(0)).alias("songs"))


def artists_latest(songs_with_source: DataFrame, listing: DataFrame | None) -> DataFrame:
    """One row per artist_id from the artist's record in the most recently written file, with
    the number of distinct songs over all accepted records."""
    cand = artist_candidates(songs_with_source, listing)
    return latest_artists(best_candidates(cand.drop("song_id"), "artist_id"),
                          cand.select("artist_id", "song_id"))
