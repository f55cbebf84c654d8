"""The star schema: songplay fact and the users, song, artist and time dimensions.

These follow the source warehouse's inserts exactly, including their quirks: dimensions are
not de-duplicated (a user appears once per event, an artist once per catalog row, a time once
per fact row), and the catalog match is exact on artist name, title and duration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.jsonrec import DECIMAL_TEXT
from encore.functions.keys import with_dense_ids
from encore.functions.timeparts import calendar_parts, epoch_ms_to_timestamp
from encore.operators.checks import guard_not_null
from encore.schemas import SONGPLAY

SONGPLAY_ORDER = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id",
                  "location", "user_agent"]


def play_events(events: DataFrame) -> DataFrame:
    """Play events that carry a user id: page exactly 'NextSong', userId not NULL ('' kept)."""
    return events.where((F.col("page") == "NextSong") & F.col("userId").isNotNull())


def length_number(events_length: Column) -> Column:
    """Event length read as a decimal number; unreadable text gives NULL (never matches).

    The text is tested first, as a cast alone also reads forms such as ``200.5f`` and ``NaN``.
    """
    return F.when(events_length.rlike(DECIMAL_TEXT), events_length.try_cast("double"))


def match_plays(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Inner equi-join of play events to catalog rows on artist name, title and duration.

    Exact text comparison (case, white space and Unicode form count); NULL never matches;
    several catalog rows matching one event give several rows. The plan is a shuffle join on
    the three keys (or a broadcast of the catalog when AQE sees it is small); a hot song's
    partition is split by AQE's skew-join handling.
    """
    e = plays.withColumn("_len", length_number(F.col("length")))
    s = songs.select(F.col("artist_name").alias("_s_artist"), F.col("title").alias("_s_title"),
                     F.col("duration").alias("_s_duration"), "song_id", "artist_id")
    cond = ((e["artist"] == s["_s_artist"]) & (e["song"] == s["_s_title"])
            & (e["_len"] == s["_s_duration"]))
    return e.join(s, cond, "inner").drop("_len", "_s_artist", "_s_title", "_s_duration")


def songplay_rows(events: DataFrame, songs: DataFrame, strict: bool = True) -> DataFrame:
    """Fact rows without ids (the songplay columns after ``songplay_id``)."""
    matched = match_plays(play_events(events).select(
        "ts", "userId", "level", "sessionId", "location", "userAgent", "artist", "song", "length"),
        songs)
    return matched.select(
        epoch_ms_to_timestamp(F.col("ts"), strict).alias("start_time"),
        F.col("userId").alias("user_id"), "level", "song_id", "artist_id",
        F.col("sessionId").alias("session_id"), "location",
        F.col("userAgent").alias("user_agent"))


def fact_rows(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Fact rows without ids, failing on a NULL required column; enough for any analysis at
    fact grain, and cheaper than :func:`build_songplay` since nothing is numbered."""
    return guard_not_null(songplay_rows(events, songs), "songplay",
                          [c for c in SONGPLAY.required if c != "songplay_id"])


def build_songplay(events: DataFrame, songs: DataFrame, first_id: int | Column = 0) -> DataFrame:
    """songplay: matched plays with dense ids from ``first_id`` in a total column order.

    A matched row with a NULL required column (such as session_id) fails the query.
    """
    return number_plays(fact_rows(events, songs), first_id)


def number_plays(facts: DataFrame, first_id: int | Column = 0) -> DataFrame:
    """``facts``, which are read twice, with dense ids from ``first_id`` in a total column order."""
    return with_dense_ids(facts, "songplay_id", SONGPLAY_ORDER, start=first_id)


def build_users(events: DataFrame) -> DataFrame:
    """users: one row per event with a user id, on any page, not de-duplicated."""
    return events.where(F.col("userId").isNotNull()).select(
        F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), "gender", "level")


def build_song(songs: DataFrame) -> DataFrame:
    """song: one row per staged catalog record, unfiltered."""
    return songs.select("song_id", "title", "artist_id", "year", "duration")


def build_artist(songs: DataFrame) -> DataFrame:
    """artist: one row per staged catalog record, renamed."""
    return songs.select("artist_id", F.col("artist_name").alias("name"),
                        F.col("artist_location").alias("location"),
                        F.col("artist_latitude").alias("latitude"),
                        F.col("artist_longitude").alias("longitude"))


def build_time(songplay: DataFrame) -> DataFrame:
    """time: start_time and its six calendar parts for every fact row."""
    t = F.col("start_time")
    return songplay.select(t, *calendar_parts(t))


def build_time_distinct(songplay: DataFrame) -> DataFrame:
    """Opt-in time dimension with one row per distinct start_time."""
    t = F.col("start_time")
    return songplay.select(t).distinct().select(t, *calendar_parts(t))
