"""Listening-activity analyses over the fact table and the staged events.

All of them are grouped aggregations with map-side partial aggregation, so a hot user, artist
or day collapses to one partial row per task before the shuffle. Ordered per-user work (level
changes) is split into time buckets so that a single heavy user never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.timeparts import epoch_ms_to_timestamp, ts_as_long, utc_date

# Relative standard error asked of HyperLogLog++ sketches: 1%, so a 5% bound is five sigma.
SKETCH_RSD = 0.01


def _ranked(top: DataFrame, order_cols: list) -> DataFrame:
    """Add a 1-based ``rank`` to an already limited (small) top-k frame."""
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order_cols)).cast("int"))


def plays_by_hour(songplay: DataFrame) -> DataFrame:
    return (songplay.groupBy(F.hour("start_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("plays")))


def plays_by_weekday(songplay: DataFrame) -> DataFrame:
    return (songplay.groupBy((F.dayofweek("start_time") - 1).alias("weekday"))
            .agg(F.count(F.lit(1)).alias("plays")))


def plays_per_day(songplay: DataFrame) -> DataFrame:
    """Daily plays and distinct listeners ('' counts as one listener value)."""
    return (songplay.groupBy(utc_date(F.col("start_time")).alias("play_date"))
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.count_distinct("user_id").alias("listeners")))


def plays_by_level_daily(songplay: DataFrame) -> DataFrame:
    return (songplay.groupBy(utc_date(F.col("start_time")).alias("play_date"), "level")
            .agg(F.count(F.lit(1)).alias("plays")))


def top_locations(songplay: DataFrame, n: int = 10) -> DataFrame:
    counts = (songplay.where(F.col("location").isNotNull()).groupBy("location")
              .agg(F.count(F.lit(1)).alias("plays")))
    order = [F.col("plays").desc(), F.col("location").asc()]
    return _ranked(counts.orderBy(*order).limit(n), order).select("rank", "location", "plays")


def approx_daily_listeners(songplay: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Estimated distinct listeners per day (user '' excluded) from a mergeable HLL++ sketch."""
    uid = F.when(F.col("user_id") != "", F.col("user_id"))
    return (songplay.groupBy(utc_date(F.col("start_time")).alias("play_date"))
            .agg(F.approx_count_distinct(uid, rsd).cast("double").alias("listeners_estimate")))


def with_start_time(events: DataFrame) -> DataFrame:
    return events.withColumn("_start", epoch_ms_to_timestamp(F.col("ts")))


def page_views_daily(events: DataFrame) -> DataFrame:
    e = with_start_time(events)
    return (e.groupBy(utc_date(F.col("_start")).alias("event_date"), "page")
            .agg(F.count(F.lit(1)).alias("events")))


def session_summary(events: DataFrame) -> DataFrame:
    e = with_start_time(events.where(F.col("userId").isNotNull() & F.col("sessionId").isNotNull()))
    return (e.groupBy(F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id"))
            .agg(F.min("_start").alias("first_event"), F.max("_start").alias("last_event"),
                 F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("page") == "NextSong").alias("plays")))


def user_activity_span(events: DataFrame) -> DataFrame:
    e = with_start_time(events.where(F.col("userId").isNotNull() & (F.col("userId") != "")))
    return (e.groupBy(F.col("userId").alias("user_id"))
            .agg(F.min("_start").alias("first_seen"), F.max("_start").alias("last_seen"),
                 F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("page") == "NextSong").alias("plays"),
                 F.count_distinct(utc_date(F.col("_start"))).alias("active_days")))


def user_level_changes(events: DataFrame, bucket_ms: int = 3_600_000) -> DataFrame:
    """Each event whose level differs from the user's previous event (by ts, then level).

    Events are windowed per (user, time bucket) rather than per user, so a user with a large
    share of all events is spread over many tasks. The previous level of a bucket's first event
    is the last level of the user's previous non-empty bucket, found on the small table of one
    row per (user, bucket).
    """
    e = (events.where(F.col("userId").isNotNull() & (F.col("userId") != "")
                      & F.col("level").isNotNull())
         .select(F.col("userId").alias("user_id"), "level", "ts",
                 ts_as_long(F.col("ts")).alias("_t"))
         .withColumn("_b", F.floor(F.col("_t") / F.lit(bucket_ms))))
    order = [F.col("_t").asc_nulls_first(), F.col("level").asc()]
    w = Window.partitionBy("user_id", "_b").orderBy(*order)
    within = e.withColumn("_prev", F.lag("level").over(w)).withColumn(
        "_first", F.row_number().over(w) == 1)

    last_in_bucket = (e.groupBy("user_id", "_b")
                      .agg(F.max(F.struct(F.col("_t"), F.col("level"))).alias("_last")))
    wb = Window.partitionBy("user_id").orderBy(F.col("_b").asc_nulls_first())
    carry = last_in_bucket.select(
        "user_id", "_b", F.lag(F.col("_last")["level"]).over(wb).alias("_carry"))

    joined = within.join(carry, ["user_id", "_b"], "left")
    prev = F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_prev"))
    changes = joined.where(prev.isNotNull() & (prev != F.col("level")))
    return changes.select("user_id", epoch_ms_to_timestamp(F.col("ts")).alias("changed_at"),
                          prev.alias("from_level"), F.col("level").alias("to_level"))


def listener_retention_weekly(songplay: DataFrame) -> DataFrame:
    """Weekly cohorts: for each week of a listener's first play (weeks start on Monday) and
    each later week, how many of the cohort's listeners played then. User '' is excluded.

    Plays are reduced to distinct (user, week) pairs first, so the join and the final grouping
    see at most one row per listener and active week, however many plays a heavy user makes.
    """
    week = F.date_trunc("WEEK", F.col("start_time")).cast("date")
    uw = (songplay.where(F.col("user_id") != "").select("user_id", week.alias("week"))
          .distinct())
    first = uw.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    j = uw.join(first, "user_id")
    return (j.groupBy("cohort_week",
                      (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"))
            .agg(F.count(F.lit(1)).alias("listeners")))


def session_length_distribution(sessions: DataFrame, plays_width: int = 5,
                                minutes_width: int = 15) -> DataFrame:
    """Sessions of :func:`session_summary` by number of plays and by minutes from the first to the
    last event. A bucket is named by its least value; an exact bound belongs to the upper bucket."""
    seconds = F.timestamp_diff("SECOND", F.col("first_event"), F.col("last_event"))

    def bucket(value, width):
        return (F.floor(value / F.lit(width))).cast("bigint")

    return (sessions.groupBy((bucket(F.col("plays"), plays_width) * plays_width).alias("plays_from"),
                             (bucket(seconds, 60 * minutes_width) * minutes_width)
                             .alias("minutes_from"))
            .agg(F.count(F.lit(1)).alias("sessions")))


def skipped_songs(events: DataFrame, within_ms: int = 30_000,
                  slice_ms: int = 3_600_000) -> DataFrame:
    """Per song: its plays, and those left for another play of the session within ``within_ms``.

    Repeated plays count once, plays at the same time don't skip each other, and a play without a
    session is never skipped. Songs that nobody skipped are left out.

    Sessions are looked at in slices of time, so that an endless one spreads over many tasks. The
    plays at the start of a slice are also shown to the slice before it, whose last plays they may
    end. One shuffle serves both the removal of repeats and the look ahead.
    """
    t = F.col("_t")
    slices = F.when(F.pmod(t, F.lit(slice_ms)) < within_ms, F.array(F.lit(0), F.lit(1))).otherwise(
        F.array(F.lit(0)))
    key = ["userId", "sessionId", "_slice"]
    plays = (events.where((F.col("page") == "NextSong") & F.col("userId").isNotNull())
             .select("userId", "sessionId", "artist", "song", ts_as_long(F.col("ts")).alias("_t"))
             .select("*", F.explode(slices).alias("_ahead"))
             .withColumn("_slice", F.floor(t / F.lit(slice_ms)) - F.col("_ahead"))
             .repartition(*key).distinct())
    later = Window.partitionBy(*key).orderBy("_t").rangeBetween(1, within_ms)
    skipped = F.col("sessionId").isNotNull() & (F.count(F.lit(1)).over(later) > 0)
    return (plays.withColumn("_skipped", skipped).where("_ahead = 0").groupBy("artist", "song")
            .agg(F.count(F.lit(1)).alias("plays"), F.count_if("_skipped").alias("skips"))
            .where("skips > 0"))


def user_states(events: DataFrame) -> DataFrame:
    """Each user's attributes at each moment with an event. Of events at the same moment, the one
    with the greatest level, then first name, last name and gender counts."""
    state = F.struct("level", F.col("firstName").alias("first_name"),
                     F.col("lastName").alias("last_name"), "gender")
    return (events.where(F.col("userId") != "")
            .groupBy(F.col("userId").alias("user_id"), ts_as_long(F.col("ts")).alias("at_ms"))
            .agg(F.max(state).alias("state"), F.min("ts").alias("ts")))


def users_history(states: DataFrame, bucket_ms: int = 86_400_000) -> DataFrame:
    """One row per period in which a user's attributes stayed the same, numbered in time order.

    ``states`` is :func:`user_states`, best stored, as it is read twice. As with level changes,
    states are compared within buckets of time, and a bucket's first state with the last one of the
    user's bucket before it. Only changes are then ordered by user.
    """
    s = states.withColumn("_b", F.floor(F.col("at_ms") / F.lit(bucket_ms)))
    last = s.groupBy("user_id", "_b").agg(F.max_by("state", "at_ms").alias("_last"))
    carry = last.select("user_id", "_b", F.lag("_last").over(
        Window.partitionBy("user_id").orderBy("_b")).alias("_carry"))
    w = Window.partitionBy("user_id", "_b").orderBy("at_ms")
    changes = (s.withColumn("_before", F.lag("state").over(w)).join(carry, ["user_id", "_b"])
               .where(~F.col("state").eqNullSafe(F.coalesce("_before", "_carry")))
               .withColumn("valid_from", epoch_ms_to_timestamp(F.col("ts"))))
    by_user = Window.partitionBy("user_id").orderBy("at_ms")
    return changes.select(
        "user_id", F.row_number().over(by_user).alias("version"), "state.first_name",
        "state.last_name", "state.gender", "state.level", "valid_from",
        F.lead("valid_from").over(by_user).alias("valid_to"))


# Sketches of 2^14 cells have a standard error of 0.8%, so a 5% bound is six of these.
SKETCH_LOG_CELLS = 14


def daily_listener_sketches(songplay: DataFrame) -> DataFrame:
    """play_date and a mergeable sketch of that day's listeners (user '' excluded). Plays of a day
    that arrive later make a further row, which counts nobody twice."""
    uid = F.when(F.col("user_id") != "", F.col("user_id"))
    return (songplay.groupBy(utc_date(F.col("start_time")).alias("play_date"))
            .agg(F.hll_sketch_agg(uid, SKETCH_LOG_CELLS).alias("listeners")))


def active_listeners(daily: DataFrame, ranges: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Estimated distinct listeners in the ``days`` up to ``last_day``, for every date from the first
    to the last one in ``daily`` and each length of ``ranges``, from the daily sketches alone.

    A day's sketch is sent to the ranges that hold it; merging starts before the shuffle.
    """
    span = daily.agg(F.min("play_date").alias("_first"), F.max("play_date").alias("_last"))
    lengths = F.explode(F.array(*[F.lit(n) for n in ranges])).alias("days")
    every = span.where(F.col("_first").isNotNull()).select(
        F.explode(F.sequence("_first", "_last")).alias("last_day")).select("last_day", lengths)
    in_range = F.sequence(F.lit(0), F.col("days") - 1)
    found = (daily.select("play_date", "listeners", lengths)
             .select("days", "listeners", "play_date", F.explode(in_range).alias("_later"))
             .groupBy(F.date_add("play_date", F.col("_later")).alias("last_day"), "days")
             .agg(F.hll_sketch_estimate(F.hll_union_agg("listeners")).alias("n")))
    return every.join(found, ["last_day", "days"], "left").select(
        "last_day", "days", F.coalesce("n", F.lit(0)).cast("double").alias("listeners_estimate"))
