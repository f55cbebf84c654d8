"""Named jobs over a landing folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the raw landing tables as Parquet: ``log_lines`` and ``song_lines`` (one row
per line of each JSON object), ``object_listing`` (the storage listing) and ``json_mappings``
(the path mappings of the loads). Jobs that store tables write them under the session's
shared checkpoint folder (``spark.checkpoint.dir``), one fresh sub-folder per run.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import model, reports
from encore.operators.checks import guard_not_null
from encore.plans.warehouse import Warehouse, new_run_dir, stored
from encore.schemas import (ARTIST, SONG, SONGPLAY, STAGING_EVENTS, STAGING_SONGS, TIME, USERS,
                            TableSpec)
from encore.sources import jsonload, raw

# Fixed load time stamped on rejects, so that reject logs of repeated runs are identical.
DEFAULT_LOAD_TIME = _dt.datetime(2025, 2, 1, 0, 0, 0)


class Landing:
    """The raw landing tables of one folder, read lazily."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def log_lines(self) -> DataFrame:
        return raw.read_lines_table(self.spark, raw.table_path(self.data_dir, "log_lines"))

    def song_lines(self) -> DataFrame:
        return raw.read_lines_table(self.spark, raw.table_path(self.data_dir, "song_lines"))

    def listing(self) -> DataFrame:
        return raw.read_listing(self.spark, raw.table_path(self.data_dir, "object_listing"))

    def mappings(self) -> DataFrame:
        return raw.read_mappings(self.spark, raw.table_path(self.data_dir, "json_mappings"))

    def mobile_lines(self) -> DataFrame:
        return raw.read_lines_table(self.spark, raw.table_path(self.data_dir, "mobile_lines"))

    def events(self) -> DataFrame:
        return jsonload.stage_events(self.log_lines(), quarantine=True)

    def songs(self) -> DataFrame:
        return jsonload.stage_songs(self.song_lines(), quarantine=True)

    def songplay(self, events: DataFrame | None = None) -> DataFrame:
        """The numbered facts, of staged ``events`` if given. Matched rows are stored first, as
        numbering reads them twice."""
        events = self.events() if events is None else events
        return model.number_plays(stored(model.fact_rows(events, self.songs()), "facts"))


# -- loads -------------------------------------------------------------------------------------

def stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event log staged as 18 text columns in a stored table, beside a log of its rejects."""
    return _staged(spark, STAGING_EVENTS, Landing(spark, data_dir).log_lines())


def stage_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song catalog staged as 10 typed columns in a stored table, beside a log of its rejects."""
    return _staged(spark, STAGING_SONGS, Landing(spark, data_dir).song_lines())


def _staged(spark: SparkSession, spec: TableSpec, lines: DataFrame) -> DataFrame:
    from encore.plans import pipeline
    wh = _warehouse(spark, spec.name)
    wh.create_table(spec)
    pipeline.load(wh, spec, lines, DEFAULT_LOAD_TIME)
    return wh.table(spec.name)


def load_json_mapped(spark: SparkSession, data_dir: str,
                     mapping: str = "song_paths_legacy") -> DataFrame:
    """Catalog loaded through a stored path mapping, applied by position and literally."""
    land = Landing(spark, data_dir)
    paths = raw.mapping_paths(land.mappings(), mapping)
    return jsonload.stage_songs(land.song_lines(), paths=paths, quarantine=True)


def load_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected line or field of both loads."""
    land = Landing(spark, data_dir)
    return jsonload.load_errors(land.log_lines(), land.song_lines(), DEFAULT_LOAD_TIME)


def latest_load_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four newest rejects in brief form."""
    return jsonload.latest_load_errors(load_errors(spark, data_dir), n=4, brief=True)


# -- model -------------------------------------------------------------------------------------

def build_songplay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table, numbered and stored."""
    return _written(spark, SONGPLAY, Landing(spark, data_dir).songplay())


def build_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(spark, USERS, model.build_users(Landing(spark, data_dir).events()))


def build_song(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(spark, SONG, model.build_song(Landing(spark, data_dir).songs()))


def build_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(spark, ARTIST, model.build_artist(Landing(spark, data_dir).songs()))


def build_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time dimension, from the stored fact table."""
    return _written(spark, TIME, model.build_time(build_songplay(spark, data_dir)))


def build_time_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.build_time_distinct(_fact(spark, data_dir))


# -- reports -----------------------------------------------------------------------------------

def song_play_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The play report; surrogate ids play no part in it, so fact rows are not numbered."""
    land = Landing(spark, data_dir)
    songs = stored(land.songs(), "songs")
    return reports.song_play_report(model.fact_rows(land.events(), songs),
                                    model.build_artist(songs), model.build_song(songs))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the five model tables as built from the landing data. The log is read once:
    plays and users are counted from its few columns that decide which rows there are."""
    land = Landing(spark, data_dir)
    songs = stored(land.songs(), "songs")
    events = stored(land.events().select("page", "ts", "userId", "sessionId", "artist", "song",
                                         "length"), "events")
    fact = guard_not_null(model.match_plays(model.play_events(events), songs), SONGPLAY.name,
                          ["ts", "song_id", "artist_id", "sessionId"])
    return reports.table_counts(fact, fact, songs, events.where("userId IS NOT NULL"), songs)


# -- stored pipeline -----------------------------------------------------------------------------

def _warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, new_run_dir(spark, label))


def _written(spark: SparkSession, spec: TableSpec, rows: DataFrame) -> DataFrame:
    """``rows`` stored as the table of ``spec`` in a warehouse of their own, and read back."""
    wh = _warehouse(spark, spec.name)
    wh.create_table(spec)
    wh.append(spec, rows)
    return wh.table(spec.name)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset all tables, stage both datasets, write the fact and four dimensions; row counts."""
    from encore.plans import pipeline
    land = Landing(spark, data_dir)
    wh = _warehouse(spark, "full-refresh")
    return pipeline.full_refresh(wh, land.log_lines(), land.song_lines(), DEFAULT_LOAD_TIME)


def run_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append both loads and the five inserts to freshly reset (empty) tables; row counts."""
    from encore.plans import pipeline
    land = Landing(spark, data_dir)
    wh = _warehouse(spark, "run-etl")
    wh.reset_tables()
    return pipeline.run_etl(wh, land.log_lines(), land.song_lines(), DEFAULT_LOAD_TIME)


def etl_rerun_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts after a reset and two appending runs (the known doubling behaviour)."""
    from encore.plans import pipeline
    land = Landing(spark, data_dir)
    wh = _warehouse(spark, "etl-rerun")
    wh.reset_tables()
    pipeline.run_etl(wh, land.log_lines(), land.song_lines(), DEFAULT_LOAD_TIME)
    return pipeline.run_etl(wh, land.log_lines(), land.song_lines(), DEFAULT_LOAD_TIME)


def rebuild_model(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """The five model tables rebuilt from stored staging; row counts. Like the jobs below, it works
    on the warehouse in ``database``, or else on a new one after a full refresh."""
    from encore.plans import pipeline
    return pipeline.rebuild_model(_refreshed(spark, data_dir, "rebuild", database))


def _refreshed(spark: SparkSession, data_dir: str, label: str,
               database: str | None = None) -> Warehouse:
    from encore.plans import pipeline
    if database:
        return Warehouse(spark, database=database)
    land = Landing(spark, data_dir)
    wh = _warehouse(spark, label)
    pipeline.full_refresh(wh, land.log_lines(), land.song_lines(), DEFAULT_LOAD_TIME)
    return wh


def scan_songplay(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """The whole stored fact table."""
    return _refreshed(spark, data_dir, "scan", database).table("songplay")


def analytic_checks(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """The check run over stored tables. Returns the play report; the row counts and the scan of
    the fact table are stored beside the warehouse as ``checks-table_counts`` and
    ``checks-songplay``."""
    from encore.plans import pipeline
    found = pipeline.analytic_checks(_refreshed(spark, data_dir, "checks", database))
    for name in ("table_counts", "songplay"):
        stored(found[name], f"checks-{name}")
    return found["song_play_report"]


def model_invariants_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    from encore.plans import audit
    return audit.model_invariants(_refreshed(spark, data_dir, "audit"))


def compare_warehouses(spark: SparkSession, data_dir: str,
                       databases: tuple[str, str] | None = None) -> DataFrame:
    """Row differences between two stored warehouses, those in ``databases``. By default two are
    refreshed first that differ in the catalog's path mapping, to show what the mapping changes."""
    from encore.plans import audit, pipeline
    if not databases:
        land, made = Landing(spark, data_dir), []
        events = jsonload.parse_once(land.log_lines(), STAGING_EVENTS)  # the same for both
        for mapping in ("song_paths_legacy", "song_paths"):
            wh = _warehouse(spark, "compare")
            wh.reset_tables()
            pipeline.load_parsed(wh, STAGING_EVENTS, events, DEFAULT_LOAD_TIME)
            pipeline.load(wh, STAGING_SONGS, land.song_lines(), DEFAULT_LOAD_TIME,
                          raw.mapping_paths(land.mappings(), mapping))
            pipeline.insert_model(wh)
            made.append(wh.db)
        databases = tuple(made)
    return audit.compare_warehouses(*[Warehouse(spark, database=db) for db in databases])


def erase_users(spark: SparkSession, data_dir: str, user_ids: tuple[str, ...] = ("77",),
                database: str | None = None) -> DataFrame:
    """Erase users from every stored table; how many rows went and stayed."""
    from encore.plans import erasure
    return erasure.erase_users(_refreshed(spark, data_dir, "erase", database), user_ids)


def export_star_schema(spark: SparkSession, data_dir: str, root: str | None = None,
                       database: str | None = None) -> DataFrame:
    """Export the five model tables as partitioned files under ``root``; rows by part."""
    from encore.plans import export
    root = root or new_run_dir(spark, "star-schema")
    export.export_star_schema(_refreshed(spark, data_dir, "export", database), root)
    return export.exported_parts(spark, root)


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    from encore.plans import audit
    land = Landing(spark, data_dir)
    return audit.required_column_nulls(stored(land.events(), "events"), land.songs())


# -- explore -----------------------------------------------------------------------------------

def file_manifest(spark: SparkSession, data_dir: str, prefix: str = "app-logs/") -> DataFrame:
    from encore.sources import explore
    return explore.file_manifest(Landing(spark, data_dir).listing(), prefix)


def dataset_size_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    from encore.sources import explore
    return explore.dataset_size_summary(Landing(spark, data_dir).listing())


def read_json_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog and log records with no declared schema, stacked by column name."""
    from encore.sources import explore
    land = Landing(spark, data_dir)
    return explore.read_json_inferred(land.song_lines().unionByName(land.log_lines()))


def discover_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    from encore.sources import explore
    land = Landing(spark, data_dir)
    return explore.discover_schema({"log": land.log_lines(), "song": land.song_lines()})


def read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    from encore.sources import explore
    return explore.read_raw_lines(Landing(spark, data_dir).log_lines())


def listing_load_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    from encore.sources import explore
    land = Landing(spark, data_dir)
    return explore.listing_load_gaps(land.listing(), land.log_lines(), land.song_lines())


def preview_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.preview(Landing(spark, data_dir).songs(), 5)


def run_sql(spark: SparkSession, data_dir: str,
            query: str = "SELECT level, count(*) AS plays FROM songplay GROUP BY level",
            database: str | None = None) -> DataFrame:
    """Caller SQL over the stored tables."""
    wh = _refreshed(spark, data_dir, "sql", database)
    tables = {n: wh.table(n) for n in ["staging_events", "staging_songs", "songplay", "users",
                                       "song", "artist", "time"]}
    return reports.run_sql(spark, query, tables)


# -- activity ----------------------------------------------------------------------------------

def _fact(spark, data_dir):
    """Fact rows without surrogate ids, for analyses at fact grain."""
    land = Landing(spark, data_dir)
    return model.fact_rows(land.events(), land.songs())


def plays_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    from encore.operators import activity
    return activity.plays_by_hour(_fact(spark, data_dir))


def plays_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    from encore.operators import activity
    return activity.plays_by_weekday(_fact(spark, data_dir))


def plays_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    from encore.operators import activity
    return activity.plays_per_day(_fact(spark, data_dir))


def plays_by_level_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    from encore.operators import activity
    return activity.plays_by_level_daily(_fact(spark, data_dir))


def top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    from encore.operators import activity
    return activity.top_locations(_fact(spark, data_dir))


def listener_retention_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly first-play cohorts and how many of their listeners return in each later week."""
    from encore.operators import activity
    return activity.listener_retention_weekly(_fact(spark, data_dir))


def approx_daily_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    from encore.operators import activity
    return activity.approx_daily_listeners(_fact(spark, data_dir))


def page_views_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    from encore.operators import activity
    return activity.page_views_daily(Landing(spark, data_dir).events())


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    from encore.operators import activity
    return activity.session_summary(Landing(spark, data_dir).events())


def user_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    from encore.operators import activity
    return activity.user_activity_span(Landing(spark, data_dir).events())


def user_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    from encore.operators import activity
    events = Landing(spark, data_dir).events().select("userId", "level", "ts")
    return activity.user_level_changes(stored(events, "levels"))


def session_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions by number of plays (steps of 5) and length (steps of 15 minutes)."""
    from encore.operators import activity
    return activity.session_length_distribution(session_summary(spark, data_dir))


def skipped_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs that listeners of the app or the mobile player left within 30 seconds."""
    from encore.operators import activity
    land = Landing(spark, data_dir)
    return activity.skipped_songs(jsonload.stage_events(
        land.log_lines().unionByName(land.mobile_lines()), quarantine=True))


def build_users_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history of each user's name, gender and level, as a stored table."""
    return _users_history(spark, Landing(spark, data_dir).events())


def _users_history(spark: SparkSession, events: DataFrame) -> DataFrame:
    from encore.operators import activity
    states = stored(activity.user_states(events), "user-states")
    wh = _warehouse(spark, "users-history")
    activity.users_history(states).write.saveAsTable(wh.fq("users_history"))
    return wh.table("users_history")


def songplay_with_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table with each user's attributes at the time of the play."""
    from encore.operators import plays
    land = Landing(spark, data_dir)
    events = stored(land.events(), "events")  # both tables are built from them
    return plays.songplay_with_user_history(
        _written(spark, SONGPLAY, land.songplay(events)), _users_history(spark, events))


def active_listeners(spark: SparkSession, data_dir: str,
                     ranges: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Distinct listeners per day, week and four weeks, from stored daily sketches."""
    from encore.operators import activity
    daily = stored(activity.daily_listener_sketches(_fact(spark, data_dir)), "daily-listeners")
    return activity.active_listeners(daily, ranges)


def session_funnels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions that get from page to page towards an upgrade, a downgrade or a sign-up."""
    from encore.operators import sessions
    return sessions.session_funnels(Landing(spark, data_dir).events())


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, the most plays that ran at once in the app and the mobile player together."""
    from encore.operators import sessions
    land = Landing(spark, data_dir)
    plays = stored(sessions.distinct_plays(jsonload.stage_events(
        land.log_lines().unionByName(land.mobile_lines()), quarantine=True)), "plays")
    return sessions.peak_concurrent_plays(stored(sessions.running_changes(plays), "running"))


def recommend_songs(spark: SparkSession, data_dir: str,
                    cutoff: _dt.datetime = _dt.datetime(2025, 1, 13)) -> DataFrame:
    """Ten new songs for each listener, learned from plays before ``cutoff``. How many of the songs
    that listeners first played later were recommended is stored beside it as
    ``recommendation-quality``."""
    from encore.operators import tastes
    pairs = stored(tastes.first_plays(_fact(spark, data_dir)), "first-plays")
    past, later = (pairs.where(c) for c in (F.col("first_play") < F.lit(cutoff),
                                            F.col("first_play") >= F.lit(cutoff)))
    found = stored(tastes.recommend_songs(past), "recommendations")
    stored(tastes.recommendation_quality(found, past, later), "recommendation-quality")
    return found


# -- quality -----------------------------------------------------------------------------------

def duplicate_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    from encore.operators import quality
    return quality.duplicate_log_records(Landing(spark, data_dir).log_lines())


def duplicate_catalog_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    from encore.operators import quality
    return quality.duplicate_catalog_keys(Landing(spark, data_dir).songs())


def artist_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    from encore.operators import quality
    return quality.artist_name_variants(Landing(spark, data_dir).songs())


def artist_catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    from encore.operators import quality
    return quality.artist_catalog_summary(Landing(spark, data_dir).songs())


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    from encore.operators import quality
    land = Landing(spark, data_dir)
    return quality.late_arrivals(jsonload.stage_events(land.log_lines(), quarantine=True,
                                                       with_source=True))


def profile_staging_events(spark: SparkSession, data_dir: str) -> DataFrame:
    from encore.operators import quality
    return quality.profile_staging_events(Landing(spark, data_dir).events())


def distinct_user_ids_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    from encore.operators import quality
    land = Landing(spark, data_dir)
    return quality.distinct_user_ids_per_file(
        jsonload.stage_events(land.log_lines(), quarantine=True, with_source=True))


def dedup_staged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    from encore.operators import quality
    return quality.dedup_staged_events(Landing(spark, data_dir).events())


def catalog_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    from encore.operators import quality
    land = Landing(spark, data_dir)
    return quality.catalog_match_rate(land.events(), land.songs())


def match_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    from encore.operators import quality
    land = Landing(spark, data_dir)
    return quality.match_near_misses(land.events(), land.songs())


def suggest_catalog_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog songs spelt almost like played ones that the catalog lacks."""
    from encore.operators import spelling
    land = Landing(spark, data_dir)
    songs = stored(land.songs().select("song_id", "artist_name", "title"), "titles")
    return spelling.suggest_catalog_matches(
        stored(spelling.missing_songs(land.events(), songs), "missing-songs"),
        stored(spelling.plain_catalog(songs), "plain-catalog"))


def top_unmatched_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    from encore.operators import quality
    land = Landing(spark, data_dir)
    return quality.top_unmatched_songs(land.events(), land.songs())


# -- de-duplicated plays and dimensions --------------------------------------------------------

def true_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    from encore.operators import plays
    land = Landing(spark, data_dir)
    return plays.true_play_counts(land.events(), land.songs())


def top_songs_by_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    from encore.operators import plays
    land = Landing(spark, data_dir)
    return plays.top_songs_by_plays(land.events(), land.songs())


def top_artists_by_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    from encore.operators import plays
    land = Landing(spark, data_dir)
    return plays.top_artists_by_plays(land.events(), land.songs())


def top_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    from encore.operators import plays
    land = Landing(spark, data_dir)
    return plays.top_listeners(land.events(), land.songs())


def songs_never_played(spark: SparkSession, data_dir: str) -> DataFrame:
    from encore.operators import plays
    land = Landing(spark, data_dir)
    return plays.songs_never_played(land.songs(), model.fact_rows(land.events(), land.songs()))


def _songs_with_source(land: Landing) -> DataFrame:
    return jsonload.stage_songs(land.song_lines(), quarantine=True, with_source=True)


def songplay_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    from encore.operators import dimensions, plays
    land = Landing(spark, data_dir)
    src = _songs_with_source(land)
    return plays.songplay_enriched(
        land.songplay(), dimensions.users_latest(land.events()),
        dimensions.songs_latest(src, land.listing()),
        dimensions.artists_latest(src, land.listing()))


# -- incremental -------------------------------------------------------------------------------

FIRST_BATCH_CUTOFF = _dt.date(2024, 12, 31)


def ingest_new_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental staging of new log files: a run over files up to the cutoff date, then a
    run over all files, which stages only the files not recorded before."""
    from encore.plans import incremental
    land = Landing(spark, data_dir)
    ledger = incremental.FileLedger(spark, new_run_dir(spark, "ingest"))
    lines = land.log_lines()
    early, _ = incremental.split_by_date(lines, FIRST_BATCH_CUTOFF)
    incremental.ingest_new_log_files(ledger, early, DEFAULT_LOAD_TIME)
    return incremental.ingest_new_log_files(ledger, lines, DEFAULT_LOAD_TIME,
                                            listing=land.listing())


def append_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows of files up to the cutoff date, then an append of those of later files."""
    from encore.plans import incremental
    land = Landing(spark, data_dir)
    wh = _warehouse(spark, "append-songplays")
    songs = land.songs()
    for part in incremental.split_by_date(land.log_lines(), FIRST_BATCH_CUTOFF):
        incremental.append_songplays(wh, jsonload.stage_events(part, quarantine=True), songs)
    return wh.table("songplay")


def match_new_catalog_files(spark: SparkSession, data_dir: str,
                            before: _dt.datetime = _dt.datetime(2024, 11, 1)) -> DataFrame:
    """Fact rows of all staged events with catalog files written before a moment (UTC), then those
    that the other files add."""
    from encore.plans import incremental
    land = Landing(spark, data_dir)
    wh = _warehouse(spark, "match-catalog")
    events, songs = stored(land.events(), "events"), stored(_songs_with_source(land), "songs")
    moment = F.lit(before.replace(tzinfo=_dt.timezone.utc))
    early = land.listing().where(F.col("last_modified") < moment).select(
        F.col("key").alias("file_key"))
    matcher = incremental.CatalogMatcher(wh)
    for part in (songs.join(early, "file_key", "left_semi"), songs):
        matcher.match(events, part)
    return wh.table("songplay")


def reload_log_day(spark: SparkSession, data_dir: str,
                   day: _dt.date = _dt.date(2024, 12, 31)) -> DataFrame:
    """Stage all log files by day, then re-stage one day in place (twice, to show it is
    idempotent); returns the staged rows."""
    from encore.plans import incremental
    land = Landing(spark, data_dir)
    staging = incremental.DayPartitionedStaging(_warehouse(spark, "reload-day"))
    lines = land.log_lines()
    staging.load_all(lines, DEFAULT_LOAD_TIME)
    staging.reload_day(lines, day, DEFAULT_LOAD_TIME)
    staging.reload_day(lines, day, DEFAULT_LOAD_TIME)
    return staging.staged()


def merge_users_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert users from events of files up to the cutoff date, then from later files."""
    from encore.plans import incremental
    land = Landing(spark, data_dir)
    table = incremental.LatestTable(_warehouse(spark, "users-latest"), "users_latest", "user_id")
    out = None
    for part in reversed(incremental.split_by_date(land.log_lines(), FIRST_BATCH_CUTOFF)):
        out = incremental.upsert_users(table, jsonload.stage_events(part, quarantine=True))
    return out


def _catalog_batches(land: Landing):
    """Two batches of catalog files, the second half of the key space merged first, so the
    result also shows that merge order does not matter."""
    lines = land.song_lines()
    second = F.col("file_key") >= F.lit("song-catalog/8")
    return [lines.where(second), lines.where(~second)]


def merge_song_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert songs where the record of the most recently written file wins."""
    from encore.plans import incremental
    land = Landing(spark, data_dir)
    table = incremental.LatestTable(_warehouse(spark, "songs-latest"), "songs_latest", "song_id")
    out = None
    for part in _catalog_batches(land):
        out = incremental.upsert_songs(
            table, jsonload.stage_songs(part, quarantine=True, with_source=True), land.listing())
    return out


def merge_artist_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert artists where the record of the most recently written file wins."""
    from encore.plans import incremental
    land = Landing(spark, data_dir)
    wh = _warehouse(spark, "artists-latest")
    best = incremental.LatestTable(wh, "artists_latest", "artist_id")
    out = None
    for part in _catalog_batches(land):
        out = incremental.upsert_artists(
            best, "artist_songs", jsonload.stage_songs(part, quarantine=True, with_source=True),
            land.listing())
    return out
