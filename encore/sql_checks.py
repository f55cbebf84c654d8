"""DuckDB SQL for the named jobs whose result SQL can state exactly, keyed by job name.

Each statement reads the raw landing tables registered as views under their own names
(``log_lines``, ``song_lines``, ``object_listing``, ``json_mappings``). Jobs whose output is an
estimate, free text, or number text rendered engine-specifically have no entry.
"""

from encore.operators import analysis_sql as A
from encore.operators import model_sql as M
from encore.sources import staging_sql as S

ORACLE_SQL: dict[str, str] = {
    "stage_songs": S.STAGE_SONGS_SQL,
    "load_json_mapped": S.LOAD_JSON_MAPPED_LEGACY_SQL,
    "read_raw_lines": S.READ_RAW_LINES_SQL,
    "file_manifest": S.FILE_MANIFEST_APP_LOGS_SQL,
    "dataset_size_summary": S.DATASET_SIZE_SUMMARY_SQL,
    "listing_load_gaps": S.LISTING_LOAD_GAPS_SQL,
    "preview_table": None,
    "build_songplay": M.BUILD_SONGPLAY_SQL,
    "scan_songplay": M.BUILD_SONGPLAY_SQL,
    "build_users": M.BUILD_USERS_SQL,
    "build_song": M.BUILD_SONG_SQL,
    "build_artist": M.BUILD_ARTIST_SQL,
    "build_time": M.BUILD_TIME_SQL,
    "build_time_distinct": M.BUILD_TIME_DISTINCT_SQL,
    "full_refresh": M.FULL_REFRESH_SQL,
    "run_etl": M.FULL_REFRESH_SQL,
    "etl_rerun_counts": M.ETL_RERUN_COUNTS_SQL,
    "rebuild_model": M.REBUILD_MODEL_SQL,
    "model_invariants_audit": M.MODEL_INVARIANTS_SQL,
    "check_required_columns": M.CHECK_REQUIRED_COLUMNS_SQL,
    "append_songplays": M.APPEND_SONGPLAYS_SQL,
    "plays_by_hour": A.PLAYS_BY_HOUR_SQL,
    "plays_by_weekday": A.PLAYS_BY_WEEKDAY_SQL,
    "plays_per_day": A.PLAYS_PER_DAY_SQL,
    "plays_by_level_daily": A.PLAYS_BY_LEVEL_DAILY_SQL,
    "top_locations": A.TOP_LOCATIONS_SQL,
    "page_views_daily": A.PAGE_VIEWS_DAILY_SQL,
    "session_summary": A.SESSION_SUMMARY_SQL,
    "session_length_distribution": A.SESSION_LENGTH_DISTRIBUTION_SQL,
    "user_activity_span": A.USER_ACTIVITY_SPAN_SQL,
    "user_level_changes": A.USER_LEVEL_CHANGES_SQL,
    "artist_catalog_summary": A.ARTIST_CATALOG_SUMMARY_SQL,
    "duplicate_log_records": A.DUPLICATE_LOG_RECORDS_SQL,
    "duplicate_catalog_keys": A.DUPLICATE_CATALOG_KEYS_SQL,
    "artist_name_variants": A.ARTIST_NAME_VARIANTS_SQL,
    "late_arrivals": A.LATE_ARRIVALS_SQL,
    "distinct_user_ids_per_file": A.DISTINCT_USER_IDS_PER_FILE_SQL,
    "catalog_match_rate": A.CATALOG_MATCH_RATE_SQL,
    "top_unmatched_songs": A.TOP_UNMATCHED_SONGS_SQL,
    "match_near_misses": A.MATCH_NEAR_MISSES_SQL,
    "true_play_counts": A.TRUE_PLAY_COUNTS_SQL,
    "top_songs_by_plays": A.TOP_SONGS_BY_PLAYS_SQL,
    "top_artists_by_plays": A.TOP_ARTISTS_BY_PLAYS_SQL,
    "top_listeners": A.TOP_LISTENERS_SQL,
    "songs_never_played": A.SONGS_NEVER_PLAYED_SQL,
    "merge_users_latest": A.MERGE_USERS_LATEST_SQL,
    "stream_users_latest": A.MERGE_USERS_LATEST_SQL,
    "merge_song_dimension": A.MERGE_SONG_DIMENSION_SQL,
    "stream_catalog_upserts": A.MERGE_SONG_DIMENSION_SQL,
    "merge_artist_dimension": A.MERGE_ARTIST_DIMENSION_SQL,
    "songplay_enriched": A.SONGPLAY_ENRICHED_SQL,
    "stream_hourly_plays": A.STREAM_HOURLY_PLAYS_SQL,
    "listener_retention_weekly": A.LISTENER_RETENTION_WEEKLY_SQL,
}
ORACLE_SQL = {k: v for k, v in ORACLE_SQL.items() if v is not None}
