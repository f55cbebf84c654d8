"""DuckDB SQL stating the activity, quality, play-count and latest-record analyses, for tests."""

from encore.operators.model_sql import MODEL_CTES

_M = f"WITH {MODEL_CTES}"
_START = "make_timestamp((CAST(ts AS BIGINT) // 1000) * 1000000)"
_KEYDATE = ("CASE WHEN regexp_extract(file_key, '(\\d{4})/(\\d{2})/(\\d{2})/', 0) <> '' THEN "
            "strptime(substr(regexp_extract(file_key, '(\\d{4})/(\\d{2})/(\\d{2})/', 0), 1, 10), "
            "'%Y/%m/%d')::DATE END")

PLAYS_BY_HOUR_SQL = f"{_M}\nSELECT CAST(hour(start_time) AS INT) AS hour, count(*) AS plays FROM songplay GROUP BY 1"
PLAYS_BY_WEEKDAY_SQL = f"{_M}\nSELECT CAST(dayofweek(start_time) AS INT) AS weekday, count(*) AS plays FROM songplay GROUP BY 1"
PLAYS_PER_DAY_SQL = (f"{_M}\nSELECT CAST(start_time AS DATE) AS play_date, count(*) AS plays, "
                     "count(DISTINCT user_id) AS listeners FROM songplay GROUP BY 1")
PLAYS_BY_LEVEL_DAILY_SQL = (f"{_M}\nSELECT CAST(start_time AS DATE) AS play_date, level, "
                            "count(*) AS plays FROM songplay GROUP BY 1, 2")
TOP_LOCATIONS_SQL = f"""{_M}
SELECT CAST(row_number() OVER (ORDER BY plays DESC, location) AS INT) AS rank, location, plays
FROM (SELECT location, count(*) AS plays FROM songplay WHERE location IS NOT NULL GROUP BY 1)
ORDER BY plays DESC, location LIMIT 10"""

PAGE_VIEWS_DAILY_SQL = f"""{_M}
SELECT CAST({_START} AS DATE) AS event_date, page, count(*) AS events FROM staged_events GROUP BY 1, 2"""

SESSION_SUMMARY_SQL = f"""{_M}
SELECT userId AS user_id, sessionId AS session_id, min({_START}) AS first_event,
       max({_START}) AS last_event, count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM staged_events WHERE userId IS NOT NULL AND sessionId IS NOT NULL GROUP BY 1, 2"""

SESSION_LENGTH_DISTRIBUTION_SQL = f"""{_M}, sessions AS (
  SELECT count(*) FILTER (WHERE page = 'NextSong') AS plays,
         date_diff('second', min({_START}), max({_START})) AS seconds
  FROM staged_events WHERE userId IS NOT NULL AND sessionId IS NOT NULL GROUP BY userId, sessionId)
SELECT plays - plays % 5 AS plays_from, seconds // 900 * 15 AS minutes_from, count(*) AS sessions
FROM sessions GROUP BY 1, 2"""

USER_ACTIVITY_SPAN_SQL = f"""{_M}
SELECT userId AS user_id, min({_START}) AS first_seen, max({_START}) AS last_seen, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays, count(DISTINCT CAST({_START} AS DATE)) AS active_days
FROM staged_events WHERE userId IS NOT NULL AND userId <> '' GROUP BY 1"""

USER_LEVEL_CHANGES_SQL = f"""{_M}
SELECT user_id, changed_at, from_level, to_level FROM (
  SELECT userId AS user_id, {_START} AS changed_at, level AS to_level,
         lag(level) OVER (PARTITION BY userId ORDER BY CAST(ts AS BIGINT), level) AS from_level
  FROM staged_events WHERE userId IS NOT NULL AND userId <> '' AND level IS NOT NULL)
WHERE from_level IS NOT NULL AND from_level <> to_level"""

ARTIST_CATALOG_SUMMARY_SQL = f"""{_M}
SELECT artist_id, count(*) AS catalog_rows, count(DISTINCT song_id) AS songs,
       list_sort(list(DISTINCT artist_name) FILTER (WHERE artist_name IS NOT NULL)) AS names,
       min(year) FILTER (WHERE year <> 0) AS min_year, max(year) FILTER (WHERE year <> 0) AS max_year
FROM staged_songs GROUP BY 1"""

DUPLICATE_LOG_RECORDS_SQL = """
SELECT line, count(*) AS copies, count(DISTINCT file_key) AS files FROM log_lines
WHERE line <> '' AND starts_with(file_key, 'app-logs/') GROUP BY line HAVING count(*) > 1"""

DUPLICATE_CATALOG_KEYS_SQL = f"""{_M}
SELECT song_id, count(*) AS rows, count(DISTINCT duration) AS durations, count(DISTINCT title) AS titles
FROM staged_songs GROUP BY 1 HAVING count(*) > 1"""

ARTIST_NAME_VARIANTS_SQL = f"""{_M}
SELECT artist_id, list_sort(list(DISTINCT artist_name) FILTER (WHERE artist_name IS NOT NULL)) AS names,
       count(*) AS rows
FROM staged_songs GROUP BY 1 HAVING count(DISTINCT artist_name) >= 2"""

LATE_ARRIVALS_SQL = f"""{_M}
SELECT file_date, count(*) AS events, count(*) FILTER (WHERE d < file_date) AS late_events,
       CAST(coalesce(max(file_date - d) FILTER (WHERE d < file_date), 0) AS INT) AS max_days_late
FROM (SELECT {_KEYDATE} AS file_date, CAST({_START} AS DATE) AS d FROM staged_events) GROUP BY 1"""

DISTINCT_USER_IDS_PER_FILE_SQL = f"{_M}\nSELECT DISTINCT file_key, userId AS user_id FROM staged_events"

_PLAYS = "(SELECT * FROM staged_events WHERE page = 'NextSong' AND userId IS NOT NULL)"
_MATCH = "s.artist_name = p.artist AND s.title = p.song AND s.duration = TRY_CAST(p.length AS DOUBLE)"

CATALOG_MATCH_RATE_SQL = f"""{_M}
SELECT CAST({_START} AS DATE) AS play_date, count(*) AS plays, count(*) FILTER (WHERE m) AS matched,
       CAST(count(*) FILTER (WHERE m) AS DOUBLE) / count(*) AS match_rate
FROM (SELECT p.*, EXISTS (SELECT 1 FROM staged_songs s WHERE {_MATCH}) AS m FROM {_PLAYS} p) GROUP BY 1"""

_UNMATCHED = f"(SELECT p.* FROM {_PLAYS} p WHERE NOT EXISTS (SELECT 1 FROM staged_songs s WHERE {_MATCH}))"

TOP_UNMATCHED_SONGS_SQL = f"""{_M}
SELECT CAST(row_number() OVER (ORDER BY plays DESC, artist, song) AS INT) AS rank, artist, song, plays
FROM (SELECT artist, song, count(*) AS plays FROM {_UNMATCHED}
      WHERE artist IS NOT NULL AND song IS NOT NULL GROUP BY 1, 2)
ORDER BY plays DESC, artist, song LIMIT 100"""

_FOLD = "lower(trim(nfc_normalize({x}), ' \t\n\r\x0b\x0c'))"

MATCH_NEAR_MISSES_SQL = f"""{_M},
um AS (SELECT artist, song, TRY_CAST(length AS DOUBLE) AS length, count(*) AS events FROM {_UNMATCHED}
       WHERE artist IS NOT NULL AND song IS NOT NULL AND TRY_CAST(length AS DOUBLE) IS NOT NULL GROUP BY 1, 2, 3)
SELECT artist, song, length, 'text' AS kind, events FROM um
WHERE EXISTS (SELECT 1 FROM staged_songs s WHERE {_FOLD.format(x='s.artist_name')} = {_FOLD.format(x='um.artist')}
              AND {_FOLD.format(x='s.title')} = {_FOLD.format(x='um.song')} AND s.duration = um.length)
UNION ALL
SELECT artist, song, length, 'length' AS kind, events FROM um
WHERE EXISTS (SELECT 1 FROM staged_songs s WHERE s.artist_name = um.artist AND s.title = um.song
              AND abs(CAST(s.duration AS DECIMAL(24,8)) - CAST(um.length AS DECIMAL(24,8))) <= 0.05)"""

_DISTINCT_PLAYS = f"""(SELECT DISTINCT artist, auth, firstName, gender, itemInSession, lastName, length, level,
   location, method, page, registration, sessionId, song, status, ts, userAgent, userId FROM {_PLAYS})"""

TRUE_PLAY_COUNTS_SQL = f"""{_M}
SELECT song_id, count(*) AS plays FROM (
  SELECT DISTINCT p.*, s.song_id FROM {_DISTINCT_PLAYS} p JOIN staged_songs s ON {_MATCH}) GROUP BY 1"""

TOP_SONGS_BY_PLAYS_SQL = f"""{_M}
SELECT CAST(row_number() OVER (ORDER BY plays DESC, song_id) AS INT) AS rank, song_id, plays FROM (
  SELECT song_id, count(*) AS plays FROM (
    SELECT DISTINCT p.*, s.song_id FROM {_DISTINCT_PLAYS} p JOIN staged_songs s ON {_MATCH}) GROUP BY 1)
ORDER BY plays DESC, song_id LIMIT 100"""

TOP_ARTISTS_BY_PLAYS_SQL = f"""{_M}
SELECT CAST(row_number() OVER (ORDER BY plays DESC, artist_id) AS INT) AS rank, artist_id, plays FROM (
  SELECT artist_id, count(*) AS plays FROM (
    SELECT DISTINCT p.*, s.artist_id FROM {_DISTINCT_PLAYS} p JOIN staged_songs s ON {_MATCH}) GROUP BY 1)
ORDER BY plays DESC, artist_id LIMIT 20"""

TOP_LISTENERS_SQL = f"""{_M}
SELECT CAST(row_number() OVER (ORDER BY plays DESC, user_id) AS INT) AS rank, user_id, plays FROM (
  SELECT userId AS user_id, count(*) AS plays FROM {_DISTINCT_PLAYS} p
  WHERE userId <> '' AND EXISTS (SELECT 1 FROM staged_songs s WHERE {_MATCH}) GROUP BY 1)
ORDER BY plays DESC, user_id LIMIT 20"""

SONGS_NEVER_PLAYED_SQL = f"""{_M}
SELECT DISTINCT song_id FROM staged_songs WHERE song_id IS NOT NULL
  AND song_id NOT IN (SELECT song_id FROM fact_rows)"""

USERS_LATEST_CTE = f"""users_latest AS (
  SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level, location,
         {_START} AS updated_at
  FROM (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY CAST(ts AS BIGINT) DESC NULLS LAST,
          level DESC NULLS LAST, firstName DESC NULLS LAST, lastName DESC NULLS LAST,
          gender DESC NULLS LAST, location DESC NULLS LAST) AS rn
        FROM staged_events WHERE userId IS NOT NULL AND userId <> '') WHERE rn = 1)"""

_RANKED_SONGS = """(SELECT s.*, o.key IS NOT NULL AS listed, o.last_modified AS lm FROM staged_songs s
   LEFT JOIN object_listing o ON o.key = s.file_key)"""
_RECENCY = "listed DESC, lm DESC NULLS LAST, file_key DESC, line_no DESC"

SONGS_LATEST_CTE = f"""songs_latest AS (
  SELECT song_id, title, artist_id, year, duration, file_key AS source_key FROM (
    SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY {_RECENCY}) AS rn FROM {_RANKED_SONGS})
  WHERE rn = 1)"""

ARTISTS_LATEST_CTE = f"""artists_latest AS (
  SELECT a.artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
         artist_longitude AS longitude, file_key AS source_key, n.songs FROM (
    SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY {_RECENCY}) AS rn FROM {_RANKED_SONGS}) a
  JOIN (SELECT artist_id, count(DISTINCT song_id) AS songs FROM staged_songs GROUP BY 1) n
    ON n.artist_id = a.artist_id
  WHERE rn = 1)"""

MERGE_USERS_LATEST_SQL = f"{_M}, {USERS_LATEST_CTE}\nSELECT * FROM users_latest"
MERGE_SONG_DIMENSION_SQL = f"{_M}, {SONGS_LATEST_CTE}\nSELECT * FROM songs_latest"
MERGE_ARTIST_DIMENSION_SQL = f"{_M}, {ARTISTS_LATEST_CTE}\nSELECT * FROM artists_latest"

SONGPLAY_ENRICHED_SQL = f"""{_M}, {USERS_LATEST_CTE}, {SONGS_LATEST_CTE}, {ARTISTS_LATEST_CTE}
SELECT sp.*, u.first_name, u.last_name, s.title, s.year, a.name AS artist_name,
       CAST(hour(sp.start_time) AS INT) AS hour, CAST(dayofweek(sp.start_time) AS INT) AS weekday
FROM songplay sp LEFT JOIN users_latest u ON u.user_id = sp.user_id
LEFT JOIN songs_latest s ON s.song_id = sp.song_id
LEFT JOIN artists_latest a ON a.artist_id = sp.artist_id"""

STREAM_HOURLY_PLAYS_SQL = f"""{_M}
SELECT date_trunc('hour', start_time) AS window_start,
       date_trunc('hour', start_time) + INTERVAL 1 HOUR AS window_end, count(*) AS plays
FROM fact_rows GROUP BY 1, 2"""

LISTENER_RETENTION_WEEKLY_SQL = f"""{_M},
uw AS (SELECT DISTINCT user_id, CAST(date_trunc('week', start_time) AS DATE) AS week
       FROM fact_rows WHERE user_id <> ''),
first AS (SELECT user_id, min(week) AS cohort_week FROM uw GROUP BY 1)
SELECT cohort_week, CAST((uw.week - first.cohort_week) // 7 AS INT) AS weeks_since, count(*) AS listeners
FROM uw JOIN first USING (user_id) GROUP BY 1, 2"""
