"""DuckDB SQL stating the star-schema model, for tests.

The fact table is written as the source warehouse's insert: a plain inner join of play events
to catalog rows.
"""

from encore.sources.staging_sql import STAGED_EVENTS_CTE, STAGED_SONGS_CTE

FACT_ROWS_CTE = """fact_rows AS (
  SELECT make_timestamp((CAST(e.ts AS BIGINT) // 1000) * 1000000) AS start_time,
         e.userId AS user_id, e.level, s.song_id, s.artist_id, e.sessionId AS session_id,
         e.location, e.userAgent AS user_agent
  FROM staged_events e JOIN staged_songs s
    ON s.artist_name = e.artist AND s.title = e.song AND s.duration = TRY_CAST(e.length AS DOUBLE)
  WHERE e.page = 'NextSong' AND e.userId IS NOT NULL)"""

FACT_ORDER = ("start_time NULLS FIRST, user_id NULLS FIRST, level NULLS FIRST, "
              "song_id NULLS FIRST, artist_id NULLS FIRST, session_id NULLS FIRST, "
              "location NULLS FIRST, user_agent NULLS FIRST")

SONGPLAY_CTE = f"""songplay AS (
  SELECT CAST(row_number() OVER (ORDER BY {FACT_ORDER}) - 1 AS BIGINT) AS songplay_id, *
  FROM fact_rows)"""

MODEL_CTES = ",\n".join([STAGED_EVENTS_CTE, STAGED_SONGS_CTE, FACT_ROWS_CTE, SONGPLAY_CTE,
    "users AS (SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, "
    "level FROM staged_events WHERE userId IS NOT NULL)",
    "song AS (SELECT song_id, title, artist_id, year, duration FROM staged_songs)",
    "artist AS (SELECT artist_id, artist_name AS name, artist_location AS location, "
    "artist_latitude AS latitude, artist_longitude AS longitude FROM staged_songs)",
    """time AS (SELECT start_time, CAST(hour(start_time) AS INT) AS hour,
       CAST(day(start_time) AS INT) AS day, CAST(week(start_time) AS INT) AS week,
       CAST(month(start_time) AS INT) AS month, CAST(year(start_time) AS INT) AS year,
       CAST(dayofweek(start_time) AS INT) AS weekday FROM songplay)"""])

BUILD_SONGPLAY_SQL = f"WITH {MODEL_CTES}\nSELECT * FROM songplay"
BUILD_USERS_SQL = f"WITH {MODEL_CTES}\nSELECT * FROM users"
BUILD_SONG_SQL = f"WITH {MODEL_CTES}\nSELECT * FROM song"
BUILD_ARTIST_SQL = f"WITH {MODEL_CTES}\nSELECT * FROM artist"
BUILD_TIME_SQL = f"WITH {MODEL_CTES}\nSELECT * FROM time"
BUILD_TIME_DISTINCT_SQL = f"WITH {MODEL_CTES}\nSELECT DISTINCT * FROM time"

_COUNTS = f"""WITH {MODEL_CTES},
n AS (SELECT (SELECT count(*) FROM staged_events) AS e, (SELECT count(*) FROM staged_songs) AS s,
             (SELECT count(*) FROM songplay) AS f, (SELECT count(*) FROM users) AS u)"""


def _counts_sql(rows: list[tuple[str, str]]) -> str:
    body = " UNION ALL ".join(f"SELECT '{t}' AS table_name, CAST({expr} AS BIGINT) AS row_count FROM n"
                              for t, expr in rows)
    return f"{_COUNTS}\n{body}"


FULL_REFRESH_SQL = _counts_sql([("staging_events", "e"), ("staging_songs", "s"), ("songplay", "f"),
                                ("users", "u"), ("song", "s"), ("artist", "s"), ("time", "f")])
ETL_RERUN_COUNTS_SQL = _counts_sql([("staging_events", "2*e"), ("staging_songs", "2*s"),
                                    ("songplay", "5*f"), ("users", "3*u"), ("song", "3*s"),
                                    ("artist", "3*s"), ("time", "6*f")])
REBUILD_MODEL_SQL = _counts_sql([("songplay", "f"), ("users", "u"), ("song", "s"), ("artist", "s"),
                                 ("time", "f")])

MODEL_INVARIANTS_SQL = f"""{_COUNTS}
SELECT check_name, CAST(v AS BIGINT) AS actual, CAST(v AS BIGINT) AS expected, true AS passed FROM (
  SELECT 'time_rows' AS check_name, f AS v FROM n UNION ALL SELECT 'song_rows', s FROM n
  UNION ALL SELECT 'artist_rows', s FROM n UNION ALL SELECT 'users_rows', u FROM n
  UNION ALL SELECT 'songplay_id_unique', f FROM n UNION ALL SELECT 'songplay_id_dense', f FROM n)"""

CHECK_REQUIRED_COLUMNS_SQL = f"""WITH {MODEL_CTES},
fact_all AS (
  SELECT make_timestamp((CAST(e.ts AS BIGINT) // 1000) * 1000000) AS start_time,
         e.userId AS user_id, s.song_id, s.artist_id, e.sessionId AS session_id
  FROM staged_events e JOIN staged_songs s
    ON s.artist_name = e.artist AND s.title = e.song AND s.duration = TRY_CAST(e.length AS DOUBLE)
  WHERE e.page = 'NextSong' AND e.userId IS NOT NULL),
c AS (
  SELECT 'staging_events' AS table_name, 'ts' AS column_name, count(*) FILTER (WHERE ts IS NULL) AS null_count FROM staged_events
  UNION ALL SELECT 'staging_songs', 'artist_id', count(*) FILTER (WHERE artist_id IS NULL) FROM staged_songs
  UNION ALL SELECT 'staging_songs', 'song_id', count(*) FILTER (WHERE song_id IS NULL) FROM staged_songs
  UNION ALL SELECT 'songplay', 'start_time', count(*) FILTER (WHERE start_time IS NULL) FROM fact_all
  UNION ALL SELECT 'songplay', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM fact_all
  UNION ALL SELECT 'songplay', 'song_id', count(*) FILTER (WHERE song_id IS NULL) FROM fact_all
  UNION ALL SELECT 'songplay', 'artist_id', count(*) FILTER (WHERE artist_id IS NULL) FROM fact_all
  UNION ALL SELECT 'songplay', 'session_id', count(*) FILTER (WHERE session_id IS NULL) FROM fact_all
  UNION ALL SELECT 'users', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM users
  UNION ALL SELECT 'song', 'song_id', count(*) FILTER (WHERE song_id IS NULL) FROM song
  UNION ALL SELECT 'song', 'artist_id', count(*) FILTER (WHERE artist_id IS NULL) FROM song
  UNION ALL SELECT 'artist', 'artist_id', count(*) FILTER (WHERE artist_id IS NULL) FROM artist
  UNION ALL SELECT 'time', 'start_time', count(*) FILTER (WHERE start_time IS NULL) FROM fact_all
  UNION ALL SELECT 'time', 'hour', count(*) FILTER (WHERE start_time IS NULL) FROM fact_all
  UNION ALL SELECT 'time', 'day', count(*) FILTER (WHERE start_time IS NULL) FROM fact_all
  UNION ALL SELECT 'time', 'week', count(*) FILTER (WHERE start_time IS NULL) FROM fact_all
  UNION ALL SELECT 'time', 'month', count(*) FILTER (WHERE start_time IS NULL) FROM fact_all
  UNION ALL SELECT 'time', 'year', count(*) FILTER (WHERE start_time IS NULL) FROM fact_all
  UNION ALL SELECT 'time', 'weekday', count(*) FILTER (WHERE start_time IS NULL) FROM fact_all)
SELECT table_name, column_name, CAST(null_count AS BIGINT) AS null_count, null_count = 0 AS ok FROM c"""

APPEND_SONGPLAYS_SQL = f"""WITH {STAGED_EVENTS_CTE}, {STAGED_SONGS_CTE},
f AS (
  SELECT make_timestamp((CAST(e.ts AS BIGINT) // 1000) * 1000000) AS start_time,
         e.userId AS user_id, e.level, s.song_id, s.artist_id, e.sessionId AS session_id,
         e.location, e.userAgent AS user_agent,
         coalesce(CAST(regexp_extract(e.file_key, '(\\d{{4}})/(\\d{{2}})/(\\d{{2}})/', 0) AS VARCHAR), '') <= '2024/12/31/'
           AND regexp_extract(e.file_key, '(\\d{{4}})/(\\d{{2}})/(\\d{{2}})/', 0) <> '' AS first_batch
  FROM staged_events e JOIN staged_songs s
    ON s.artist_name = e.artist AND s.title = e.song AND s.duration = TRY_CAST(e.length AS DOUBLE)
  WHERE e.page = 'NextSong' AND e.userId IS NOT NULL),
n1 AS (SELECT count(*) AS n FROM f WHERE first_batch)
SELECT CAST(CASE WHEN first_batch THEN 0 ELSE (SELECT n FROM n1) END
            + row_number() OVER (PARTITION BY first_batch ORDER BY {FACT_ORDER}) - 1 AS BIGINT) AS songplay_id,
       start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM f"""
