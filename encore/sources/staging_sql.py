"""DuckDB SQL stating the staging rules independently of Spark, for tests.

The CTEs read the raw tables ``log_lines`` and ``song_lines`` and produce ``staged_events``
(18 text columns plus file_key and line_no) and ``staged_songs`` (10 typed columns plus
file_key and line_no) by the same acceptance, conversion and NULL rules as the Spark loads.
"""

EVENT_KEYS = ["artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length",
              "level", "location", "method", "page", "registration", "sessionId", "song",
              "status", "ts", "userAgent", "userId"]


def _obj(table: str, prefix: str) -> str:
    return (f"SELECT file_key, line_no, line, "
            f"CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS ok "
            f"FROM {table} WHERE line <> '' AND starts_with(file_key, '{prefix}')")


def _txt(key: str) -> str:
    return f"""CASE WHEN ok THEN json_extract_string(line, '$."{key}"') END"""


STAGED_EVENTS_CTE = (
    "ev_lines AS (" + _obj("log_lines", "app-logs/") + "),\n"
    "staged_events AS (SELECT file_key, line_no, "
    + ", ".join(f'{_txt(k)} AS "{k}"' for k in EVENT_KEYS)
    + " FROM ev_lines WHERE ok AND " + _txt("ts") + " IS NOT NULL)")

_DEC = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _typed(key: str, kind: str) -> tuple[str, str]:
    """(value expression, is-bad expression) of a typed catalog column."""
    t = f"""CASE WHEN ok THEN json_type(line, '$."{key}"') END"""
    s = _txt(key)
    if kind == "double":
        val = (f"CASE WHEN {t} IN ('DOUBLE','BIGINT','UBIGINT','HUGEINT') THEN TRY_CAST({s} AS DOUBLE) "
               f"WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '{_DEC}') THEN TRY_CAST({s} AS DOUBLE) END")
    else:
        val = (f"CASE WHEN {t} IN ('BIGINT','UBIGINT','HUGEINT') THEN TRY_CAST({s} AS INTEGER) "
               f"WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '[0-9]+') THEN TRY_CAST({s} AS INTEGER) END")
    bad = f"({t} IS NOT NULL AND {t} <> 'NULL' AND ({val}) IS NULL)"
    return val, bad


def staged_songs_cte(keys: dict[str, str] | None = None) -> str:
    """Catalog staging CTE; ``keys`` maps a column to the JSON key it reads (default: same)."""
    k = {c: c for c in ["artist_id", "artist_latitude", "artist_location", "artist_longitude",
                        "artist_name", "duration", "num_songs", "song_id", "title", "year"]}
    k.update(keys or {})
    typed = {"artist_latitude": "double", "artist_longitude": "double", "duration": "double",
             "num_songs": "int", "year": "int"}
    cols, bads = [], []
    for c in k:
        if c in typed:
            v, b = _typed(k[c], typed[c])
            cols.append(f"{v} AS {c}")
            bads.append(b)
        else:
            cols.append(f"{_txt(k[c])} AS {c}")
    return ("song_src AS (" + _obj("song_lines", "song-catalog/") + "),\n"
            "staged_songs AS (SELECT file_key, line_no, " + ", ".join(cols)
            + " FROM song_src WHERE ok AND " + _txt(k["artist_id"]) + " IS NOT NULL AND "
            + _txt(k["song_id"]) + " IS NOT NULL AND NOT (" + " OR ".join(bads) + "))")


STAGED_SONGS_CTE = staged_songs_cte()

SONG_COLUMNS_SQL = ("artist_id, artist_latitude, artist_location, artist_longitude, artist_name, "
                    "duration, num_songs, song_id, title, year")

STAGE_SONGS_SQL = f"WITH {STAGED_SONGS_CTE}\nSELECT {SONG_COLUMNS_SQL} FROM staged_songs"

LOAD_JSON_MAPPED_LEGACY_SQL = (
    "WITH " + staged_songs_cte({"artist_longitude": "artist_longitud"})
    + f"\nSELECT {SONG_COLUMNS_SQL} FROM staged_songs")

READ_RAW_LINES_SQL = ("SELECT file_key AS filename, line_no, line AS raw_line FROM log_lines "
                      "WHERE starts_with(file_key, 'app-logs/')")

FILE_MANIFEST_APP_LOGS_SQL = (
    "SELECT bucket, key, CAST(round_even(CAST(size_bytes AS DECIMAL(38,6)) * 0.000001, 3) AS DOUBLE)"
    " AS size_mb FROM object_listing WHERE starts_with(key, 'app-logs/')")

DATASET_SIZE_SUMMARY_SQL = """
SELECT bucket, CASE WHEN strpos(key, '/') > 0 THEN substr(key, 1, strpos(key, '/')) ELSE key END AS prefix,
       count(*) AS objects, count(*) FILTER (WHERE size_bytes = 0) AS empty_objects,
       CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
       CAST(round_even(CAST(sum(size_bytes) AS DECIMAL(38,6)) * 0.000001, 3) AS DOUBLE) AS total_mb,
       max(last_modified) AS newest
FROM object_listing GROUP BY ALL"""

LISTING_LOAD_GAPS_SQL = """
WITH listed AS (SELECT key, size_bytes FROM object_listing
                WHERE starts_with(key, 'app-logs/') OR starts_with(key, 'song-catalog/')),
loaded AS (SELECT file_key, count(*) AS lines, CAST(sum(octet_length(encode(line)) + 1) AS BIGINT) AS line_bytes
           FROM (SELECT file_key, line FROM log_lines UNION ALL SELECT file_key, line FROM song_lines)
           GROUP BY file_key)
SELECT coalesce(l.key, d.file_key) AS key, l.key IS NOT NULL AS listed,
       CAST(coalesce(d.lines, 0) AS BIGINT) AS lines, CAST(coalesce(d.line_bytes, 0) AS BIGINT) AS line_bytes,
       CAST(l.size_bytes AS BIGINT) AS size_bytes,
       coalesce(coalesce(d.line_bytes, 0) = l.size_bytes, false) AS size_matches
FROM listed l FULL OUTER JOIN loaded d ON l.key = d.file_key"""
