"""Table specifications of the star schema and its staging layer.

Each spec carries the declared Spark schema, the columns that must never be NULL, the layer
(staging or model) and the physical layout the table is stored with: a sort key, and for the
staging tables a distribution key used for bucketing.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

STAGING = "staging"
MODEL = "model"

# Staging column order of the event log, as the load mapping fills it.
EVENT_COLUMNS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length",
    "level", "location", "method", "page", "registration", "sessionId", "song",
    "status", "ts", "userAgent", "userId",
]

# Staging column order of the song catalog, with the type each column is stored as.
SONG_COLUMNS = [
    ("artist_id", T.StringType()),
    ("artist_latitude", T.DoubleType()),
    ("artist_location", T.StringType()),
    ("artist_longitude", T.DoubleType()),
    ("artist_name", T.StringType()),
    ("duration", T.DoubleType()),
    ("num_songs", T.IntegerType()),
    ("song_id", T.StringType()),
    ("title", T.StringType()),
    ("year", T.IntegerType()),
]

# Columns whose values sources write as numbers with a fraction. Others may hold some, too, but are then
# slower to read.
FRACTION_COLUMNS = ("length", "registration", "artist_latitude", "artist_longitude", "duration")


def _struct(cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    required: tuple[str, ...]
    layer: str
    sort_key: str
    dist_key: str | None = None
    columns: tuple[str, ...] = field(default=())

    @property
    def column_names(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def insert_columns(self) -> list[str]:
        """Columns an insert fills; a generated key is left to the writer."""
        return [c for c in self.column_names if c != "songplay_id"]

    def ddl(self) -> str:
        parts = []
        for f in self.schema.fields:
            nn = " NOT NULL" if f.name in self.required else ""
            parts.append(f"`{f.name}` {f.dataType.simpleString()}{nn}")
        return ", ".join(parts)


STAGING_EVENTS = TableSpec(
    "staging_events", _struct([(c, T.StringType()) for c in EVENT_COLUMNS]),
    ("ts",), STAGING, sort_key="ts", dist_key="ts")

STAGING_SONGS = TableSpec(
    "staging_songs", _struct(SONG_COLUMNS),
    ("artist_id", "song_id"), STAGING, sort_key="artist_id", dist_key="artist_id")

SONGPLAY = TableSpec(
    "songplay", _struct([
        ("songplay_id", T.LongType()), ("start_time", T.TimestampNTZType()),
        ("user_id", T.StringType()), ("level", T.StringType()), ("song_id", T.StringType()),
        ("artist_id", T.StringType()), ("session_id", T.StringType()),
        ("location", T.StringType()), ("user_agent", T.StringType())]),
    ("start_time", "user_id", "song_id", "artist_id", "session_id"), MODEL,
    sort_key="songplay_id")

USERS = TableSpec(
    "users", _struct([
        ("user_id", T.StringType()), ("first_name", T.StringType()),
        ("last_name", T.StringType()), ("gender", T.StringType()), ("level", T.StringType())]),
    ("user_id",), MODEL, sort_key="user_id")

SONG = TableSpec(
    "song", _struct([
        ("song_id", T.StringType()), ("title", T.StringType()), ("artist_id", T.StringType()),
        ("year", T.IntegerType()), ("duration", T.DoubleType())]),
    ("song_id", "artist_id"), MODEL, sort_key="song_id")

ARTIST = TableSpec(
    "artist", _struct([
        ("artist_id", T.StringType()), ("name", T.StringType()), ("location", T.StringType()),
        ("latitude", T.DoubleType()), ("longitude", T.DoubleType())]),
    ("artist_id",), MODEL, sort_key="artist_id")

TIME = TableSpec(
    "time", _struct([
        ("start_time", T.TimestampNTZType()), ("hour", T.IntegerType()),
        ("day", T.IntegerType()), ("week", T.IntegerType()), ("month", T.IntegerType()),
        ("year", T.IntegerType()), ("weekday", T.IntegerType())]),
    ("start_time", "hour", "day", "week", "month", "year", "weekday"), MODEL,
    sort_key="start_time")

# All seven tables, in the order they are created and loaded.
ALL_TABLES = [STAGING_EVENTS, STAGING_SONGS, SONGPLAY, USERS, SONG, ARTIST, TIME]
MODEL_TABLES = [t for t in ALL_TABLES if t.layer == MODEL]
BY_NAME = {t.name: t for t in ALL_TABLES}

# Rejected-record log of both loads.
LOAD_ERRORS = T.StructType([
    T.StructField("starttime", T.TimestampNTZType()),
    T.StructField("filename", T.StringType()),
    T.StructField("colname", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("raw_line", T.StringType()),
    T.StructField("raw_field_value", T.StringType()),
    T.StructField("err_code", T.IntegerType()),
    T.StructField("err_reason", T.StringType()),
])

# Error codes of the load-error log.
ERR_MALFORMED = 1
ERR_BAD_VALUE = 2
ERR_MISSING_REQUIRED = 3

# Raw landing tables: one row per line of each object.
RAW_LINES = T.StructType([
    T.StructField("file_key", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])
