"""A small hand-checked catalog and event log (all values made up for the tests)."""

import json

from pyspark.sql import functions as F

SONGS = [
    # song_id, artist_id, artist_name, title, duration
    ("SO1", "AR1", "Ada", "Dawn", 200.5),
    ("SO2", "AR1", "Ada", "Dusk", 180.25),
    ("SO3", "AR2", "Bo", "Rain", 99.0),
    ("SO4", "AR2", "Bo", "Rain", 99.0),
    ("SO5", "AR3", "Cy", "Idle", 60.0),
]

EVENTS = [
    # ts, userId, level, page, artist, song, length (raw JSON text)
    ("1541121934796", '"7"', "free", "NextSong", "Ada", "Dawn", "200.5"),
    ("1541121934001", '"8"', "paid", "NextSong", "Ada", "Dawn", "200.50"),
    ("1541289600000", '"7"', "paid", "NextSong", "Ada", "Dusk", "180.25"),
    ("1546214400000", '""', "free", "NextSong", "Bo", "Rain", "99"),
    ("1546214401000", "null", "free", "NextSong", "Ada", "Dawn", "200.5"),
    ("1546214402000", '"8"', "paid", "Home", "Ada", "Dawn", "200.5"),
    ("1546214403000", '"8"', "paid", "NextSong", "Ada", "dawn", "200.5"),
    ("1546214404000", '"8"', "paid", "NextSong", "Ada", "Dawn", "200.51"),
    ("1546214405000", '"8"', "paid", "NextSong", None, None, None),
]


def song_line(song_id, artist_id, name, title, duration):
    return json.dumps({"num_songs": 1, "artist_id": artist_id, "artist_latitude": None,
                       "artist_location": None, "artist_longitude": None, "artist_name": name,
                       "song_id": song_id, "title": title, "duration": duration, "year": 0})


def event_line(ts, uid, level, page, artist, song, length):
    def s(v):
        return "null" if v is None else json.dumps(v)
    return ('{"artist":%s,"auth":"Logged In","firstName":"Kim","gender":"F","itemInSession":0,'
            '"lastName":"Lee","length":%s,"level":%s,"location":"Oslo","method":"PUT","page":%s,'
            '"registration":1540000000000,"sessionId":12,"song":%s,"status":200,"ts":%s,'
            '"userAgent":"agent/1","userId":%s}') % (
        s(artist), "null" if length is None else length, s(level), s(page), s(song), ts, uid)


def song_rows():
    return [(f"song-catalog/A/{i}.json", song_line(*r)) for i, r in enumerate(SONGS)]


def event_rows():
    return [("app-logs/2018/11/02/events-000.json", event_line(*r)) for r in EVENTS]


def lines_df(spark, rows):
    """A raw-lines frame from (file_key, line) pairs, numbered per file."""
    out, counters = [], {}
    for key, line in rows:
        counters[key] = counters.get(key, 0) + 1
        out.append((key, counters[key], line))
    return spark.createDataFrame(out, "file_key string, line_no int, line string")


def counted(df):
    """``df``, and a counter of how often its rows have been read."""
    reads = df.sparkSession.sparkContext.accumulator(0)

    def read() -> bool:
        reads.add(1)
        return True
    return df.where(F.udf(read, "boolean").asNondeterministic()()), reads
