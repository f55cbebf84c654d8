import contextlib
import datetime as dt
import io

from golden import event_rows, lines_df, song_rows

from encore.operators import model, reports
from encore.sources import jsonload


def _staged(spark):
    events = jsonload.stage_events(lines_df(spark, event_rows()))
    songs = jsonload.stage_songs(lines_df(spark, song_rows()))
    return events, songs


def test_fact_rows_ids_and_time_parts(spark):
    events, songs = _staged(spark)
    fact = model.build_songplay(events, songs)
    got = sorted((r.songplay_id, r.start_time, r.user_id, r.song_id) for r in fact.collect())
    t1 = dt.datetime(2018, 11, 2, 1, 25, 34)
    assert got == [
        (0, t1, "7", "SO1"),
        (1, t1, "8", "SO1"),
        (2, dt.datetime(2018, 11, 4), "7", "SO2"),
        (3, dt.datetime(2018, 12, 31), "", "SO3"),
        (4, dt.datetime(2018, 12, 31), "", "SO4"),
    ]
    parts = {r.start_time: (r.hour, r.day, r.week, r.month, r.year, r.weekday)
             for r in model.build_time(fact).collect()}
    assert parts[t1] == (1, 2, 44, 11, 2018, 5)
    assert parts[dt.datetime(2018, 11, 4)] == (0, 4, 44, 11, 2018, 0)
    assert parts[dt.datetime(2018, 12, 31)] == (0, 31, 1, 12, 2018, 1)


def test_play_report_is_inflated_by_the_joins(spark):
    events, songs = _staged(spark)
    fact = model.build_songplay(events, songs)
    rep = reports.song_play_report(fact, model.build_artist(songs), model.build_song(songs))
    assert [tuple(r) for r in rep.collect()] == [
        ("SO4", "Bo", "Rain", 2), ("SO3", "Bo", "Rain", 2),
        ("SO2", "Ada", "Dusk", 2), ("SO1", "Ada", "Dawn", 4)]


def test_play_report_equals_literal_join(spark):
    events, songs = _staged(spark)
    fact = model.build_songplay(events, songs)
    artist, song = model.build_artist(songs), model.build_song(songs).where("song_id <> 'SO2'")
    literal = (fact.join(artist, "artist_id").join(song, "song_id", "left")
               .groupBy("song_id", "name", "title").count())
    want = sorted((r.song_id, r.name, r.title, r["count"]) for r in literal.collect())
    got = sorted(tuple(r) for r in reports.song_play_report(fact, artist, song).collect())
    assert got == want
    assert ("SO2", "Ada", None, 2) in got


def test_table_counts(spark):
    events, songs = _staged(spark)
    fact = model.build_songplay(events, songs)
    row = reports.table_counts(fact, model.build_time(fact), model.build_artist(songs),
                               model.build_users(events), model.build_song(songs)).first()
    assert tuple(row) == (5, 5, 5, 8, 5)


def test_empty_inputs_give_zero_counts(spark):
    events, songs = _staged(spark)
    events, songs = events.limit(0), songs.limit(0)
    fact = model.build_songplay(events, songs)
    assert reports.song_play_report(fact, model.build_artist(songs),
                                    model.build_song(songs)).count() == 0
    row = reports.table_counts(fact, model.build_time(fact), model.build_artist(songs),
                               model.build_users(events), model.build_song(songs)).first()
    assert tuple(row) == (0, 0, 0, 0, 0)


def test_fact_plan_has_no_python_or_cartesian_product(spark):
    events, songs = _staged(spark)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        model.build_songplay(events, songs).explain()
    plan = buf.getvalue()
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan


def test_lengths_are_decimal_text_only(spark):
    from pyspark.sql import functions as F

    from encore.operators.model import length_number
    texts = ["200.5", "200.5f", "NaN", "Infinity", "0x1p3", "1e2", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(length_number(F.col("t"))).collect()] == [
        200.5, None, None, None, None, 100.0, None, None]
