import pytest
from golden import event_line, lines_df, song_line

from encore.operators import model
from encore.schemas import STAGING_EVENTS, STAGING_SONGS
from encore.sources import jsonload

GOOD_EVENT = event_line("1541121934796", '"7"', "free", "NextSong", "Ada", "Dawn", "200.5")
GOOD_SONG = song_line("SO1", "AR1", "Ada", "Dawn", 200.5)


def rejects(spark, rows, spec):
    return sorted((r.err_code, r.colname, r.position, r.raw_field_value)
                  for r in jsonload.load_rejects(lines_df(spark, rows), spec).collect())


def test_blank_line_skipped_extra_key_ignored(spark):
    rows = [("app-logs/a.json", GOOD_EVENT), ("app-logs/a.json", ""),
            ("app-logs/a.json", GOOD_EVENT[:-1] + ',"extra":{"x":[1,2]}}')]
    staged = jsonload.stage_events(lines_df(spark, rows)).collect()
    assert len(staged) == 2
    assert rejects(spark, rows, STAGING_EVENTS) == []


def test_malformed_lines_are_code_1(spark):
    # made-up damaged lines: truncated, wrapped in an array, two objects, trailing bracket
    rows = [("app-logs/a.json", GOOD_EVENT[:40]), ("app-logs/a.json", "[" + GOOD_EVENT + "]"),
            ("app-logs/a.json", GOOD_EVENT + GOOD_EVENT), ("app-logs/a.json", GOOD_EVENT + "]"),
            ("app-logs/a.json", '"text"')]
    assert rejects(spark, rows, STAGING_EVENTS) == [(1, None, None, None)] * 5
    assert jsonload.stage_events(lines_df(spark, rows), quarantine=True).count() == 0


def test_missing_ts_is_code_3_and_fails_without_quarantine(spark):
    # made-up events without a usable ts
    rows = [("app-logs/a.json", '{"ts":null,"userId":"1"}'), ("app-logs/a.json", '{"userId":"1"}'),
            ("app-logs/a.json", GOOD_EVENT)]
    assert rejects(spark, rows, STAGING_EVENTS) == [(3, "ts", 16, None)] * 2
    assert jsonload.stage_events(lines_df(spark, rows), quarantine=True).count() == 1
    with pytest.raises(Exception, match="rejected a record"):
        jsonload.stage_events(lines_df(spark, rows)).collect()


def test_event_values_as_text_and_case_sensitive_keys(spark):
    line = ('{"ts":1541121934796,"userid":"9","length":"n/a","itemInSession":3,'
            '"registration":1540000000000.0,"song":"caf\\u00e9 \\"x\\"","userAgent":""}')
    r = jsonload.stage_events(lines_df(spark, [("app-logs/a.json", line)])).first()
    assert r.userId is None and r.ts == "1541121934796" and r.itemInSession == "3"
    assert r.length == "n/a" and float(r.registration) == 1540000000000.0
    assert r.song == 'café "x"' and r.userAgent == ""


def test_song_typed_values(spark):
    # made-up catalog records with bad typed values, a missing id and a key in another case
    base = {"artist_id": "AR1", "song_id": "SO1"}
    import json
    rows = [("song-catalog/a.json", json.dumps({**base, "year": "1998", "duration": "245.1"})),
            ("song-catalog/b.json", json.dumps({**base, "year": "abc"})),
            ("song-catalog/c.json", json.dumps({**base, "year": 5_000_000_000})),
            ("song-catalog/d.json", json.dumps({**base, "artist_latitude": ""})),
            ("song-catalog/e.json", json.dumps({"artist_id": "AR1", "title": "x"})),
            ("song-catalog/f.json", json.dumps({**base, "Artist_Name": "Ada"}))]
    staged = jsonload.stage_songs(lines_df(spark, rows), quarantine=True).collect()
    assert len(staged) == 2
    first = [r for r in staged if r.year is not None][0]
    assert first.year == 1998 and first.duration == 245.1
    assert [r for r in staged if r.year is None][0].artist_name is None
    assert rejects(spark, rows, STAGING_SONGS) == [
        (2, "artist_latitude", 2, ""), (2, "year", 10, "5000000000"), (2, "year", 10, "abc"),
        (3, "song_id", 8, None)]


def test_mapping_applied_literally_and_checked_first(spark):
    legacy = ["$['artist_id']", "$['artist_latitude']", "$['artist_location']",
              "$['artist_longitud']", "$['artist_name']", "$['duration']", "$['num_songs']",
              "$['song_id']", "$['title']", "$['year']"]
    import json
    line = json.dumps({"artist_id": "AR1", "song_id": "SO1", "artist_longitude": 5.0,
                       "artist_latitude": 1.5})
    df = jsonload.stage_songs(lines_df(spark, [("song-catalog/a.json", line)]), paths=legacy)
    r = df.first()
    assert r.artist_longitude is None and r.artist_latitude == 1.5
    with pytest.raises(ValueError, match="9 paths"):
        jsonload.stage_songs(lines_df(spark, [("song-catalog/a.json", line)]), paths=legacy[:9])


def test_bad_length_never_matches_and_bad_ts_fails_fact(spark):
    songs = jsonload.stage_songs(lines_df(spark, [("song-catalog/a.json", GOOD_SONG)]))
    na = event_line("1541121934796", '"7"', "free", "NextSong", "Ada", "Dawn", '"n/a"')
    ev = jsonload.stage_events(lines_df(spark, [("app-logs/a.json", na)]))
    assert model.build_songplay(ev, songs).count() == 0
    soon = event_line('"soon"', '"7"', "free", "NextSong", "Ada", "Dawn", "200.5")
    ev = jsonload.stage_events(lines_df(spark, [("app-logs/a.json", soon)]))
    with pytest.raises(Exception, match="not an integer"):
        model.build_songplay(ev, songs).collect()


def test_matched_play_without_session_fails_fact(spark):
    songs = jsonload.stage_songs(lines_df(spark, [("song-catalog/a.json", GOOD_SONG)]))
    no_session = GOOD_EVENT.replace('"sessionId":12,', "")
    ev = jsonload.stage_events(lines_df(spark, [("app-logs/a.json", no_session)]))
    with pytest.raises(Exception, match="NOT NULL violated in songplay"):
        model.build_songplay(ev, songs).collect()


def test_accepts_exactly_one_object_per_line(spark):
    # Made-up lines: broken on purpose, but for the last two.
    lines = ['{"page":"a","ts":1},{"page":"b","ts":2}]', '{"page":"a","ts":1},0] junk',
             '[{"page":"a","ts":1}]', '{"page":"a","ts":1} x', '{"page":"a","ts":1',
             '{"page":"first","ts":1,"page":"last"}', '{"page":"whole","ts":3}']
    df = lines_df(spark, [("other/2025/01/01/a.json", x) for x in lines])
    rows = jsonload.stage_events(df, quarantine=True).select("page").collect()
    assert sorted(r.page for r in rows) == ["last", "whole"]
