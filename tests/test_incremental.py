import datetime as dt

import pytest
from golden import event_line, lines_df, song_line
from pyspark.sql import functions as F

from encore.operators import dimensions
from encore.plans import incremental, pipeline
from encore.plans.warehouse import Warehouse, new_run_dir
from encore.sources import jsonload
from encore.sources.raw import key_date

LOAD_TIME = dt.datetime(2025, 1, 1)


def _log_rows():
    """Three days of made-up play events, each day's file ending in a made-up broken line."""
    rows = []
    for day in (1, 2, 3):
        key = f"app-logs/2024/12/0{day}/events-000.json"
        for i in range(3):
            rows.append((key, event_line(str(1733011200000 + day * 86_400_000 + i), f'"{i}"',
                                         "free" if i else "paid", "NextSong", "Ada", "Dawn", "200.5")))
        rows.append((key, "{broken"))
    return rows


def _bag(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest_resumes_after_a_stop_without_duplicates(spark):
    lines = lines_df(spark, _log_rows())
    ledger = incremental.FileLedger(spark, new_run_dir(spark, "test-ingest"))

    class Stop(Exception):
        pass

    def stop_after_first(i):
        if i == 0:
            raise Stop()

    with pytest.raises(Stop):
        incremental.ingest_new_log_files(ledger, lines, LOAD_TIME, key_date(F.col("file_key")),
                                         after_batch=stop_after_first)
    assert ledger.staged().count() == 3
    out = incremental.ingest_new_log_files(ledger, lines, LOAD_TIME, key_date(F.col("file_key")))
    assert _bag(out) == _bag(jsonload.stage_events(lines, quarantine=True))
    assert ledger.rejects().count() == 3
    keys = ["app-logs/2024/12/01/events-000.json", "app-logs/2024/12/09/empty.json", "app-logs/",
            "mappings/log_paths.json"]
    listing = spark.createDataFrame([(k,) for k in keys], "key string")
    again = incremental.ingest_new_log_files(ledger, lines, LOAD_TIME, listing=listing)
    assert again.count() == 9
    assert {r.file_key for r in ledger.loaded_files().collect()} == {
        *(k for k, _ in _log_rows()), keys[1]}


def test_reload_day_is_idempotent(spark):
    lines = lines_df(spark, _log_rows())
    staging = incremental.DayPartitionedStaging(Warehouse(spark, new_run_dir(spark, "test-reload")))
    staging.load_all(lines, LOAD_TIME)
    for _ in range(2):
        staging.reload_day(lines, dt.date(2024, 12, 2), LOAD_TIME)
    assert _bag(staging.staged()) == _bag(jsonload.stage_events(lines, quarantine=True))


def test_user_upserts_ignore_batch_order(spark):
    lines = lines_df(spark, _log_rows())
    events = jsonload.stage_events(lines, quarantine=True)
    one_pass = _bag(dimensions.users_latest(events))
    wh = Warehouse(spark, new_run_dir(spark, "test-upsert"))
    table = incremental.LatestTable(wh, "users_latest", "user_id")
    parts = incremental.split_by_date(lines, dt.date(2024, 12, 2))
    out = None
    for part in reversed(parts):
        out = incremental.upsert_users(table, jsonload.stage_events(part, quarantine=True))
    assert _bag(out) == one_pass


def test_etl_rerun_multiplies_counts(spark):
    songs = lines_df(spark, [("song-catalog/a.json", song_line("SO1", "AR1", "Ada", "Dawn", 200.5))])
    lines = lines_df(spark, _log_rows())
    wh = Warehouse(spark, new_run_dir(spark, "test-rerun"))
    first = {r.table_name: r.row_count
             for r in pipeline.full_refresh(wh, lines, songs, LOAD_TIME).collect()}
    second = {r.table_name: r.row_count
              for r in pipeline.run_etl(wh, lines, songs, LOAD_TIME).collect()}
    e, s, f, u = (first["staging_events"], first["staging_songs"], first["songplay"],
                  first["users"])
    assert second == {"staging_events": 2 * e, "staging_songs": 2 * s, "songplay": 5 * f,
                      "users": 3 * u, "song": 3 * s, "artist": 3 * s, "time": 6 * f}
    ids = sorted(r.songplay_id for r in wh.table("songplay").collect())
    assert ids == list(range(5 * f))
    rebuilt = {r.table_name: r.row_count for r in pipeline.rebuild_model(wh).collect()}
    assert rebuilt["songplay"] == 4 * f and wh.table("staging_events").count() == 2 * e
