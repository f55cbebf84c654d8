"""Costly inputs are read or parsed once by each job, on made-up events and songs."""

from golden import counted, event_rows, lines_df, song_rows

from encore import jobs
from encore.operators import quality
from encore.plans import erasure, incremental, pipeline
from encore.plans.warehouse import Warehouse, new_run_dir
from encore.schemas import BY_NAME, SONGPLAY, STAGING_EVENTS
from encore.sources import jsonload


def _staged(spark):
    return (jsonload.stage_events(lines_df(spark, event_rows()), quarantine=True).localCheckpoint(),
            jsonload.stage_songs(lines_df(spark, song_rows()), quarantine=True).localCheckpoint())


def _landing(spark, folder):
    for name, rows in (("log_lines", event_rows()), ("song_lines", song_rows())):
        lines_df(spark, rows).write.parquet(f"{folder}/{name}.parquet")
    paths = [(m, i + 1, f"$['{c}']") for m in ("song_paths", "song_paths_legacy")
             for i, c in enumerate(jsonload.STAGING_SONGS.column_names)]
    spark.createDataFrame(paths, "mapping string, position int, json_path string").write.parquet(
        f"{folder}/json_mappings.parquet")
    return str(folder)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rejects_parse_each_line_once(spark):
    rejects = jsonload.load_rejects(lines_df(spark, event_rows()), STAGING_EVENTS)
    assert _plan(rejects).count("parseJson") == 1


def test_appended_plays_read_events_once(spark):
    events, songs = _staged(spark)
    read, reads = counted(events)
    wh = Warehouse(spark, new_run_dir(spark, "test-append"))
    incremental.append_songplays(wh, read, songs)
    assert wh.table(SONGPLAY.name).count() > 0
    assert reads.value == events.count()


def test_near_misses_read_events_once(spark):
    events, songs = _staged(spark)
    read, reads = counted(events)
    quality.match_near_misses(read, songs).collect()
    assert reads.value == events.count()


def test_rebuild_matches_plays_before_it_numbers_them(spark, monkeypatch):
    wh = Warehouse(spark, new_run_dir(spark, "test-rebuild"))
    pipeline.full_refresh(wh, lines_df(spark, event_rows()), lines_df(spark, song_rows()),
                          jobs.DEFAULT_LOAD_TIME)
    plans, write = {}, wh.write_next

    def noted(spec, df):
        plans[spec.name] = _plan(df)
        return write(spec, df)
    monkeypatch.setattr(wh, "write_next", noted)
    pipeline.rebuild_model(wh)
    assert "staging_events" not in plans[SONGPLAY.name]


def test_compared_warehouses_share_the_parse_of_the_log(spark, tmp_path, monkeypatch):
    parsed, parse = [], jsonload.parse_once

    def noted(lines, spec, *args, **kw):
        parsed.append(spec.name)
        return parse(lines, spec, *args, **kw)
    monkeypatch.setattr(jsonload, "parse_once", noted)
    rows = jobs.compare_warehouses(spark, _landing(spark, tmp_path)).collect()
    assert parsed == ["staging_events", "staging_songs", "staging_songs"]
    assert len(rows) == 7 and all(r["rows_a"] > 0 and r["only_a"] == r["only_b"] == 0 for r in rows)


def test_plays_with_user_history_stage_events_once(spark, tmp_path, monkeypatch):
    calls, stage = [], jsonload.stage_events

    def noted(*args, **kw):
        calls.append(args)
        return stage(*args, **kw)
    monkeypatch.setattr(jsonload, "stage_events", noted)
    assert jobs.songplay_with_user_history(spark, _landing(spark, tmp_path)).count() > 0
    assert len(calls) == 1


def test_erasure_leaves_rows_in_their_places(spark, monkeypatch):
    wh = Warehouse(spark, new_run_dir(spark, "test-places"))
    pipeline.full_refresh(wh, lines_df(spark, event_rows()), lines_df(spark, song_rows()),
                          jobs.DEFAULT_LOAD_TIME)
    plans, shaped = {}, wh._shaped

    def noted(spec, *args, **kw):
        df = shaped(spec, *args, **kw)
        plans[spec.name] = _plan(df)
        return df
    monkeypatch.setattr(wh, "_shaped", noted)
    erasure.erase_users(wh, ["7"])
    assert all("Exchange" not in plans[name] for name in ("staging_events", "songplay", "users"))
    for name in ("songplay", "users"):
        key = BY_NAME[name].sort_key
        files = wh.table(name).select(key, "_metadata.file_path").collect()
        for file in {f for _, f in files}:
            keys = [k for k, f in files if f == file]
            assert keys == sorted(keys)


def test_only_unusual_lines_are_parsed_to_a_variant(spark):
    # Made-up lines: the first three are usual, the others not, or no records.
    lines = [event_rows()[0][1], '{"ts":1541121934796,"length":200.50,"userId":"7","song":"St. 3.5"}',
             '{"ts":"1","song":null,"registration":1697896319198.0,"x":{"ts":[2]}}',
             '{"ts":1.50,"song":"1.50","artist":{"b": 1}}', '{"ts":1,"song":2e3}', '{"ts":1},{"ts":2}',
             '{"ts":1}]', "{'ts':1}", '{"ts":NaN}', "[1]", "null"]
    parsed = jsonload._with_texts(lines_df(spark, [("a", line) for line in lines]),
                                  jsonload.mapped_columns(STAGING_EVENTS), STAGING_EVENTS.column_names)
    got = {r["line"]: r for r in parsed.select("line", "_plain", "_texts").collect()}
    assert [got[line]["_plain"] is not None for line in lines] == [True] * 3 + [False] * 8
    at = {name: f"_{i}" for i, name in enumerate(STAGING_EVENTS.column_names)}
    texts = [got[line]["_texts"] for line in lines]
    assert [t and (t[at["ts"]], t[at["song"]]) for t in texts[1:]] == [
        ("1541121934796", "St. 3.5"), ("1", None), ("1.5", "1.50"), ("1", "2000.0"), *[None] * 6]
    assert (texts[1][at["length"]], texts[2][at["registration"]]) == ("200.5", "1697896319198")
