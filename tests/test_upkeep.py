"""Loads from files, erasure, late catalog files, exports and plays with their users' history, all on
made-up events and songs."""

import datetime as dt
import json
from collections import Counter

import pytest
from golden import event_rows, lines_df, song_rows
from pyspark.sql import functions as F

from encore.operators import activity, model
from encore.plans import erasure, export, incremental, pipeline
from encore.plans.warehouse import Warehouse, new_run_dir
from encore.schemas import BY_NAME
from encore.sources import explore, jsonload, raw

LOAD_TIME = dt.datetime(2025, 1, 1)


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture
def warehouse(spark):
    """Refreshed from the golden lines and a made-up reject."""
    wh = Warehouse(spark, new_run_dir(spark, "test-upkeep"))
    events = [*event_rows(), ("app-logs/x.json", '{"userId":"7"'), ("app-logs/x.json", '{"a":"77"')]
    pipeline.full_refresh(wh, lines_df(spark, events), lines_df(spark, song_rows()), LOAD_TIME)
    return wh


def test_files_load_by_prefix_and_mapping_document(spark, tmp_path):
    songs = [line for _, line in song_rows()]
    for at, text in {"app-logs/2024/11/a.json": event_rows()[0][1] + "\n\n{broken\n",
                     "app-logs/2024/12/deep/b.json": event_rows()[1][1] + "\n",
                     "app-logs/2023/c.json": event_rows()[2][1] + "\n",
                     "song-catalog/A/d.json": "\n".join([*songs, '{"year":"x"}']),
                     "app-logs-old/e.json": "never read"}.items():
        (tmp_path / at).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / at).write_text(text)
    datasets = {}
    for name, prefix in (("staging_events", "app-logs/2024/1"), ("staging_songs", "song-cat")):
        paths = [f"$['{c}']" for c in BY_NAME[name].column_names]
        (tmp_path / name).write_text(json.dumps({"jsonpaths": paths}, indent=1))
        datasets[name] = (f"{tmp_path}/{prefix}", f"{tmp_path}/{name}")
    wh = Warehouse(spark, new_run_dir(spark, "test-storage"))
    wh.reset_tables()
    got = pipeline.load_from_storage(wh, datasets, LOAD_TIME)
    assert bag(got) == Counter([("staging_events", 2, 1), ("staging_songs", 5, 1)])
    assert wh.table("load_errors").count() == 4  # the bad song lacks both ids and has a bad year
    (tmp_path / "list").write_text("[]")
    with pytest.raises(ValueError, match="mapping document"):
        raw.mapping_document(spark, f"{tmp_path}/list")


def test_whole_documents_are_stacked_by_name(spark, tmp_path):
    (tmp_path / "doc-1.json").write_text(json.dumps([{"a": 1}, {"b": "x"}], indent=2))
    (tmp_path / "doc-2.json").write_text(json.dumps({"b": "y", "a": 2}, indent=2))
    got = explore.read_json_documents(spark, f"{tmp_path}/doc-")
    assert bag(got.select("a", "b")) == Counter([(1, None), (None, "x"), (2, "y")])


def test_erasing_users_leaves_all_other_rows(spark, warehouse):
    before = {n: bag(warehouse.table(n)) for n in (*pipeline.TABLE_ORDER, "load_errors")}
    got = {r.table_name: (r.rows_removed, r.rows_kept)
           for r in erasure.erase_users(warehouse, ["7"]).collect()}
    assert got == {"staging_events": (2, 7), "songplay": (2, 3), "users": (2, 6), "time": (2, 3),
                   "load_errors": (1, 1)}
    for name, rows in before.items():
        left = bag(warehouse.table(name))
        assert not left - rows and all("7" not in r for r in left)
    assert bag(warehouse.table("time").select("start_time")) == bag(
        warehouse.table("songplay").select("start_time"))
    again = erasure.erase_users(warehouse, ["7"])
    assert again.where("rows_removed > 0").count() == 0


def test_a_stopped_erasure_is_ended_by_the_next_run(warehouse, monkeypatch):
    swap, done = Warehouse.swap_in, []

    def stop(self, name, nxt):
        if len(done) == 2:
            raise RuntimeError("made-up stop")
        done.append(name)
        swap(self, name, nxt)

    with monkeypatch.context() as m, pytest.raises(RuntimeError, match="made-up stop"):
        m.setattr(Warehouse, "swap_in", stop)
        erasure.erase_users(warehouse, ["7"])
    assert warehouse.table("time").count() == 5
    erasure.erase_users(warehouse, ["7"])
    assert warehouse.table("time").count() == warehouse.table("songplay").count() == 3


def test_new_catalog_files_add_only_their_own_matches(spark):
    events = jsonload.stage_events(lines_df(spark, event_rows()))
    songs = jsonload.stage_songs(lines_df(spark, song_rows()), with_source=True)
    wh = Warehouse(spark, new_run_dir(spark, "test-match"))
    matcher = incremental.CatalogMatcher(wh)
    matcher.match(events, songs.where("song_id IN ('SO2', 'SO3')"))
    first = bag(wh.table("songplay"))
    # A stop after the append, before its files are recorded.
    finish, calls = matcher._finish, []
    matcher._finish = lambda: finish() if not calls.append(1) and len(calls) == 1 else None
    matcher.match(events, songs)
    again = incremental.CatalogMatcher(wh)
    for _ in range(2):
        again.match(events, songs)
    got = wh.table("songplay")
    assert not first - bag(got)
    assert bag(got.drop("songplay_id")) == bag(model.fact_rows(events, songs))
    assert sorted(r.songplay_id for r in got.collect()) == list(range(5))


def test_exports_replace_each_other(spark, warehouse):
    root = new_run_dir(spark, "test-export")
    export.export_star_schema(warehouse, root)
    erasure.erase_users(warehouse, ["7"])
    export.export_star_schema(warehouse, root)
    for name in pipeline.MODEL_ORDER:
        table, back = warehouse.table(name), export.read_export(spark, root, name)
        if name == "songplay":
            back = back.select(*table.columns)
        assert bag(back.select(*table.columns)) == bag(table)
        assert dict(back.dtypes).items() >= dict(table.dtypes).items()
    parts = bag(export.exported_parts(spark, root))
    assert parts["songplay", 2018, 11, 1] == 1 and parts["song", 0, None, 5] == 1
    assert parts["users", None, None, 6] == 1


def test_a_warehouse_opens_by_its_folder(spark):
    folder = new_run_dir(spark, "test-open")
    wh = Warehouse(spark, folder)
    pipeline.full_refresh(wh, lines_df(spark, event_rows()), lines_df(spark, song_rows()), LOAD_TIME)
    opened = Warehouse.open(spark, folder)
    assert opened.db != wh.db
    assert bag(opened.row_counts(pipeline.TABLE_ORDER)) == bag(wh.row_counts(pipeline.TABLE_ORDER))


def test_listeners_over_ranges_of_days(spark):
    rows = [(dt.datetime(2024, 12, 1 + d), str(u % 900)) for d in (0, 1, 2, 9) for u in
            range(d * 300, d * 300 + 500)] + [(dt.datetime(2024, 12, 5), "")]
    facts = spark.createDataFrame(rows, "start_time timestamp_ntz, user_id string")
    # One day arrives in two parts.
    late = F.col("user_id").endswith("3")
    daily = [activity.daily_listener_sketches(facts.where(c)) for c in (late, ~late)]
    got = activity.active_listeners(daily[0].unionByName(daily[1]), (1, 7)).collect()
    assert len(got) == 20
    for r in got:
        exact = len({u for t, u in rows if u and 0 <= (r.last_day - t.date()).days < r.days})
        assert abs(r.listeners_estimate - exact) <= 0.05 * exact


def test_number_text_is_exact_and_doubles_are_finite(spark):
    big = "123456789012345678901234567890123456789012"
    line = f'{{"ts":1,"length":{big},"artist":1e400,"song":"1E5"}}'
    row = jsonload.stage_events(lines_df(spark, [("a", line)])).first()
    assert (row.length, row.artist, row.song) == (big, "1e400", "1E5")
    songs = lines_df(spark, [("a", '{"artist_id":"A","song_id":"S","duration":1e400}')])
    assert jsonload.stage_songs(songs, quarantine=True).count() == 0


def test_a_key_with_an_impossible_date_has_none(spark):
    df = spark.createDataFrame([("app-logs/2024/13/45/x",), ("app-logs/2024/12/31/x",)], "k string")
    assert [r[0] for r in df.select(raw.key_date(F.col("k"))).collect()] == [
        None, dt.date(2024, 12, 31)]


def test_staging_writes_one_file_a_bucket(spark):
    wh = Warehouse(spark, new_run_dir(spark, "test-files"), buckets=3)
    pipeline.full_refresh(wh, lines_df(spark, event_rows() * 20).repartition(8),
                          lines_df(spark, song_rows()), LOAD_TIME)
    assert len(wh.table("staging_events").inputFiles()) <= 3
