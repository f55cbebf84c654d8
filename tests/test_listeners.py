"""Skipped songs, the users history and the comparison of warehouses against plain Python."""

import random
from collections import Counter

from pyspark.sql import functions as F

from encore.operators.activity import skipped_songs, user_states, users_history
from encore.plans.audit import compare_warehouses
from encore.plans.warehouse import Warehouse, new_run_dir
from encore.schemas import ALL_TABLES, SONG, SONGPLAY

COLUMNS = "userId string, sessionId string, ts string, page string, artist string, song string"


def test_skipped_songs_across_slices(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["1", "77", "", None]), rnd.choice(["a", "b", None]),
             str(rnd.randrange(-500_000, 6_000_000, 500)), rnd.choice(["NextSong"] * 5 + ["Home"]),
             rnd.choice(["x", None]), rnd.choice(["s", "t", "u", None])) for _ in range(900)]
    rows += rows[:60]
    plays = {r for r in rows if r[3] == "NextSong" and r[0] is not None}
    times = {}
    for u, s, ts, *_ in plays:
        times.setdefault((u, s), set()).add(int(ts))
    total, skips = Counter(), Counter()
    for u, s, ts, _, artist, song in plays:
        total[artist, song] += 1
        skips[artist, song] += s is not None and any(0 < t - int(ts) <= 30_000 for t in times[u, s])
    got = skipped_songs(spark.createDataFrame(rows, COLUMNS), slice_ms=100_000).collect()
    assert {tuple(r) for r in got} == {(*k, total[k], n) for k, n in skips.items() if n}
    assert sum(skips.values()) >= 50


def test_users_history_equals_a_walk_through_each_users_events(spark):
    rnd = random.Random(6)
    rows = [(rnd.choice(["1", "2", "77", "", None]), str(rnd.randrange(0, 900_000, 700)),
             rnd.choice(["free", "free", "paid", None]), rnd.choice(["Ana"] * 9 + [None]), "B", "F")
            for _ in range(500)]
    states = user_states(spark.createDataFrame(
        rows, "userId string, ts string, level string, firstName string, lastName string, "
              "gender string"))
    best = {}
    for u, ts, *rest in rows:
        if u:
            key, rank = (u, int(ts)), [(x is not None, x or "") for x in rest]
            best[key] = max(best.get(key, rank), rank)
    want, before = [], {}
    for (u, ts), rank in sorted(best.items()):
        if before.get(u) != rank:
            level, first = (x if there else None for there, x in rank[:2])
            want.append((u, sum(w[0] == u for w in want) + 1, first, level, ts // 1000))
        before[u] = rank
    got = users_history(states, bucket_ms=50_000).orderBy("user_id", "version")
    seconds = F.timestamp_diff("SECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), "valid_from")
    assert [tuple(r) for r in got.select(
        "user_id", "version", "first_name", "level", seconds).collect()] == want
    ends = got.select("user_id", "valid_from", "valid_to").collect()
    for r, after in zip(ends, [*ends[1:], None]):
        assert r.valid_to == (after.valid_from if after and after.user_id == r.user_id else None)


def test_warehouses_are_compared_with_repeats_and_without_ids(spark):
    sides = []
    for n, title in ((3, "old"), (1, "new")):
        wh = Warehouse(spark, new_run_dir(spark, "compare-test"))
        wh.reset_tables()
        song = {"song_id": "S", "artist_id": "A", "title": "same", "year": None, "duration": 1.5}
        rows = [song] * n + [song | {"title": title}]
        wh.append(SONG, spark.createDataFrame(rows, SONG.schema))
        play = dict.fromkeys(SONGPLAY.schema.names, "x") | {"songplay_id": n}
        wh.append(SONGPLAY, spark.createDataFrame([play], "songplay_id long, " + ", ".join(
            f"{c} string" for c in SONGPLAY.schema.names[1:])).withColumn(
                "start_time", F.expr("TIMESTAMP_NTZ'2025-01-01 00:00:00'")))
        sides.append(wh)
    got = {r[0]: tuple(r)[1:] for r in compare_warehouses(*sides).collect()}
    want = {t.name: (0, 0, 0, 0) for t in ALL_TABLES}
    assert got == want | {"song": (4, 2, 3, 1), "songplay": (1, 1, 0, 0)}
