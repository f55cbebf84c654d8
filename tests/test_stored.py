"""Stored tables: replacement that loses nothing, hot keys, existing warehouses and both reports."""

import datetime as dt
from collections import Counter

import pytest
from golden import event_line, lines_df
from pyspark.sql import functions as F

from encore import jobs
from encore.operators import reports
from encore.plans import incremental
from encore.plans.warehouse import Warehouse, new_run_dir
from encore.schemas import USERS


def test_a_failed_reload_keeps_the_day(spark):
    rows = [(f"app-logs/2024/12/0{day}/events-000.json",
             event_line(str(1733011200000 + day), '"1"', "free", "Home", None, None, None))
            for day in (1, 2)]
    lines = lines_df(spark, rows)
    staging = incremental.DayPartitionedStaging(Warehouse(spark, new_run_dir(spark, "test-day")))
    load_time, day = dt.datetime(2025, 1, 1), dt.date(2024, 12, 2)
    staging.load_all(lines, load_time)
    broken = lines.withColumn("line", F.raise_error(F.lit("made-up failure")).cast("string"))
    with pytest.raises(Exception, match="made-up failure"):
        staging.reload_day(broken, day, load_time)
    assert staging.staged().count() == 2
    staging.reload_day(lines.limit(0), day, load_time)
    assert staging.staged().count() == 1


def test_a_dominant_user_lies_in_several_sorted_files(spark):
    wh = Warehouse(spark, new_run_dir(spark, "test-hot"), range_partitions=4)
    wh.create_table(USERS)
    user = F.when(F.col("id") % 10 == 0, F.col("id").cast("string")).otherwise("77")
    wh.append(USERS, spark.range(4000).select(
        user.alias("user_id"), *[F.lit("x").alias(c) for c in USERS.column_names[1:]]))
    files = wh.table("users").groupBy(F.input_file_name()).agg(
        F.collect_list("user_id").alias("ids")).collect()
    assert sum("77" in f.ids for f in files) > 1 and sum(len(f.ids) for f in files) == 4000
    assert all(f.ids == sorted(f.ids) for f in files)


def test_reports_over_an_existing_warehouse(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    wh = jobs._refreshed(spark, data_dir, "test-existing")
    plays, songs, artists = (wh.table(n).collect() for n in ("songplay", "song", "artist"))
    names = {a: Counter(r.name for r in artists if r.artist_id == a)
             for a in {p.artist_id for p in plays}}
    titles = {s: Counter(r.title for r in songs if r.song_id == s)
              for s in {p.song_id for p in plays}}
    want = Counter()
    for p in plays:
        for name, n in names[p.artist_id].items():
            for title, m in (titles[p.song_id] or {None: 1}).items():
                want[p.song_id, name, title] += n * m
    top = sorted(want, key=lambda k: (k[1], k[2]))
    top.sort(key=lambda k: k[0], reverse=True)
    got = [tuple(r) for r in jobs.analytic_checks(spark, data_dir, wh.db).collect()]
    assert got == [(*k, want[k]) for k in top[:100]]
    assert got == [tuple(r) for r in jobs.song_play_report(spark, data_dir).collect()]
    assert tuple(jobs.table_counts(spark, data_dir).first()) == (
        len(plays), len(plays), len(artists), wh.table("users").count(), len(songs))
    assert jobs.scan_songplay(spark, data_dir, wh.db).count() == len(plays)


def test_sql_leaves_the_callers_views(spark):
    spark.range(3).createOrReplaceTempView("users")
    got = reports.run_sql(spark, "SELECT count(*) AS n FROM users", {"users": spark.range(5)})
    assert got.first().n == 5 and spark.table("users").count() == 3
    spark.catalog.dropTempView("users")
