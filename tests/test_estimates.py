"""Sketch-based jobs stay within 5% of the exact counts."""

from pyspark.sql import functions as F

from encore import jobs
from encore.operators.quality import _distinct_basis
from encore.schemas import EVENT_COLUMNS


def test_profile_within_five_percent(spark, data_root):
    d = f"{data_root}/sf0.01"
    events = jobs.Landing(spark, d).events()
    exact = events.agg(F.count(F.lit(1)).alias("_rows"), *[
        F.count_distinct(_distinct_basis(c)).alias(c) for c in EVENT_COLUMNS]).first()
    nulls = events.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in EVENT_COLUMNS]).first()
    got = {r.column_name: r for r in jobs.profile_staging_events(spark, d).collect()}
    assert set(got) == set(EVENT_COLUMNS)
    for c in EVENT_COLUMNS:
        r = got[c]
        assert r.rows == exact["_rows"] and r.nulls == nulls[c]
        assert abs(r.distinct_estimate - exact[c]) <= 0.05 * exact[c]


def test_daily_listeners_within_five_percent(spark, data_root):
    d = f"{data_root}/sf0.01"
    land = jobs.Landing(spark, d)
    from encore.operators import model
    fact = model.fact_rows(land.events(), land.songs())
    exact = {r.play_date: r.n for r in fact.groupBy(F.to_date("start_time").alias("play_date"))
             .agg(F.count_distinct(F.when(F.col("user_id") != "", F.col("user_id"))).alias("n"))
             .collect()}
    got = {r.play_date: r.listeners_estimate for r in jobs.approx_daily_listeners(spark, d).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n
