import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from encore.functions.keys import with_dense_ids
from encore.operators.activity import user_level_changes
from encore.schemas import EVENT_COLUMNS


def test_dense_ids_equal_a_global_row_number(spark):
    rnd = random.Random(7)
    base = dt.datetime(2024, 12, 30, 23, 59, 50)
    rows = [(base + dt.timedelta(seconds=rnd.randint(0, 30)), rnd.choice(["a", "b", None]),
             rnd.choice(["x", "y"])) for _ in range(300)]
    rows += rows[:20]  # exact repeats
    df = spark.createDataFrame(rows, "t timestamp_ntz, u string, v string")
    got = with_dense_ids(df, "id", ["t", "u", "v"], start=10)
    ids = sorted(r.id for r in got.collect())
    assert ids == list(range(10, 10 + len(rows)))
    brute = df.withColumn("id", F.row_number().over(
        Window.orderBy(F.col("t"), F.col("u").asc_nulls_first(), F.col("v"))) + 9)
    assert sorted(map(tuple, got.collect())) == sorted(
        map(tuple, brute.select("id", "t", "u", "v").collect()))


def test_dense_ids_sort_the_rows_once(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 1), "a")], "t timestamp_ntz, u string")
    plan = with_dense_ids(df, "id", ["t", "u"])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("row_number()") == 1


def _events(spark, rows):
    data = []
    for uid, ts, level in rows:
        rec = {c: None for c in EVENT_COLUMNS}
        rec.update(userId=uid, ts=str(ts), level=level)
        data.append(tuple(rec[c] for c in EVENT_COLUMNS))
    return spark.createDataFrame(data, ", ".join(f"`{c}` string" for c in EVENT_COLUMNS))


def test_level_changes_across_buckets_equal_a_per_user_lag(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["1", "2", "77"]), rnd.randint(0, 10_000_000),
             rnd.choice(["free", "paid", None])) for _ in range(400)]
    rows += [("", 5, "free"), ("", 6, "paid"), (None, 7, "paid")] + rows[:30]
    events = _events(spark, rows)
    got = sorted(map(tuple, user_level_changes(events, bucket_ms=250_000).collect()))
    e = (events.where("userId IS NOT NULL AND userId <> '' AND level IS NOT NULL")
         .withColumn("t", F.col("ts").cast("bigint")))
    w = Window.partitionBy("userId").orderBy("t", "level")
    brute = (e.withColumn("prev", F.lag("level").over(w))
             .where("prev IS NOT NULL AND prev <> level")
             .select("userId", F.timestamp_add("SECOND", F.floor(F.col("t") / 1000),
                                               F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")),
                     "prev", "level"))
    assert got == sorted(map(tuple, brute.collect()))
    assert len(got) > 20
