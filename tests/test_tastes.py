"""Recommended songs against a score of every listener and song, and against later plays."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from encore.operators import tastes

SCHEMA = "user_id string, song_id string, artist_id string, first_play timestamp_ntz"


def test_recommendations_are_the_best_of_all_songs(spark):
    rnd = random.Random(2)
    artist = {f"S{i:02}": f"A{i % 7}" for i in range(45)}
    pairs = {(f"u{rnd.randrange(25)}", f"S{int(45 * rnd.random() ** 2):02}") for _ in range(260)}
    pairs |= {("all", s) for s in artist} | {("most", s) for s in list(artist)[:40]}
    listeners = Counter(s for _, s in pairs)
    of_artist = Counter(artist[s] for _, s in pairs)
    want = {}
    for user in {u for u, _ in pairs}:
        known = {s for u, s in pairs if u == user}
        own = Counter(artist[s] for s in known)
        score = {s: 0.4 * n / len(pairs) + 0.6 * own[artist[s]] / len(known) * n / of_artist[artist[s]]
                 for s, n in listeners.items() if s not in known}
        for rank, s in enumerate(sorted(score, key=lambda s: (-round(score[s], 12), s))[:10], 1):
            want[user, rank] = round(score[s], 9)
    rows = [(u, s, artist[s], dt.datetime(2025, 1, 1)) for u, s in pairs]
    got = tastes.recommend_songs(spark.createDataFrame(rows, SCHEMA), weight=0.6).collect()
    assert {(r.user_id, r.rank): round(r.score, 9) for r in got} == want
    assert len({(r.user_id, r.song_id) for r in got} - pairs) == len(got) == len(want)
    assert sum(r.user_id == "most" for r in got) == 5 and not any(r.user_id == "all" for r in got)


def test_weight_follows_how_listeners_choose(spark):
    rnd = random.Random(3)
    loyal, fickle = [], []
    for i in range(1500):
        u, s, at = rnd.randrange(40), rnd.randrange(200), dt.datetime(2025, 1, 1 + i // 75)
        fickle.append((f"u{u}", f"S{s}", f"A{s % 20}", at))
        s = s - s % 20 + u % 20
        loyal.append((f"u{u}", f"S{s}", f"A{s % 20}", at))
    weights = [tastes.learned_weight(spark.createDataFrame(r, SCHEMA)) for r in (loyal, fickle)]
    assert weights[0] > 0.8 and weights[1] < 0.3
    assert tastes.learned_weight(spark.createDataFrame([], SCHEMA)) == 0.5


def test_later_plays_are_found_three_times_as_often_as_by_chance(spark, data_root):
    from encore import jobs
    pairs = tastes.first_plays(jobs._fact(spark, f"{data_root}/sf0.01")).cache()
    cutoff = F.lit(dt.datetime(2025, 1, 13))
    past, later = pairs.where(F.col("first_play") < cutoff), pairs.where(F.col("first_play") >= cutoff)
    q = tastes.recommendation_quality(tastes.recommend_songs(past), past, later).first()
    assert q.later_pairs >= 400 and q.recommended >= 3 * q.random_hits
