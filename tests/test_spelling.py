"""Suggested catalog songs against a comparison of all pairs."""

import random
import unicodedata

from pyspark.sql import functions as F

from encore.operators import spelling
from encore.operators.spelling import missing_songs, plain_catalog, suggest_catalog_matches


def plain(text):
    return unicodedata.normalize("NFC", text).strip().lower()


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def changed(rnd, text, n):
    for _ in range(n):
        i = rnd.randrange(len(text) + 1)
        text = text[:i] + rnd.choice(["", "a", "é", "🎵"]) + text[i + rnd.randrange(2):]
    return text


def test_no_close_song_is_missed(spark):
    rnd = random.Random(8)
    names = ["".join(rnd.choices("abcé ", k=n)) for n in [*range(0, 31), 60, 90] * 2]
    songs = [(f"S{i % 60}", rnd.choice(names), rnd.choice(names)) for i in range(90)]
    songs += [("S1", None, "a"), (None, "abc", "abc")]
    played = []
    for _, artist, title in songs[:90] * 3:
        pair = [changed(rnd, t, rnd.randrange(len(t) // 5 + 2)) for t in (artist, title)]
        played.append(tuple(rnd.choice([str.upper, lambda t: f" {t} ",
                                        lambda t: unicodedata.normalize("NFD", t)])(t) for t in pair))
    played += played[:20] + [songs[0][1:], (None, "a")]
    want = {}
    for artist, title in played:
        if artist is None or (artist, title) in {s[1:] for s in songs}:
            continue
        for song_id, *names_of in songs:
            if song_id is None or None in names_of:
                continue
            pairs = [(plain(a), plain(b)) for a, b in zip((artist, title), names_of)]
            found = [edits(a, b) for a, b in pairs]
            if all(5 * e <= max(len(a), len(b)) for e, (a, b) in zip(found, pairs)):
                key = (artist, title, song_id)
                want[key] = min(sum(found), want.get(key, 999))
    events = spark.createDataFrame([("NextSong", "1", *p) for p in played],
                                   "page string, userId string, artist string, song string")
    catalog = spark.createDataFrame(songs, "song_id string, artist_name string, title string")
    got = suggest_catalog_matches(missing_songs(events, catalog), plain_catalog(catalog)).collect()
    assert {tuple(r) for r in got} == {(*k, played.count(k[:2]), e) for k, e in want.items()}
    assert len(got) == len(want) > 100 and len(set(want.values())) > 5


def test_texts_that_only_share_common_parts_are_not_compared(spark):
    names = [("the river band", "sons of the sea"), ("the river band", "band of rivers"),
             ("the river band", "the rivr band")]
    keys = F.arrays_overlap(spelling._places(F.col("text")), spelling._pieces(F.col("other")))
    met = spark.createDataFrame(names, "text string, other string").select(keys).collect()
    assert [r[0] for r in met] == [False, False, True]
