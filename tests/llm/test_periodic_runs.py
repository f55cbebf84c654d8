"""Periodic runs against a scan of every lag, on made-up word sequences."""

import hashlib
import random

from encore.llm.periodic_runs import summarise_runs, with_runs


def all_runs(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            run = words[i:j + q]
            smaller = any(run[p:] == run[:-p] for p in range(1, q))
            if j > i and len(run) >= max(6, 4 * q) and not smaller:
                found.append((i, len(run), q))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def sequences():
    draw = random.Random(5)
    for _ in range(600):
        size = draw.randrange(60)
        words = draw.choices("abcdefghijklmnopqrstuvwxyzé"[:draw.choice([1, 2, 3, 5, 27])], k=size)
        if size > 8 and draw.random() < 0.7:
            a = draw.randrange(size)
            p = 1 + (size - a) // draw.randint(3, 10)
            words = [words[i if i < a else a + (i - a) % p] for i in range(size)]
        yield words


def test_runs_and_collapsed_texts_equal_a_full_scan(spark):
    every = [*sequences(), ["x"] * 50_000, list("AaAaAaAa"), list("AaAaAaAa")]
    df = spark.createDataFrame([(i, " \n" * (i % 2) + "\t ".join(w), i) for i, w in enumerate(every)],
                               "row long, text string, extra int")
    for r in with_runs(df).collect():
        words = every[r.row]
        want = [(0, 50_000, 1)] if len(words) == 50_000 else all_runs(words)
        assert [tuple(x) for x in r.runs] == want and r.extra == r.row
        gone = {i for start, length, q in want for i in range(start + q, start + length)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_summary_names_the_longest_run(spark):
    text = "b b b b b b c a x a x a x a x c d d d d d d"
    df = spark.createDataFrame([(1, text), (2, None), (None, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in summarise_runs(df).collect()}
    assert tuple(got[1])[1:6] == (3, 7, 8, 2, 4000)
    lines = "0,6,1\n7,8,2\n16,6,1\n"
    assert got[1].runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
    assert got[1].collapsed_sha256 == hashlib.sha256(b"b c a x c d").hexdigest()
    nothing = hashlib.sha256(b"").hexdigest()
    assert tuple(got[2]) == (2, 0, None, None, None, None, nothing, nothing)
    assert tuple(got[None])[1:] == tuple(got[2])[1:]
    assert summarise_runs(df.limit(0)).count() == 0
