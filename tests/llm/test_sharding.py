"""Label propagation: links that end in one shard, on made-up chains and groups of copies."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from encore.llm.sharding import assign_shards, copy_links, propagate

EDGES = "a long, b long"


def settled(labels, links, room):
    """No document that may move has more neighbours in another shard than in its own."""
    near = {}
    for a, b in links:
        near.setdefault(a, Counter())[labels[b]] += 1
        near.setdefault(b, Counter())[labels[a]] += 1
    return all(max((n for s, n in c.items() if s in room), default=0) <= c[labels[x]]
               for x, c in near.items())


def test_moves_end_where_no_document_gains(spark):
    draw = np.random.default_rng(4)
    links = sorted({(int(min(p)), int(max(p))) for p in draw.integers(0, 60, (90, 2)) if p[0] != p[1]})
    rows = sorted({x for link in links for x in link})
    start = {x: int(draw.integers(0, 4)) for x in rows}
    got = {r.row: r.label for r in propagate(
        spark.createDataFrame(list(start.items()), "row long, label int"),
        spark.createDataFrame(links, EDGES), [1000] * 4).collect()}
    cut = [sum(labels[a] != labels[b] for a, b in links) for labels in (start, got)]
    assert set(got) == set(rows) and cut[1] < cut[0] and settled(got, links, range(4))


def test_chains_are_cut_less_than_by_hash(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(1200)], "doc_id long, text string")
    links = [(i, i + 1) for i in range(600) if i % 6 != 5] + [(5000, 1), (None, 2)]
    got = {r.doc_id: r.shard for r in assign_shards(
        docs, 4, links=spark.createDataFrame(links, EDGES)).collect()}
    assert set(Counter(got.values()).values()) == {300}
    cut = sum(got[a] != got[b] for a, b in links[:-2])
    assert cut < 0.5 * 0.75 * len(links)  # by hash, three of four links are cut


def test_all_copies_are_connected_through_few_links(spark):
    nodes = spark.range(3000).select(F.col("id").alias("row"), F.when(
        F.col("id") < 2500, "hot").otherwise(F.floor(F.col("id") / 2).cast("string")).alias("link"))
    links = [tuple(r) for r in copy_links(nodes).collect()]
    group = list(range(3000))

    def root(x):
        while group[x] != x:
            x = group[x]
        return x
    for a, b in links:
        group[root(a)] = root(b)
    assert len({root(x) for x in range(2500)}) == 1 and len({root(x) for x in range(3000)}) == 251
    assert len(links) < 4000


def test_null_texts_and_repeated_ids(spark):
    rows = [(None, None), (None, None), (1, None), (1, ""), (2, "x"), (2, "x"), (3, "y")]
    got = assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()
    assert sorted(Counter(r.shard for r in got).values()) == [3, 4]
    assert sorted(r.size for r in got) == [1, 1, 1, 1, 2, 2, 2]
