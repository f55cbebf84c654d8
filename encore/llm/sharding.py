"""Balanced sharding by label propagation: linked documents meet in one shard, sizes stay even.

Documents with equal texts are linked, and so are those in a table of links that the caller may give,
such as near copies or pages of one site. Labels are shards, dealt out by hash at first.

1. In each round, linked documents learn their neighbours' labels by joins. One that has more
   neighbours in another shard than in its own wishes to move there.
2. Of two linked documents with a wish, only the one of the smaller number moves, so every move lowers
   the number of cut links. Moves into a shard are granted up to its quota of rows.
3. Rounds end when no wish is left that can be granted.

Equal texts are linked through representatives, one for each part of a group and one for all, so a text
with very many copies has few links on any one document.

At last the shards are made even. A group of equal texts stays in the shard where most of it is while
that has room, and else moves as a whole to one that has. Only a group that fits into no shard is cut,
into as few parts as the room allows. The largest groups are placed first and documents without links
fill the rest, so row counts differ by one at most, even if one group is larger than a shard. Small
groups move in bundles, so that the driver places at most about ``2 * ITEMS`` groups and bundles,
whatever the input. Everything else runs as Spark expressions.

A null text is empty, with size 1. Rows are documents of their own, also with a null or repeated
id; a given link holds for all rows of its ids, and links to unknown or null ids for none. An empty
table gives an empty result.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.frames import dense_number, stored

ITEMS = 10_000
PARTS = 1000  # of a group of equal texts, each with a representative
FULL = 0.99  # of its quota, from which on a shard takes no more moves


def copy_links(nodes: DataFrame) -> DataFrame:
    """Links (a, b) between rows of ``nodes`` (row, link) that have an equal ``link``."""
    part = F.pmod(F.xxhash64("row"), F.lit(PARTS)).alias("part")
    parts = nodes.groupBy("link", part).agg(F.min("row").alias("b"), F.count("*").alias("n"))
    firsts = parts.groupBy("link").agg(F.min("b").alias("first"), F.sum("n").alias("n")).filter("n > 1")
    within = (nodes.select("link", part, F.col("row").alias("a"))
              .join(parts.filter("n > 1"), ["link", "part"]).select("a", "b"))
    between = parts.select("link", F.col("b").alias("a")).join(firsts, "link").select(
        "a", F.col("first").alias("b"))
    return within.unionAll(between).filter("a != b")


def propagate(labels: DataFrame, links: DataFrame, quotas: list[int]) -> DataFrame:
    """New labels (row, label) after moves along ``links`` (a, b). ``labels`` holds the linked rows;
    ``quotas`` says how many of them each label may have."""
    both = stored(links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
                  .distinct(), "shard-links")
    labels = stored(labels, "shard-labels")
    while True:
        votes = (both.join(labels.withColumnRenamed("row", "b"), "b").groupBy("a", "label")
                 .agg(F.count("*").alias("n")))
        own = labels.select(F.col("row").alias("a"), F.col("label").alias("own"))
        top = F.max(F.struct("n", F.xxhash64("a", "label"), "label"))
        wishes = stored(votes.join(own, "a").groupBy("a", "own").agg(
            top.alias("top"), F.max(F.when(F.col("label") == F.col("own"), F.col("n"))).alias("n"))
            .filter("top.n > coalesce(n, 0)").select("a", F.col("top.label").alias("label")),
            "shard-wishes")
        waiting = both.join(wishes.select(F.col("a").alias("b")), "b").filter("b < a").select("a")
        free = stored(wishes.join(waiting, "a", "left_anti"), "shard-moves")
        count = F.count("*").alias("n")
        loads = {r["label"]: r["n"] for r in labels.groupBy("label").agg(count).collect()}
        asked = {r["label"]: r["n"] for r in free.groupBy("label").agg(count).collect()}
        share = F.lit(0.0)
        for label, n in asked.items():
            room = quotas[label] - loads.get(label, 0)
            if loads.get(label, 0) < FULL * quotas[label]:
                share = F.when(F.col("label") == label, room / n).otherwise(share)
        granted = stored(free.filter(F.pmod(F.xxhash64("a"), F.lit(1 << 20)) < share * (1 << 20))
                         .select(F.col("a").alias("row"), F.col("label").alias("new")), "shard-moves")
        if granted.isEmpty():
            return labels
        labels = stored(labels.join(granted, "row", "left").select(
            "row", F.coalesce("new", "label").alias("label")), "shard-labels")


def assign_shards(docs: DataFrame, shards: int = 8, doc_id: str = "doc_id", text: str = "text",
                  links: DataFrame | None = None) -> DataFrame:
    """Rows doc_id, size, text_crc32, shard and slot (0, 1, 2... within the shard). ``links`` may hold
    further pairs of document ids in its first two columns."""
    body = F.encode(F.coalesce(F.col(f"`{text}`"), F.lit("")), "UTF-8")
    nodes = stored(docs.select(
        F.col(f"`{doc_id}`").alias("doc_id"), (F.octet_length(body) + F.lit(1)).cast("bigint")
        .alias("size"), F.crc32(body).alias("text_crc32"), F.unhex(F.md5(body)).alias("link"),
        F.monotonically_increasing_id().alias("row")), "shard-nodes")
    total = nodes.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    linked = copy_links(nodes)
    if links is not None:
        ids = nodes.select("doc_id", "row")
        given = links.toDF("id_a", "id_b", *links.columns[2:])
        linked = linked.unionAll(
            given.join(ids.toDF("id_a", "a"), "id_a").join(ids.toDF("id_b", "b"), "id_b")
            .filter("a != b").select("a", "b"))
    linked = stored(linked, "shard-links")
    rows = linked.select(F.col("a").alias("row")).unionAll(linked.select("b")).distinct()
    first = F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int")
    labels = propagate(rows.select("row", first.alias("label")), linked, quotas)
    groups = (nodes.select("link", "row").join(labels, "row").groupBy("link", "label")
              .agg(F.count("*").alias("n")).groupBy("link").agg(
                  F.sum("n").alias("members"), F.max_by("label", F.struct(
                      "n", F.xxhash64("link", "label"))).alias("label")))
    bundle = F.pmod(F.xxhash64("link"), F.lit(ITEMS // shards + 1)) * shards + F.col("label")
    groups = stored(groups.withColumn("item", F.when(
        F.col("members") > total // ITEMS, F.xxhash64("link")).otherwise(bundle)), "shard-groups")
    items = groups.groupBy("item").agg(F.sum("members").alias("n"), F.min("label").alias("label"))
    places, spans = _fill([tuple(r) for r in items.collect()], quotas)
    places = docs.sparkSession.createDataFrame(pa.table(
        {"item": pa.array(list(places), pa.int64()),
         "place": pa.array(list(places.values()), pa.int32())}))
    placed = nodes.join(groups.join(F.broadcast(places), "item").select("link", "place"),
                        "link", "left")
    place = F.coalesce("place", F.lit(shards))
    # Rows of one group follow each other where a bundle is cut.
    turn = F.when(place > shards, F.pmod(F.xxhash64("link"), F.lit(1000))).otherwise(0)
    placed = stored(placed.select("doc_id", "size", "text_crc32", "row", place.alias("place"),
                                  turn.cast("int").alias("turn")), "shard-places")
    numbered = dense_number(placed, "nth", ["place"], F.col("turn"), chunk_rows=5_000)
    shard = slot = F.lit(None)
    for at, start, n, to, to_slot in spans:
        here = (F.col("place") == at) & F.col("nth").between(start, start + n - 1)
        shard = F.when(here, to).otherwise(shard)
        slot = F.when(here, F.col("nth") - start + to_slot).otherwise(slot)
    return numbered.select("doc_id", "size", "text_crc32", shard.cast("int").alias("shard"),
                           slot.cast("bigint").alias("slot"))


def _fill(items: list[tuple[int, int, int]], quota: list[int]) -> tuple[dict[int, int], list]:
    """Places items (item, rows, label) in shards that take ``quota`` rows. Returns the place of each
    item, and spans (place, start, rows, shard, slot) that lead from the rows of a place to slots.
    Places below the number of shards are the shards, the next one holds all documents without
    links, and each item that has to be cut has a place of its own."""
    shards, room = range(len(quota)), list(quota)
    places, parts = {}, []
    for item, n, label in sorted(items, key=lambda x: (-x[1], x[0])):
        fitting = [s for s in shards if room[s] >= n]
        if fitting:
            places[item] = label if room[label] >= n else min(fitting, key=room.__getitem__)
            room[places[item]] -= n
            continue
        places[item], start = len(quota) + 1 + len({p[0] for p in parts}), 0
        while start < n:
            to = max(shards, key=room.__getitem__)
            part = min(room[to], n - start)
            parts.append((places[item], start, part, to))
            room[to] -= part
            start += part
    start = 0
    for s in shards:
        parts.append((len(quota), start, room[s], s))
        start += room[s]
    slots = [quota[s] - sum(p[2] for p in parts if p[3] == s) for s in shards]
    spans = [(s, 0, slots[s], s, 0) for s in shards]
    for place, start, n, to in parts:
        spans.append((place, start, n, to, slots[to]))
        slots[to] += n
    return places, [x for x in spans if x[2]]


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 8 shards of equal row counts."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return assign_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
