"""Near-duplicate groups of documents from SetSketch registers.

A document is the set of its runs of ``words`` lower-cased words (shingles); a shorter one has its
whole word sequence as one. Two documents are linked when their sets' Jaccard similarity reaches
``percent`` hundredths, and linked documents form groups.

1. Documents with equal sets count as one from here on.
2. Sets that agree in all ``ROWS`` registers of one of 42 bands share a bucket; at a similarity of
   0.8, a pair misses every bucket once in 300,000 times.
3. In each bucket, every set is compared with one hub only: the set that meets most others over all
   bands. Near copies of one text mostly join through it, without pairs among themselves.
4. What a hub leaves apart is compared in full: sets outside the hub's group with all sets of other
   groups in the bucket, in blocks, by their registers.
5. All comparisons first estimate the similarity by maximum likelihood from both sketches; likely
   pairs are confirmed on the full sets.

A document without words is linked with nothing. Rows with one id are one document with several
texts. A row with a null id is a group of its own, with a null component, and is kept. Ties go to the
smallest id. An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.components import components
from encore.llm.frames import stored, text_columns
from encore.llm.setsketch import REGISTERS, band_keys, joint_jaccard, sketch
from encore.llm.words import mix, ngrams, split_words

ROWS = 6
BLOCK = 500
MARGIN = 4 * (0.8 * 0.2 / REGISTERS) ** 0.5  # four standard errors of the estimate


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """(text index, hash) of the distinct shingles, by text."""
    owner, hashes = ngrams(split_words(texts), words, short=True)
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    return owner[new], hashes[new]


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """id, n (set size), set_a and set_b (a 128-bit digest of the set) and registers."""
    def run(texts: pa.Array) -> list:
        owner, hashes = shingle_sets(texts, words)
        n = np.bincount(owner, minlength=len(texts))
        ends = np.cumsum(n)
        digests = []
        for k in (1, 2):
            sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes + np.uint64(k)))])
            digests.append((sums[ends] - sums[ends - n]).astype(np.uint64).view(np.int64))
        rows = sketch(owner, hashes, len(texts)).tobytes()
        size = 2 * REGISTERS
        registers = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(
            (np.arange(len(texts) + 1, dtype=np.int32) * size).tobytes()), pa.py_buffer(rows)])
        return [n.astype(np.int64), *digests, registers]
    return text_columns(docs, "text", "n long, set_a long, set_b long, registers binary", run)


def _registers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, REGISTERS)


def _buckets(sets: DataFrame) -> DataFrame:
    """band, key and id of every set in every band."""
    def run(batches):
        for batch in batches:
            keys = band_keys(_registers(batch.column(1)), ROWS).view(np.int64)
            bands = keys.shape[1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel()), pa.array(np.tile(np.arange(bands, dtype=np.int32),
                                                          len(keys))),
                 pa.array(np.repeat(batch.column(0).to_numpy(), bands))],
                names=["key", "band", "id"])
    return sets.select("id", "registers").mapInArrow(run, "key long, band int, id long")


def _confirmed(pairs: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    def side(name: str) -> DataFrame:
        return shingles.select(F.col("id").alias(name), F.col("shingles").alias(f"set_{name}"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - both
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .filter(100 * both.cast("bigint") >= percent * union.cast("bigint")).select("a", "b"))


def _likely(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) whose sketches make a similarity of ``least`` or more most likely."""
    def side(name: str) -> DataFrame:
        return sets.select(F.col("id").alias(name), F.col("n").alias(f"n_{name}"),
                           F.col("registers").alias(f"r_{name}"))

    def run(batches):
        for batch in batches:
            a, b = _registers(batch.column(3)), _registers(batch.column(5))
            j = joint_jaccard((a > b).sum(1), (a < b).sum(1), batch.column(2).to_numpy(),
                              batch.column(4).to_numpy())
            yield batch.select(["a", "b"]).filter(pa.array(j >= least))

    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .select("a", "b", "n_a", "r_a", "n_b", "r_b").mapInArrow(run, "a long, b long"))


def _left_apart(members: DataFrame, hubs: DataFrame, groups: DataFrame, sets: DataFrame,
                shingles: DataFrame, least: float, percent: int) -> DataFrame:
    """Links (a, b) of sets that share a bucket but no group, without those with a hub. Likely pairs
    are confirmed where they are found, as there can be many more of them than links."""
    labelled = members.select("key", "band", "id").join(groups, "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    mixed = labelled.groupBy("key", "band").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.count("*").alias("size")).filter("low < high AND size > 2").select("key", "band", "size")
    main = (hubs.join(groups, hubs["hub"] == groups["id"], "left")
            .select("key", "band", F.coalesce("component", "hub").alias("main"), "hub"))
    rows = (labelled.join(mixed, ["key", "band"]).join(main, ["key", "band"])
            .filter("id != hub").withColumn("apart", F.col("component") != F.col("main")))
    # Blocks (i, j): the i-th part of the sets apart with the j-th part of all.
    parts = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), parts).cast("int")
    every = F.sequence(F.lit(0), parts - 1)
    keys = ["key", "band", "i", "j"]
    asked = rows.filter("apart").withColumn("i", own).withColumn("j", F.explode(every))
    others = rows.withColumn("j", own).withColumn("i", F.explode(every))
    dealt = (asked.withColumn("role", F.lit(0)).unionByName(others.withColumn("role", F.lit(1)))
             .join(sets.select("id", "n", "registers"), "id").join(shingles, "id")
             .select(*keys, "role", "id", "component", "n", "registers", "shingles")
             .repartition(*keys).sortWithinPartitions(*keys, "role"))

    def compare(block: dict[str, np.ndarray]):
        band, asked_ = block["band"][0], block["role"] == 0
        of = {k: v[~asked_] for k, v in block.items()}
        for k in np.flatnonzero(asked_):
            a, r = block["id"][k], block["registers"][k]
            greater, less = (r > of["registers"]).sum(1), (r < of["registers"]).sum(1)
            j = joint_jaccard(greater, less, np.full(len(greater), block["n"][k]), of["n"])
            near = (j >= least) & (of["component"] != block["component"][k]) & (of["id"] != a)
            for at in np.flatnonzero(near):
                same = (r == of["registers"][at])[:REGISTERS // ROWS * ROWS].reshape(-1, ROWS)
                if same.all(1).argmax() != band:  # another band has this pair
                    continue
                both = len(np.intersect1d(block["shingles"][k], of["shingles"][at], True))
                if 100 * both >= percent * (block["n"][k] + of["n"][at] - both):
                    yield a, of["id"][at]

    def run(batches):
        held: dict[str, np.ndarray] | None = None
        names = [*keys, "role", "id", "component", "n"]

        def pairs(block):
            found = [(min(p), max(p)) for p in compare(block)]
            a, b = zip(*found) if found else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())],
                                              names=["a", "b"])

        for batch in batches:
            rows_ = {c: batch.column(c).to_numpy() for c in names}
            rows_["registers"] = _registers(batch.column("registers"))
            rows_["shingles"] = np.empty(batch.num_rows, object)
            for k, own in enumerate(batch.column("shingles")):
                rows_["shingles"][k] = own.values.to_numpy()
            if held is not None:
                rows_ = {c: np.concatenate([held[c], rows_[c]]) for c in rows_}
            new = np.zeros(len(rows_["key"]), bool)
            for c in keys:
                new[1:] |= rows_[c][1:] != rows_[c][:-1]
            edges = [0, *np.flatnonzero(new).tolist()]
            for start, end in zip(edges, edges[1:]):
                yield pairs({c: v[start:end] for c, v in rows_.items()})
            held = {c: v[edges[-1]:] for c, v in rows_.items()}
        if held is not None and len(held["key"]):
            yield pairs(held)

    return dealt.mapInArrow(run, "a long, b long").distinct()


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id",
                text: str = "text") -> DataFrame:
    """doc_id, n_shingles, component_id (smallest id of the group) and kept for each row."""
    docs = docs.select(F.col(f"`{doc_id}`").cast("bigint").alias("id"),
                       F.col(f"`{text}`").alias("text"))
    least = percent / 100 - MARGIN
    sketches = stored(_sketches(docs, words), "sketches")
    digest = ["set_a", "set_b", "n"]
    classes = sketches.filter("n > 0 AND id IS NOT NULL").groupBy(*digest).agg(
        F.min("id").alias("first"))
    sets = sketches.filter("n > 0").join(
        classes.select(F.col("first").alias("id")).distinct(), "id", "left_semi")
    buckets = _buckets(sets)
    shared = buckets.groupBy("key", "band").agg(F.count("*").alias("size")).filter("size > 1")
    members = stored(buckets.join(shared, ["key", "band"]), "buckets")
    met = members.groupBy("id").agg(F.sum("size").alias("met"))
    hubs = stored(members.join(met, "id").groupBy("key", "band").agg(
        F.max_by("id", F.struct("met", -F.col("id"))).alias("hub")), "hubs")
    ids = members.select("id").distinct()

    def shingle_list(texts: pa.Array) -> list:
        owner, hashes = shingle_sets(texts, words)
        offsets = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(texts)))])
        return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                         pa.array(hashes.view(np.int64)))]

    shingles = stored(text_columns(docs.join(ids, "id", "left_semi"), "text",
                                   "shingles array<long>", shingle_list), "shingles")
    stars = members.join(hubs, ["key", "band"]).filter("id != hub").select(
        F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()
    links = stored(_confirmed(_likely(stars, sets, least), shingles, percent), "links")
    groups = stored(components(links), "groups")
    rest = stored(_left_apart(members, hubs, groups, sets, shingles, least, percent), "links")
    if rest.limit(1).count():
        groups = components(links.unionAll(rest))
    found = classes.join(groups.withColumnRenamed("id", "first"), "first", "left").select(
        *digest, F.coalesce("component", "first").alias("component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return (sketches.select("id", *digest).join(found, digest, "left")
            .select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
                    component.alias("component_id"),
                    component.eqNullSafe(F.col("id")).alias("kept")))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents, by runs of four words."""
    return near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"), words=4)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pipeline stage: one document of each group of near copies in ``docs``."""
    dropped = near_copies(docs).filter("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
