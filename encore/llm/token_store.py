"""Token-id files: documents as one concatenated id array with Elias-Fano coded boundaries.

A store is a Parquet folder, so any storage that Spark reaches can hold it. Each row is a block of
whole documents in ascending id order:

    shard, block      place of the block; shards are in ascending order of document ids
    before            ids in the same shard before this block
    doc_ids           the documents of the block
    n_tokens, width   ids in the block, and bytes of each (2 or 4)
    ids               all ids end to end, little-endian and unsigned
    low_bits, low, high   the document ends, as coded by ``EliasFano``

Each document ends with an end id, so a null or empty text has one id. Null document ids come
first; rows with one id stay separate documents, next to each other. An empty table gives an empty
store. Blocks close at ``BLOCK_IDS`` ids, so only one very long text can make a larger one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm import bpe
from encore.llm.elias_fano import EliasFano
from encore.llm.frames import limit_batches
from encore.plans.warehouse import new_run_dir

BLOCK_IDS = 1 << 20
SCHEMA = ("shard int, block int, before long, doc_ids array<long>, n_tokens long, width int, "
          "ids binary, low_bits int, low binary, high binary")
READ = "doc_id long, start long, n_tokens long, ids binary"
ARROW = pa.schema([
    ("shard", pa.int32()), ("block", pa.int32()), ("before", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.int64()), ("width", pa.int32()),
    ("ids", pa.binary()), ("low_bits", pa.int32()), ("low", pa.binary()), ("high", pa.binary())])


def _block(shard: int, block: int, before: int, doc_ids: list, parts: list[bytes]):
    ids = np.frombuffer(b"".join(parts), "<u4")
    ends = EliasFano.of(np.cumsum([len(p) // 4 for p in parts]))
    width = 2 if ids.max() < 1 << 16 else 4
    row = (shard, block, before, doc_ids, len(ids), width, ids.astype(f"<u{width}").tobytes(),
           ends.low_bits, ends.low, ends.high)
    return pa.RecordBatch.from_arrays(
        [pa.array([x], f.type) for x, f in zip(row, ARROW)], schema=ARROW)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0,
                 doc_id: str = "doc_id", text: str = "text") -> None:
    """Encodes every whole text and writes the store to the new folder ``path``."""

    def encode(batches):
        encoder, shard = bpe.encoder(tokenizer_file), TaskContext.get().partitionId()
        block = before = size = 0
        doc_ids, parts = [], []
        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(),
                                encoder.encode(batch.column(1), end_id)):
                parts.append(ids)
                doc_ids.append(doc)
                size += len(ids) // 4
                if size >= BLOCK_IDS:
                    yield _block(shard, block, before, doc_ids, parts)
                    block, before, size, doc_ids, parts = block + 1, before + size, 0, [], []
        if parts:
            yield _block(shard, block, before, doc_ids, parts)

    limit_batches()
    (docs.select(F.col(f"`{doc_id}`").cast("bigint").alias("doc_id"),
                 F.col(f"`{text}`").alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, SCHEMA).write.parquet(path))


def _blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of a store with ``shard_start``, the ids in all shards before theirs."""
    blocks = spark.read.schema(SCHEMA).parquet(path)
    # One row for each task that wrote the store, so it can be broadcast however long the texts are.
    shards = (blocks.groupBy("shard").agg(F.sum("n_tokens").alias("_n"))
              .select("shard", F.coalesce(F.sum("_n").over(
                  Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)),
                  F.lit(0)).alias("shard_start")))
    return blocks.join(F.broadcast(shards), "shard")


def _documents(batches):
    """The documents of stored blocks, or those at the places ``picks``. Their bounds are selected
    from the coded ends one by one."""
    for batch in batches:
        for r in batch.to_pylist():
            ends = EliasFano(len(r["doc_ids"]), r["low_bits"], r["low"], r["high"])
            ids = np.frombuffer(r["ids"], f"<u{r['width']}")
            first, before = r["shard_start"] + r["before"], (-1, 0)
            rows = []
            for i in r.get("picks", range(ends.n)):
                start = before[1] if before[0] == i - 1 else ends.select(i - 1)
                before = i, ends.select(i)
                rows.append((r["doc_ids"][i], first + start, before[1] - start,
                             ids[start:before[1]].astype("<u4").tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (*[pa.int64()] * 3, pa.binary()))],
                names=["doc_id", "start", "n_tokens", "ids"])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: doc_id, start (ids of all documents before it), n_tokens and
    ids (binary, little-endian unsigned 32-bit)."""

    return _blocks(spark, path).mapInArrow(_documents, READ)


def find_tokens(spark: SparkSession, path: str, wanted: DataFrame,
                doc_id: str = "doc_id") -> DataFrame:
    """The rows of ``read_tokens`` for the document ids in ``wanted``. Only blocks that hold one of
    them are opened, and the bounds of each document are selected from the coded ends."""
    blocks = _blocks(spark, path)
    wanted = wanted.select(F.col(f"`{doc_id}`").cast("bigint").alias("wanted"))
    picks = (blocks.select("shard", "block", F.posexplode("doc_ids").alias("at", "found"))
             .join(wanted, F.col("found").eqNullSafe(F.col("wanted")), "left_semi")
             .groupBy("shard", "block").agg(F.sort_array(F.collect_list("at")).alias("picks")))

    return blocks.join(picks, ["shard", "block"]).mapInArrow(_documents, READ)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes ``documents`` into a new store and reports what is read back from it."""
    path = new_run_dir(spark, "tokens")
    write_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), path, bpe.default_file())
    return read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
