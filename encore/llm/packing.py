"""Hierarchical packing of documents into training windows of several lengths.

Documents longer than the longest window fill whole windows first. What is left goes to the
shortest tier (context size) that holds it. Each tier is packed from its largest rests on; the gap
in a long window is filled with the largest rests that fit, which come from shorter tiers, and at
last by cutting one, so a window has no padding. Only the last window of a task can stay open: it
is padded to the longest length, unless its length is a power of two. Windows of one tier form step
groups of ``STEP_TOKENS`` tokens, so that each training step costs the same.

Every task packs what it reads, ``LOT`` documents at a time, and nothing is shuffled. Each id lies
in exactly one piece. A null or empty text is its end id alone, repeated rows are packed each, and
an empty table gives no windows.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections import Counter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import bpe
from encore.llm.frames import limit_batches

TIERS = (256, 512, 1024, 2048)
LOT = 2000
STEP_TOKENS = 1 << 15
SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, sequence_length long, padded_length long, "
          "step_group long, ids binary")

Piece = tuple[int, int, int]  # length, document, start


def pack(pieces: list[Piece], tiers: tuple[int, ...] = TIERS) -> tuple[list[list[Piece]],
                                                                       list[Piece]]:
    """Full windows, each as long as one of ``tiers``, and the pieces that fill none."""
    longest, windows, rests = tiers[-1], [], []
    for length, doc, start in pieces:
        while length >= longest:
            windows.append([(longest, doc, start)])
            length, start = length - longest, start + longest
        if length:
            rests.append((length, doc, start))
    rests.sort()
    total = sum(r[0] for r in rests)
    while rests and total >= tiers[0]:
        room = next(t for t in tiers if t >= rests[-1][0])
        if room > total:  # too little is left for this tier: close a shorter window by a cut
            room = max(t for t in tiers if t <= total)
        window, total = [], total - room
        while room:
            at = bisect_right(rests, (room, float("inf"), 0))
            if at:
                piece = rests.pop(at - 1)
            else:  # all are longer than the gap
                length, doc, start = rests.pop(0)
                piece = (room, doc, start)
                insort(rests, (length - room, doc, start + room))
            window.append(piece)
            room -= piece[0]
        windows.append(window)
    return windows, rests


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 1,
                   doc_id: str = "doc_id", text: str = "text",
                   tiers: tuple[int, ...] = TIERS) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in its window."""

    def run(batches):
        encoder = bpe.encoder(tokenizer_file)
        next_id = TaskContext.get().partitionId() << 40
        steps: Counter = Counter()
        held: dict[int, tuple[int | None, bytes]] = {}  # documents with ids not packed yet
        pieces: list[Piece] = []
        seen = 0

        def rows(windows):
            nonlocal next_id
            out = []
            for window in windows:
                size, offset = sum(p[0] for p in window), 0
                padded = size if size & (size - 1) == 0 else tiers[-1]
                steps[padded] += padded
                step = (next_id >> 40 << 40) + padded * (1 << 24) + (
                    (steps[padded] - 1) // max(padded, STEP_TOKENS))
                for length, doc, start in window:
                    name, ids = held[doc]
                    part = ids[4 * start:4 * (start + length)]
                    out.append((name, start, length, zlib.crc32(part), len(ids) // 4, next_id,
                                offset, size, padded, step, part))
                    offset += length
                next_id += 1
            cols = list(zip(*out)) or [[]] * 11
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in cols[:-1]] + [pa.array(cols[-1], pa.binary())],
                names=[f.split()[0] for f in SCHEMA.split(", ")])

        for batch in batches:
            for at in range(0, batch.num_rows, LOT):
                part = batch.slice(at, LOT)
                for name, ids in zip(part.column(0).to_pylist(),
                                     encoder.encode(part.column(1), end_id)):
                    held[seen] = (name, ids)
                    pieces.append((len(held[seen][1]) // 4, seen, 0))
                    seen += 1
                windows, pieces = pack(pieces, tiers)
                yield rows(windows)
                held = {doc: held[doc] for _, doc, _ in pieces}
        if pieces:
            yield rows([pieces])

    limit_batches()
    return docs.select(F.col(f"`{doc_id}`").cast("bigint").alias("doc_id"),
                       F.col(f"`{text}`").alias("text")).mapInArrow(run, SCHEMA)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every token of the ``documents`` table lies in windows of at most 2048 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(docs, bpe.default_file()).drop("ids")


def training_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pipeline stage: the pieces of ``docs`` in training windows, with their ids."""
    return pack_documents(docs, bpe.default_file())
