"""Language-model scores by deleted interpolation of word pairs, words and a uniform share.

The probability of a word after another mixes three estimates: how often the pair occurs among all
uses of the first word, how often the second word occurs at all, and one over the vocabulary. The
mixture weights depend on how frequent the first word is, in buckets of powers of two. Expectation-
maximisation finds them on held-out counts: each training token is scored with itself deleted from
all counts.

Texts are cut into blocks of some megabytes. A block sends each of its different words and pairs once,
as hashes with counts, to the range of hashes they belong to; there the counts of all blocks are
added up and each block gets back the totals of what it sent. So no task holds the whole model, and a
frequent word costs one entry per block.

A text is its lower-cased words and one end token, which also stands before the first word. Null and
empty texts are the end alone. Repeated rows are scored and counted each; rows with a null id are
learned from. Without training rows, all tokens are unknown and the weights stay uniform. An empty table
gives an empty result.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.frames import stored
from encore.llm.words import mix, split_words, text_slices

BLOCK_BYTES = 1 << 23
RANGE_KEYS = 2_000_000  # keys that one range gets, about
END = np.uint64(0x656E64206F662074)
BUCKETS = 20
PAIR_CELLS, WORD_CELLS = 50, 34  # half and whole powers of two; the first cell is zero

BLOCKS = ("block long, doc_ids array<long>, held_out binary, lengths binary, words binary, "
          "tokens binary, n_keys long")


def _pack(x: np.ndarray) -> bytes:
    """Integers as compressed byte planes: high bytes are mostly zero."""
    planes = np.ascontiguousarray(x.view(np.uint8).reshape(len(x), x.itemsize).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _unpack(x: bytes, dtype) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(x), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, -1).T).reshape(-1).view(dtype)


def _blocks(docs: DataFrame) -> DataFrame:
    """Texts as indices into their block's words; the most frequent words have small indices."""
    def run(batches):
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at, texts in text_slices(batch.column("text"), BLOCK_BYTES):
                words = split_words(texts)
                counts = words.counts()
                ends = np.cumsum(counts)
                tokens, place, n = np.unique(np.insert(words.hash, ends, END),
                                             return_inverse=True, return_counts=True)
                order = np.argsort(-n, kind="stable")
                rank = np.empty(len(order), np.uint32)
                rank[order] = np.arange(len(order))
                part = batch.slice(at, len(texts))
                row = {"words": tokens[order], "tokens": rank[place.ravel()],
                       "lengths": (counts + 1).astype(np.uint32)}
                held_out = part.column("held_out").to_numpy(zero_copy_only=False)
                n_keys = sum(len(k) for k, _, _ in _keys(row, held_out))
                yield pa.RecordBatch.from_pylist([{
                    "block": block, "doc_ids": part.column("doc_id").to_pylist(),
                    "held_out": held_out.astype(np.uint8).tobytes(), "n_keys": n_keys,
                    **{k: _pack(v) for k, v in row.items()}}], schema=SCHEMA)
                block += 1
    return docs.mapInArrow(run, BLOCKS)


SCHEMA = pa.schema([("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                    *[(k, pa.binary()) for k in ("held_out", "lengths", "words", "tokens")],
                    ("n_keys", pa.int64())])


def _read(row: dict) -> tuple[dict[str, np.ndarray], np.ndarray]:
    return ({"words": _unpack(row["words"], np.uint64), "tokens": _unpack(row["tokens"], np.uint32),
             "lengths": _unpack(row["lengths"], np.uint32)},
            np.frombuffer(row["held_out"], np.uint8).astype(bool))


def _before(block: dict[str, np.ndarray]) -> np.ndarray:
    """The token before each token; a text starts after an end."""
    tokens, ends = block["tokens"], np.cumsum(block["lengths"])
    before = np.roll(tokens, 1)
    before[ends[:-1]] = tokens[ends[0] - 1]
    before[0] = tokens[ends[0] - 1]
    return before


def _keys(block: dict[str, np.ndarray], held_out: np.ndarray) -> list[tuple]:
    """For words and for pairs: the different hashes in order, each token's index among them, and
    how often each occurs in training texts."""
    train = np.repeat(~held_out, block["lengths"])
    words, tokens = block["words"], block["tokens"]
    order = np.argsort(words)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    pairs = mix(words[_before(block)] * np.uint64(0x9E3779B97F4A7C15) + words[tokens])
    pair_keys, pair_place = np.unique(pairs, return_inverse=True)
    return [(keys, at, np.bincount(at[train], minlength=len(keys)).astype(np.uint32))
            for keys, at in ((words[order], place[tokens]), (pair_keys, pair_place.ravel()))]


def _totals(blocks: DataFrame, bits: int) -> DataFrame:
    """block, kind (0: words, 1: pairs), range, totals over all blocks, and in one row of each range
    how many different keys of the kind occur in training."""
    def send(batches):
        for batch in batches:
            for row in batch.to_pylist():
                out = []
                for kind, (keys, _, n) in enumerate(_keys(*_read(row))):
                    cuts = np.searchsorted(keys, np.arange(1, 1 << bits, dtype=np.uint64)
                                           << np.uint64(64 - bits)) if bits else []
                    # In a range, the next 48 bits tell keys apart.
                    rest = ((keys << np.uint64(bits)) >> np.uint64(16)).view(np.uint8)
                    rest = rest.reshape(-1, 8)[:, :6]
                    for part, (k, c) in enumerate(zip(np.split(rest, cuts), np.split(n, cuts))):
                        out.append((part, row["block"], kind, k.tobytes(), _pack(c)))
                yield _batch(out, ("range", "block", "kind", "keys", "counts"))

    def add(table: pa.Table) -> pa.Table:
        rows, out = table.to_pylist(), []
        for kind in (0, 1):
            own = [r for r in rows if r["kind"] == kind]
            sizes = [len(r["keys"]) // 6 for r in own]
            wide = np.zeros((sum(sizes), 8), np.uint8)
            wide[:, :6] = np.frombuffer(b"".join(r["keys"] for r in own), np.uint8).reshape(-1, 6)
            _, place = np.unique(wide.view(np.uint64).ravel(), return_inverse=True)
            n = np.concatenate([_unpack(r["counts"], np.uint32) for r in own]) if own else []
            total = np.bincount(place, n).astype(np.uint64)
            known = int((total > 0).sum())
            for r, part in zip(own, np.split(total[place], np.cumsum(sizes)[:-1])):
                out.append((r["block"], kind, r["range"], _pack(part), known))
                known = 0
        return pa.Table.from_batches([_batch(out, ("block", "kind", "range", "totals", "known"))])

    return (blocks.mapInArrow(send, "range long, block long, kind long, keys binary, counts binary")
            .groupBy("range").applyInArrow(
                add, "block long, kind long, range long, totals binary, known long"))


def _batch(rows: list[tuple], names: tuple[str, ...]) -> pa.RecordBatch:
    binary = {"keys", "counts", "totals"}
    return pa.RecordBatch.from_arrays(
        [pa.array([r[i] for r in rows], pa.binary() if c in binary else pa.int64())
         for i, c in enumerate(names)], names=list(names))


def _token_counts(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each token in a block with its answers: the training counts of its pair, of the word
    before and of itself; whether its text is held out; and the lengths of the texts."""
    block, held_out = _read(row)
    answers = sorted(row["answers"], key=lambda a: (a["kind"], a["range"]))
    totals = [np.concatenate([_unpack(a["totals"], np.uint64) for a in answers if a["kind"] == k])
              for k in (0, 1)]
    (_, word_at, _), (_, pair_at, _) = _keys(block, held_out)
    word = totals[0][word_at].astype(np.int64)
    by_token = np.zeros(len(block["words"]), np.int64)
    by_token[block["tokens"]] = word
    return (totals[1][pair_at].astype(np.int64), by_token[_before(block)], word,
            np.repeat(held_out, block["lengths"]), block["lengths"].astype(np.int64))


def _bucket(context: np.ndarray) -> np.ndarray:
    return np.minimum(np.frexp(context.astype(float))[1], BUCKETS - 1)


def _statistics(answered: DataFrame, n: int) -> np.ndarray:
    """How many training tokens have which pair and word estimate by context bucket, each with the
    token itself deleted from the counts."""
    shape = (BUCKETS, PAIR_CELLS, WORD_CELLS)

    def run(batches):
        sums = np.zeros(math.prod(shape), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                pair, context, word, held_out, _ = _token_counts(row)
                pair, context, word = (x[~held_out] - 1 for x in (pair, context, word))
                with np.errstate(divide="ignore", invalid="ignore"):
                    p = np.log2(pair / np.maximum(context, 1))
                    q = np.log2(word / max(1, n - 1))
                i = np.where(pair > 0, np.clip(np.round(-2 * p) + 1, 1, PAIR_CELLS - 1), 0)
                j = np.where(word > 0, np.clip(np.round(-q) + 1, 1, WORD_CELLS - 1), 0)
                sums += np.bincount(np.ravel_multi_index(
                    (_bucket(context), i.astype(int), j.astype(int)), shape), minlength=len(sums))
        at = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums[at])], names=["cell", "n"])

    out = np.zeros(math.prod(shape))
    for r in answered.mapInArrow(run, "cell long, n long").groupBy("cell").agg(
            F.sum("n").alias("n")).collect():
        out[r["cell"]] = r["n"]
    return out.reshape(shape)


def mixture_weights(statistics: np.ndarray, unknown: float, rounds: int = 60) -> np.ndarray:
    """Weights (context bucket x pair, word, uniform) that make the held-out counts most likely."""
    pair = np.concatenate([[0], 2.0 ** (-np.arange(PAIR_CELLS - 1) / 2)])[:, None]
    word = np.concatenate([[0], 2.0 ** -np.arange(WORD_CELLS - 1.0)])[None, :]
    parts = np.stack([pair + 0 * word, word + 0 * pair, np.full((PAIR_CELLS, WORD_CELLS), unknown)])
    weights = np.full((BUCKETS, 3), 1 / 3)
    for b in range(BUCKETS):
        if statistics[b].sum():
            for _ in range(rounds):
                share = weights[b][:, None, None] * parts
                share *= statistics[b] / share.sum(axis=0)
                weights[b] = share.sum(axis=(1, 2)) / statistics[b].sum()
    # Every word must stay possible.
    weights = np.maximum(weights, 1e-6 * np.array([0, 1, 1]))
    return weights / weights.sum(axis=1, keepdims=True)


def score_texts(docs: DataFrame) -> DataFrame:
    """Scores ``docs`` (doc_id, text, held_out) by a model of the texts that are not held out."""
    blocks = stored(_blocks(docs), "token-blocks")
    keys = blocks.agg(F.sum("n_keys")).first()[0] or 0
    bits = max(0, math.ceil(math.log2(max(1, keys) / RANGE_KEYS)))
    totals = stored(_totals(blocks, bits), "totals")
    known = totals.filter("kind = 0").agg(F.sum("known")).first()[0] or 0
    answers = totals.groupBy("block").agg(
        F.collect_list(F.struct("kind", "range", "totals")).alias("answers"))
    answered = blocks.join(answers, "block")
    n = _training_tokens(blocks)
    unknown = 1 / (known + 1)
    weights = mixture_weights(_statistics(answered, n), unknown)

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                pair, context, word, held_out, lengths = _token_counts(row)
                starts = np.cumsum(lengths) - lengths
                w = weights[_bucket(context)]
                p = (w[:, 0] * pair / np.maximum(context, 1) + w[:, 1] * word / max(1, n)
                     + w[:, 2] * unknown)
                base = np.log10((word + 0.5) / (n + 0.5 * (known + 1)))
                sums = [np.add.reduceat(x, starts) for x in (word > 0, base, np.log10(p))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(held_out[starts]),
                     pa.array(lengths), pa.array(sums[0].astype(np.int64)),
                     pa.array(np.full(len(lengths), n)), pa.array(sums[1]), pa.array(sums[2])],
                    names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens",
                           "base_score", "score"])

    return answered.mapInArrow(run, "doc_id long, held_out boolean, n_tokens long, n_known long, "
                                    "train_tokens long, base_score double, score double")


def _training_tokens(blocks: DataFrame) -> int:
    def run(batches):
        for batch in batches:
            n = 0
            for held_out, lengths in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                n += int(_unpack(lengths, np.uint32)[np.frombuffer(held_out, np.uint8) == 0].sum())
            yield pa.RecordBatch.from_arrays([pa.array([n])], names=["n"])
    return blocks.select("held_out", "lengths").mapInArrow(run, "n long").agg(
        F.sum("n")).first()[0] or 0


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; one in five, by a hash of the id, is held out of the model."""
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        F.col("doc_id").cast("bigint").alias("doc_id"), "text",
        F.coalesce(fold == 1, F.lit(False)).alias("held_out"))
    return score_texts(docs)
