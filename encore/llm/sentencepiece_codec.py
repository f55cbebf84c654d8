"""SentencePiece encoding and decoding with an Aho-Corasick automaton and a one-pass Viterbi.

The automaton of all pieces reads a text once. At each position it reports, along its output links,
every piece that ends there; each one relaxes the best score of that position from the position
where the piece starts. The best path at the end is the encoding. A character that no piece covers
becomes its UTF-8 bytes. In most vocabularies no piece goes on after a word into the next space;
then texts are cut before each run of spaces, and the result for a word is kept for its next
occurrence. Otherwise whole texts are read.

A model of the unigram kind brings log probabilities. A BPE vocabulary has merge ranks only; its
pieces get the log probabilities of Zipf's law by rank.

A null text encodes to null and an empty one to no pieces; decoding returns exactly the text that
was encoded. Rows are independent, so ties, repeated rows and empty tables need no rule of their own,
but of equally good encodings the one with the longest last piece wins.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.frames import with_text_columns

MARK = "▁"  # stands for a space in piece files
CHUNKS = re.compile(r" *[^ ]+| +")
KEPT_WORDS = 300_000
BYTE_COST = 20.0


class Codec(dict):
    """Encoder and decoder of one vocabulary: ``pieces`` maps a piece (with real spaces) to its id
    and log probability, ``byte_ids`` has the ids of the 256 byte pieces. As a dict, it holds the ids of
    words it has met, ``KEPT_WORDS`` at most."""

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: list[int]):
        super().__init__()
        self.byte_ids = byte_ids
        self.bytes_of = {x: p.encode() for p, (x, _) in pieces.items()}
        self.bytes_of |= {x: bytes([b]) for b, x in enumerate(byte_ids)}
        self._automaton = ahocorasick.Automaton()
        for piece, (x, score) in pieces.items():
            self._automaton.add_word(piece, (len(piece), x, score))
        self._automaton.make_automaton()
        self._cut = not any(" " in p.lstrip(" ") for p in pieces)

    def best_path(self, text: str) -> list[int]:
        n = len(text)
        best, back = [0.0] + [-math.inf] * n, [(0, -1)] * (n + 1)
        done = 0  # all positions up to this one are final
        for end, (length, x, score) in self._automaton.iter(text):
            if done < end:
                self._fill(text, best, back, done, end)
                done = end
            score += best[end + 1 - length]
            if score > best[end + 1]:
                best[end + 1], back[end + 1] = score, (end + 1 - length, x)
        self._fill(text, best, back, done, n)
        out: list[int] = []
        while n:
            start, x = back[n]
            if x >= 0:
                out.append(x)
            else:
                out += [self.byte_ids[b] for b in reversed(text[start:n].encode())]
            n = start
        return out[::-1]

    @staticmethod
    def _fill(text: str, best: list[float], back: list[tuple[int, int]], done: int, to: int) -> None:
        """Lets characters without a good piece become bytes, at the positions after ``done``."""
        for at in range(done, to):
            if best[at + 1] < best[at] - BYTE_COST:  # a character has one byte at least
                score = best[at] - BYTE_COST * len(text[at].encode())
                if score > best[at + 1]:
                    best[at + 1], back[at + 1] = score, (at, -1)

    def __missing__(self, chunk: str) -> bytes:
        ids = array("i", self.best_path(" " + chunk)).tobytes()
        if len(self) < KEPT_WORDS and len(chunk) <= 48:
            self[chunk] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.zeros(0, np.int32)
        if not self._cut:  # as every word, the first one follows a space
            return np.array(self.best_path(" " + text), np.int32)
        words = text.split(" ") if "  " not in text else [
            c[1:] for c in CHUNKS.findall(" " + text)]
        return np.frombuffer(b"".join(map(self.__getitem__, words)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode()[1:]


@lru_cache(maxsize=2)
def codec(model_file: str) -> Codec:
    """The codec of this process for a SentencePiece model file."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    scores = [model.get_score(i) for i in plain]
    if all(s == int(s) for s in scores):  # merge ranks; log probabilities have fractions
        scores = [-math.log((k + 1) * (math.log(len(plain)) + 0.5772)) for k in range(len(plain))]
    return Codec({model.id_to_piece(i).replace(MARK, " "): (i, s)
                  for i, s in zip(plain, scores)}, byte_ids)


def encode(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """``docs`` with ``piece_ids``, the encoding of each whole text."""
    def run(texts: pa.Array) -> list:
        own = codec(model_file)
        return [pa.array([None if t is None else own.encode(t)
                          for t in texts.to_pylist()], pa.list_(pa.int32()))]
    return with_text_columns(docs, text, "piece_ids array<int>", run)


def decode(docs: DataFrame, model_file: str, ids: str = "piece_ids") -> DataFrame:
    """``docs`` with ``decoded``, the text of each row's piece ids."""
    old = [c for c in docs.columns if c != "decoded"]

    def run(batches):
        own = codec(model_file)
        for batch in batches:
            column = batch.column(old.index(ids))
            # Row by row: as Python lists, the ids of a batch would take many times their size.
            texts = [own.decode(x.values.to_numpy()) if x.is_valid else None for x in column]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             names=[*old, "decoded"])

    return docs.select(*old).mapInArrow(run, docs.select(*old).withColumn(
        "decoded", F.lit(None).cast("string")).schema)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The piece ids of every document, and whether they decode to the same text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return decode(encode(docs, model), model).select(
        "doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids",
        F.col("decoded").eqNullSafe(F.col("text")).alias("round_trip"))
