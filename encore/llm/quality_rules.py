"""Quality rules: compression bands reject repetitive or incompressible text.

A text's zstandard ratio (bytes over compressed bytes) tells how much it repeats itself. Prose
stays within a band that depends on its length, as short texts compress less. A text is rejected
when its whole ratio leaves the band of its length, or when chunks of ``CHUNK`` bytes that leave
theirs hold over a quarter of it: so a long text can't hide a repetitive or random part in an
average. Very short texts have no band. Two plain rules come first: at least 20 words, and no more
than 30% of the words in repeated windows of 8 words.

Null and empty texts have no words and are rejected. Each row is judged by itself, so copies and
repeated rows get equal verdicts, and an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.frames import free_name, text_function, with_text_columns
from encore.llm.words import mix, ngrams, split_words, text_bytes

# (from this many bytes, least ratio, greatest ratio)
BANDS = ((0, 0.0, float("inf")), (128, 0.0, 2.4), (256, 1.1, 2.4), (512, 1.25, 2.5),
         (1024, 1.35, 2.6), (2048, 1.4, 2.8), (4096, 1.45, 3.0), (16384, 1.5, 3.4))
CHUNK = 4096
WINDOW = 8
SYMBOLS = b"#*$%&|<>"
WORD_SPACE = " \t\n\v\f\r"

FIELDS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, ratio double, odd_chunk_share double, kept boolean")


def in_band(size: int, compressed: int, bands=BANDS) -> bool:
    least, greatest = next((low, high) for start, low, high in reversed(bands) if size >= start)
    return least <= size / max(1, compressed) <= greatest


def compression(text: bytes, compressor: zstandard.ZstdCompressor, bands=BANDS,
                ) -> tuple[float, float, bool]:
    """(ratio of the whole, share of bytes in chunks outside their band, within all limits)."""
    if not text:
        return 0.0, 0.0, True
    whole = len(compressor.compress(text))
    fits, odd = in_band(len(text), whole, bands), 0
    if len(text) > CHUNK:
        for at in range(0, len(text), CHUNK):
            part = text[at:at + CHUNK]
            if not in_band(len(part), len(compressor.compress(part)), bands):
                odd += len(part)
    return len(text) / whole, odd / len(text), fits and 4 * odd <= len(text)


def repeated_words(words) -> np.ndarray:
    """Per text, its words that lie in windows of ``WINDOW`` words found twice or more in it."""
    text, window = ngrams(words, WINDOW)
    first = np.flatnonzero(words.text[:len(words.text) - WINDOW + 1]
                           == words.text[WINDOW - 1:]) if len(text) else text
    key = mix(window + text.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(key)
    same = key[order[1:]] == key[order[:-1]]
    twice = np.zeros(len(key), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    cover = np.zeros(len(words.text) + 1, np.int64)
    np.add.at(cover, first[twice], 1)
    np.add.at(cover, first[twice] + WINDOW, -1)
    return np.bincount(words.text[np.cumsum(cover[:-1]) > 0], minlength=words.n_texts)


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _judge(texts: pa.Array, bands) -> list:
    data, offsets = text_bytes(texts)
    words = split_words(texts, lower=False)
    n_words, n_repeat = words.counts(), repeated_words(words)
    first_byte = (data & 0xC0) != 0x80
    space = np.isin(data, np.frombuffer(WORD_SPACE.encode(), np.uint8))
    word_chars = _per_text(first_byte & ~space, offsets)
    n_symbols = _per_text(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)), offsets)
    n_dup, ratios, odd, fits = [], [], [], []
    compressor, whole = zstandard.ZstdCompressor(level=3), data.tobytes()
    for at, to in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        text = whole[at:to]
        lines = [x for x in text.split(b"\n") if x.strip(WORD_SPACE.encode())]
        n_dup.append(len(lines) - len(set(lines)))
        for out, x in zip((ratios, odd, fits), compression(text, compressor, bands)):
            out.append(x)
    failed = (n_words < 20) | (100 * n_repeat > 30 * n_words)
    return [n_words, word_chars, n_symbols, pa.array(n_dup, pa.int64()), n_repeat, failed,
            pa.array(ratios, pa.float64()), pa.array(odd, pa.float64()),
            ~failed & np.array(fits, bool)]


def judge(docs: DataFrame, text: str = "text", bands=BANDS) -> DataFrame:
    """``docs`` with counts, ratios and the verdict ``kept`` of every whole text."""
    return with_text_columns(docs, text, FIELDS, lambda texts: _judge(texts, bands))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every document of the ``documents`` table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return judge(docs).drop("text")


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pipeline stage: ``docs`` without the rows that the rules reject."""
    verdict = text_function(FIELDS, lambda texts: _judge(texts, BANDS))(F.col("text"))
    name = free_name(docs)
    return docs.select("*", verdict.alias(name)).filter(f"{name}.kept").select(*docs.columns)
