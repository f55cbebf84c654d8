"""Periodic runs of words, found by recursive frequency splitting.

A run is a stretch of words that repeats with a smallest period of q words, at least four times over
and at least six words long, and that no neighbouring word extends. Each word of a run occurs in it
four times or more. So words that a segment (at first a whole text) holds less than four times split it,
the parts are segments of their own in which further words have become rare, and so on until nothing
splits any more. In ordinary prose nearly nothing is left then.

The remaining segments are scanned for lags. For periods from P to 2P - 1, each sequence of 2P words is
compared with its next occurrence: inside a run that is one period ahead, never less, and a stretch of
equal lags is a run. Sequences of 2, 4, 8... words get numbers made from those of their halves, so a
segment of m words takes about m log² m steps, whatever its periods.

Words are runs of characters other than space and control white space, and equal only if written
alike. Null and empty texts have no words and no runs. Rows are judged by themselves, so repeated rows
get equal results, null ids stay null, and an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.frames import with_text_columns
from encore.llm.words import Words, split_words

TIMES = 4
SHORTEST = 6
RUNS = "array<struct<start: long, length: long, period: long>>"


def _segments(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that frequency splitting leaves, and the segment of each."""
    _, word = np.unique(words.hash, return_inverse=True)
    at, segment = np.arange(len(word)), words.text.astype(np.int64)
    n_words = int(word.max(initial=0)) + 1
    while len(at):
        _, same, n = np.unique(segment * n_words + word[at], return_inverse=True, return_counts=True)
        often = n[same] >= TIMES
        left, old = at[often], segment[often]
        new = np.ones(len(left), bool)
        new[1:] = (np.diff(left) > 1) | (old[1:] != old[:-1])
        segment = np.cumsum(new) - 1
        long = np.bincount(segment)[segment] >= SHORTEST if len(left) else often[:0]
        left, segment = left[long], segment[long]
        if len(left) == len(at):
            break
        at = left
    return at, segment


def find_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word (counted over all texts), length and period of every run."""
    at, segment = _segments(words)
    found = []
    if len(at):
        places = np.arange(len(at))
        sizes = np.bincount(segment)
        size = sizes[segment]
        end = np.cumsum(sizes)[segment]  # of the segment, in places
        _, hashes = np.unique(words.hash[at], return_inverse=True)
        _, name = np.unique(segment * len(at) + hashes, return_inverse=True)
        period = 1
        while True:
            span = 2 * period
            whole = np.flatnonzero((places + span <= end) & (size >= 2 * span))
            if not len(whole):
                break
            _, names = np.unique(name[whole] * len(at) + name[whole + period], return_inverse=True)
            name = np.full(len(at), -1)
            name[whole] = names
            order = whole[np.argsort(names, kind="stable")]
            again = name[order[1:]] == name[order[:-1]]
            lag = np.zeros(len(at), np.int64)
            lag[order[:-1][again]] = np.diff(order)[again]
            stretch = np.flatnonzero((lag >= period) & (lag < span))
            if len(stretch):
                new = np.ones(len(stretch), bool)
                new[1:] = (np.diff(stretch) > 1) | (np.diff(lag[stretch]) != 0)
                first = np.flatnonzero(new)
                q = lag[stretch[first]]
                length = np.diff(np.append(first, len(stretch))) + span - 1 + q
                enough = length >= np.maximum(SHORTEST, TIMES * q)
                found.append(np.stack([at[stretch[first]], length, q])[:, enough])
            period = span
    runs = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    start, length, q = runs[:, np.lexsort((runs[2], runs[0]))]
    return start, length, q


def _collapsed(words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space each."""
    start, end, text = words.start[keep], words.end[keep], words.text[keep]
    data, edges = words.data.copy(), np.zeros(len(words.data) + 1, np.int8)
    later = np.zeros(len(text), bool)
    later[1:] = text[1:] == text[:-1]
    data[start[later] - 1] = 32
    edges[start - later] += 1
    edges[end] -= 1
    taken = data[np.cumsum(edges[:-1], dtype=np.int8) > 0]
    sizes = np.bincount(text, end - start + later, minlength=words.n_texts).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), words.n_texts, [None, pa.py_buffer(
        np.concatenate([[0], np.cumsum(sizes)]).tobytes()), pa.py_buffer(taken.tobytes())]
        ).cast(pa.string())


def _report(texts: pa.Array) -> list:
    words = split_words(texts, lower=False)
    start, length, period = find_runs(words)
    counts = words.counts()
    inside = np.zeros(len(words.hash) + 1, np.int64)
    np.add.at(inside, start + period, 1)
    np.add.at(inside, start + length, -1)
    text = words.text[start]
    offsets = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(texts)))])
    runs = pa.StructArray.from_arrays(
        [pa.array(start - (np.cumsum(counts) - counts)[text]), pa.array(length), pa.array(period)],
        names=["start", "length", "period"])
    return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs),
            _collapsed(words, np.cumsum(inside[:-1]) == 0)]


def with_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``runs`` (start, length and period in words, by start, then period) and
    ``collapsed``: the text's words without those that only repeat the first period of a run."""
    return with_text_columns(docs, text, f"runs {RUNS}, collapsed string", _report)


def summarise_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: doc_id, n_runs, the longest run (start, length, period, exponent_milli: its number
    of periods in thousandths; null without runs), and digests of all runs and of the collapsed text."""
    found = with_runs(docs.select(F.col(f"`{doc_id}`").alias("doc_id"),
                                  F.col(f"`{text}`").alias("text")))
    # The greatest length comes first, then the smallest start and period.
    top = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    line = F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.select("doc_id", "collapsed", F.size("runs").cast("bigint").alias("n_runs"),
                         top.alias("top"), F.array_join(line, "").alias("lines"))
            .select("doc_id", "n_runs", (-F.col("top.start")).alias("start"), "top.length",
                    (-F.col("top.period")).alias("period"),
                    F.floor(F.lit(-1000) * F.col("top.length") / F.col("top.period"))
                    .cast("bigint").alias("exponent_milli"),
                    F.sha2("lines", 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
