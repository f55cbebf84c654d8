"""Words of Arrow text columns as 64-bit hashes, found with numpy over whole batches.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. A-Z are lower-cased by default. Null texts have no words. Work arrays over bytes
stay near ``CHUNK`` bytes long however long one text is, so memory follows the words, not 8 times
the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: list[np.ndarray] = []

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Words:
    """Words of ``n_texts`` texts in order: text index, hash, and byte span in ``data``."""

    n_texts: int
    text: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray

    def counts(self) -> np.ndarray:
        return np.bincount(self.text, minlength=self.n_texts).astype(np.int64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def text_slices(texts: pa.Array, max_bytes: int = 1 << 20) -> Iterator[tuple[int, pa.Array]]:
    """(first index, slice) pairs of at most ``max_bytes`` of text, or of one longer text."""
    size = np.nan_to_num(np.asarray(
        pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=float))
    ends, at = np.cumsum(size), 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield at, texts.slice(at, to - at)
        at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and the n + 1 offsets of the texts (null: empty)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    first, last = int(offsets[0]), int(offsets[-1])
    raw = np.frombuffer(data, np.uint8, last)[first:] if last > first else np.zeros(0, np.uint8)
    return raw, offsets - first


def _power_tables(n: int) -> list[np.ndarray]:
    if not _powers or len(_powers[0]) < n:
        ones = np.ones(max(n, CHUNK) * 2, np.uint64)
        _powers[:] = [np.cumprod(np.concatenate([ones[:1], ones[1:] * np.uint64(b)]))
                      for b in (_BASE, _BASE_INVERSE)]
    return _powers


def split_words(texts: pa.Array, lower: bool = True) -> Words:
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    first = 0
    while first < len(data):
        last = min(first + CHUNK, len(data))
        while last < len(data) and not _SPACE[data[last]]:  # never cut a word
            step = np.flatnonzero(_SPACE[data[last:last + 4096]])
            last = last + int(step[0]) if len(step) else min(last + 4096, len(data))
        part = data[first:last]
        inside = np.zeros(len(part) + 2, bool)
        inside[1:-1] = ~_SPACE[part]
        edge = np.zeros(len(part) + 1, bool)  # a text starts here
        own = offsets[np.searchsorted(offsets, first):np.searchsorted(offsets, last)] - first
        edge[own] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
        power, inverse = _power_tables(len(part))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * power[:len(part)], out=sums[1:])
        found.append((mix((sums[ends] - sums[starts]) * inverse[starts]),
                      starts + first, ends + first))
        first = last
    if found:
        hashes, starts, ends = (np.concatenate(x) for x in zip(*found))
    else:
        hashes, starts, ends = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    text = np.searchsorted(offsets, starts, side="right") - 1
    return Words(len(texts), text, hashes, starts, ends, data)


def ngrams(words: Words, n: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(text index, hash) of every run of ``n`` words; ``short``: a text with fewer words gives
    its whole word sequence as one."""
    k = len(words.hash)
    at = np.arange(max(0, k - n + 1))
    at = at[words.text[at] == words.text[at + n - 1]] if len(at) else at
    text, out = words.text[at], _sequence(words.hash, at, n)
    if short:
        counts = words.counts()
        first = np.cumsum(counts) - counts
        for m in range(1, n):
            own = np.flatnonzero(counts == m)
            text = np.concatenate([text, own])
            out = np.concatenate([out, _sequence(words.hash, first[own], m)])
    return text, out


def _sequence(hashes: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    out = np.full(len(at), n, np.uint64)
    for i in range(n):
        out = (out + hashes[at + i]) * np.uint64(_BASE)
        out ^= out >> np.uint64(29)
    return mix(out)
