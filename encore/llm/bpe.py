"""Byte-level BPE ids of whole texts through the tokenizers library, encoding each word once.

Byte-level BPE never merges across a space that follows another character, nor from an ASCII letter
into punctuation. Texts are cut there, and the ids of each different part are kept for the next
time it comes. The words of a few megabytes of text are looked up together, each different one once.
Cutting there changes no id; the tests compare with encoding the whole text.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from encore.llm.words import text_slices

BEFORE_SPACE = re.compile(r"(?<=\S)(?= )")
AFTER_LETTER = re.compile(r"(?<=[A-Za-z])(?=[.,!?;:\n])")
CUT = "\0"
# What keeps a text from being cut by Arrow: two spaces in a row or the cutting mark.
ODD = r"[\s\v\x1c-\x1f\x{85}\p{Z}]{2}|\x00"
KEPT_PARTS = 250_000
SLICE_BYTES = 1 << 22
# How byte-level vocabularies write bytes: printable ones as themselves, the others from U+0100 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_SIGNS = {b: 0x100 + i for i, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}
SPACE_SIGN = chr(BYTE_SIGNS[32])
LONGEST_KEPT = 48


class PartIds(dict):
    """Little-endian unsigned 32-bit ids by part of a text. When ``KEPT_PARTS`` are held, they become
    the older ones, of which those still in use are taken over and the rest is forgotten."""

    def __init__(self, path: str):
        super().__init__()
        self._older: dict[str, bytes] = {}
        self._tokenizer = Tokenizer.from_file(path)
        self._split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = self._tokenizer.model.tokenize
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._has_word = any(s.strip().isalpha() for s in self._special)

    def _ids(self, part: str) -> list[int]:
        if any(s in part for s in self._special):
            return self._tokenizer.encode(part, add_special_tokens=False).ids
        return [t.id for piece, _ in self._split(part) for t in self._merge(piece)]

    def __missing__(self, part: str) -> bytes:
        spaced = part[:1] == " "
        word = part[1:] if spaced else part
        ids = self._older.get(part)
        if ids is None and word.isalpha() and not self._has_word:  # nothing to split
            signs = word if word.isascii() else (
                word.encode().decode("latin-1").translate(BYTE_SIGNS))
            ids = array("I", [t.id for t in self._merge(SPACE_SIGN + signs if spaced else signs)])
            ids = ids.tobytes()
        elif ids is None:
            finer = AFTER_LETTER.split(part)
            if len(finer) > 1:
                return b"".join([self[x] for x in finer])
            ids = array("I", self._ids(part)).tobytes()
        if len(part) <= LONGEST_KEPT:
            if len(self) >= KEPT_PARTS:
                self._older = dict(self)
                self.clear()
            self[part] = ids
        return ids

    def encode(self, texts: pa.Array, end: int) -> Iterator[bytes]:
        """The ids of each text (null: none) as bytes, with the id ``end`` after them."""
        for _, part in text_slices(texts, SLICE_BYTES):
            part = pc.fill_null(part, "")
            odd = pc.match_substring_regex(part, ODD)
            plain = self._encode_plain(part.filter(pc.invert(odd)), end)
            if not pc.any(odd).as_py():
                yield from plain
                continue
            for text, is_odd in zip(part, odd.to_pylist()):
                yield (b"".join(map(self.__getitem__, BEFORE_SPACE.split(text.as_py())))
                       + end.to_bytes(4, "little")) if is_odd else next(plain)

    def _encode_plain(self, texts: pa.Array, end: int) -> Iterator[bytes]:
        """``encode`` for texts without two spaces in a row and without ``CUT``."""
        cut = pc.replace_substring(texts, " ", CUT + " ")
        cut = pc.split_pattern(pc.replace_substring_regex(
            cut, "([A-Za-z])([.,!?;:\n])", rf"\1{CUT}\2"), CUT)
        offsets, parts = cut.offsets.to_numpy(), cut.values.dictionary_encode()
        # One entry for each different part, and one for the end.
        entries = list(map(self.__getitem__, parts.dictionary.to_pylist()))
        which = np.insert(parts.indices.to_numpy(), offsets[1:], len(entries))
        entries.append(end.to_bytes(4, "little"))
        pool = np.frombuffer(b"".join(entries), "<u4")
        sizes = np.fromiter(map(len, entries), np.int64, len(entries)) // 4
        starts, n = (np.cumsum(sizes) - sizes)[which], sizes[which]
        after = np.cumsum(n)
        ids = pool[np.repeat(starts - after + n, n) + np.arange(after[-1] if len(n) else 0)].tobytes()
        last = 0
        for to in after[offsets[1:] + np.arange(len(texts))].tolist():
            yield ids[4 * last:4 * to]
            last = to


@lru_cache(maxsize=2)
def encoder(path: str) -> PartIds:
    """The encoder of this process for a tokenizer file."""
    return PartIds(path)


def default_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
