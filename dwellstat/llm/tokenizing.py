"""Whole-text encoding with a ``tokenizers`` file, cached per chunk of text.

Both kinds of tokenizer used here split a text before merging, and never across a
boundary between a chunk and the white space after it.  So a text's ids are the ids
of its chunks in a row, and a chunk seen before is looked up, not encoded again.
"""

from __future__ import annotations

import re
import sys
from array import array
from codecs import charmap_decode
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from dwellstat.llm.memory import give_back_memory

CACHED_CHUNKS = 400_000
_CHUNKS_WITH_SPACE = re.compile(rb"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+$")
_SPACES_BEYOND_ASCII = (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
_OTHER_SPACE = re.compile("[" + "".join(map(chr, _SPACES_BEYOND_ASCII)) + "]")


# How the two kinds of tokenizer split text of ASCII and accented Latin letters before merging.
_LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
_WORD_PARTS = re.compile(rf"'(?:[stmd]|re|ve|ll)|[{_LATIN}]+|[0-9]|[^\s{_LATIN}0-9]+")
_BYTE_PARTS = re.compile(rf"'(?:[stmd]|re|ve|ll)| ?[{_LATIN}]+| ?[0-9]+| ?[^\s{_LATIN}0-9]+|\s+(?!\S)|\s+")
_ONLY_LATIN = re.compile(rf"\n*[ -~{_LATIN}]*")
# Both write every byte as a visible character.
_VISIBLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_LEVEL = {b: 0x100 + n for n, b in enumerate(b for b in range(0x100) if b not in _VISIBLE_BYTES)}
_BYTE_CHARACTERS = "".join(chr(_BYTE_LEVEL.get(b, b)) for b in range(0x100))
_UNUSUAL_SPACE = (b"  ", b"\n\n", b"\n ", b" \n", b"\t", b"\r", b"\v", b"\f", b"\0")


class Memo(dict):
    """Computes missing values and keeps at least the last ``limit`` of them between calls of ``trim``."""

    def __init__(self, compute: Callable, limit: int = CACHED_CHUNKS):
        super().__init__()
        self.compute, self.limit, self.older = compute, limit, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        self[key] = value
        return value

    def trim(self) -> None:
        if len(self) > self.limit:
            self.older = dict(self)
            self.clear()


class ChunkEncoder:
    """``keeps_space``: white space is part of the tokens, as in byte-level vocabularies."""

    def __init__(self, path: str, keeps_space: bool, cached: int = CACHED_CHUNKS):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.keeps_space = keeps_space
        self.special = tuple(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        self.chunks, self.pieces = Memo(self._chunk, cached), Memo(self._piece, cached)

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _piece(self, piece: str) -> bytes:
        ids = array("I", [t.id for t in self.model.tokenize(piece)])
        if sys.byteorder == "big":
            ids.byteswap()
        return ids.tobytes()

    def _part(self, part: bytes) -> bytes:
        """The ids of a piece that is not yet written in visible characters."""
        return self._piece(charmap_decode(part, "strict", _BYTE_CHARACTERS)[0])

    def _parts(self, chunk: bytes, parts: list[str]) -> bytes:
        """The ids of a chunk that splits into ``parts``, each of which would also be a chunk by itself."""
        if len(parts) == 1:
            part = parts[0].encode("utf-8")
            return self._part(part) if part == chunk else self.chunks[part]
        return b"".join([self.chunks[part.encode("utf-8")] for part in parts])

    def _chunk(self, chunk: bytes) -> bytes:
        if self.keeps_space:
            if chunk.isalpha() or (chunk[:1] == b" " and chunk[1:].isalpha()):
                return self._part(chunk)  # a plain word of ASCII letters, with the blank before it, is one piece
        elif chunk.isalpha():
            return self._part(chunk) if chunk.islower() else self.chunks[chunk.lower()]
        text, tokenizer = chunk.decode("utf-8"), self.tokenizer
        if "<" in text and any(s in text for s in self.special):
            return self._whole(text)
        if not self.keeps_space and text.isascii() and text.isprintable():
            return self._parts(chunk, _WORD_PARTS.findall(text.lower()))
        if _ONLY_LATIN.fullmatch(text) and "İ" not in text:  # its lower case is two characters
            return self._parts(chunk, _BYTE_PARTS.findall(text) if self.keeps_space else _WORD_PARTS.findall(text.lower()))
        if tokenizer.normalizer is not None:
            text = tokenizer.normalizer.normalize_str(text)
        return b"".join([self.pieces[piece] for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)])

    def release(self) -> None:
        """Forgets all cached ids, so that a worker that is used again does not keep them."""
        for memo in (self.chunks, self.pieces):
            memo.clear()
            memo.older = {}
        give_back_memory()

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text as little-endian unsigned 32-bit integers; NULL counts as empty."""
        if not text:
            return b""
        data = text.encode("utf-8")
        if not self.keeps_space:
            parts = data.split()
        elif not text.isascii() and _OTHER_SPACE.search(text):
            return self._whole(text)
        elif any(space in data for space in _UNUSUAL_SPACE):
            parts = _CHUNKS_WITH_SPACE.findall(data)
        else:  # without runs of white space, every blank and line break can start a chunk
            parts = data.replace(b" ", b"\0 ").replace(b"\n", b"\0\n").split(b"\0")
        ids = b"".join(map(self.chunks.__getitem__, parts))
        self.chunks.trim()
        self.pieces.trim()
        return ids


@lru_cache(2)
def chunk_encoder(path: str, keeps_space: bool, cached: int = CACHED_CHUNKS) -> ChunkEncoder:
    """One encoder per Python worker, kept between tasks."""
    return ChunkEncoder(path, keeps_space, cached)
