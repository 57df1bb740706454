"""Encoding with a SentencePiece BPE model by backtracking over longest matches.

Merging pairs one by one is replaced by a left-to-right search.  An Aho-Corasick
automaton finds every vocabulary piece in a stretch of text; the search always
takes the longest piece that is compatible with the one before it, and steps back
when none is.  Two neighbours are compatible when merging their joined text again
gives exactly these two pieces.  A bitfield marks positions known to fail, so no
position is explored twice.

The result equals the library's encoding because a sequence of pieces is the merge
result exactly when all its neighbours are compatible.  Stretches end where no piece
of the vocabulary joins the two characters, so frequent words are encoded once per
task and looked up from then on.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from dwellstat.llm.memory import give_back_memory
from dwellstat.llm.tokenizing import Memo

SPACE = "▁"
CACHED_WORDS = 300_000
SHORT_WORD = 32  # longer ones are always cut where no piece joins two characters
ROWS_AT_ONCE = 500


class PieceEncoder:
    """Encodes text with the model in ``path``, for models with identity normalisation and byte fallback."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        model = self.model
        usable = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.ids = {model.id_to_piece(i): i for i in usable}
        self.priority = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.end = model.eos_id()
        self.joined = {piece[i : i + 2] for piece in self.ids for i in range(len(piece) - 1)}
        self.characters = {piece for piece in self.ids if len(piece) == 1}
        # Pieces in the order in which merging makes them; characters are there from the start.
        merges = sorted((p for p in self.ids if len(p) > 1), key=lambda p: -self.priority[p])
        self.order = dict.fromkeys(self.characters, 0) | {piece: n for n, piece in enumerate(merges, 1)}
        self.halves: dict[str, tuple[str, str]] = {}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            *halves, whole = self.merged(piece, self.halves)
            if not halves and whole == piece:
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        # The next shorter piece that starts in the same way, if any.
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in self.automaton), "") for p in self.automaton}
        self.compatible = lru_cache(1 << 17)(self._compatible)
        self.words = Memo(self._word, CACHED_WORDS)

    def merged(self, text: str, halves: dict[str, tuple[str, str]] | None = None) -> list[str]:
        """The plain merge procedure on a short text: join the best neighbours until none can be joined.

        If the text ends as one piece, ``halves`` gets the two pieces that were joined last.
        """
        parts = list(text)
        while len(parts) > 1:
            best = max(range(len(parts) - 1), key=lambda i: (self.priority.get(parts[i] + parts[i + 1], float("-inf")), -i))
            if parts[best] + parts[best + 1] not in self.priority:
                break
            if halves is not None and len(parts) == 2:
                halves[text] = (parts[0], parts[1])
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def _compatible(self, left: str, right: str) -> bool:
        """Whether merging the joined text gives these two pieces again.

        The merges that made them are undone, latest first.  At no point may the two neighbours at the
        border have had a merge of their own that comes before the one undone last.
        """
        order, limit = self.order, len(self.order) + 1
        while True:
            if order.get(left + right, limit) < limit:
                return False
            if order[left] > order[right]:
                limit = order[left]
                left = self.halves[left][1]
            elif order[right]:
                limit = order[right] + 1  # of equal merges the left one comes first
                right = self.halves[right][0]
            else:
                return True

    def search(self, text: str) -> list[str]:
        """The compatible pieces that cover ``text``, whose characters are all in the vocabulary."""
        longest, compatible, shorter = self.automaton.iter_long, self.compatible, self.shorter
        found = [piece for _, piece in longest(text)]
        if all(map(compatible, found, found[1:])):
            return found  # no step back is needed
        open_positions = (1 << (len(text) + 1)) - 1
        piece, position = found[0], 0
        found.clear()
        while position < len(text):
            while piece and not (open_positions >> (position + len(piece)) & 1 and (not found or compatible(found[-1], piece))):
                piece = shorter[piece]
            if piece:
                found.append(piece)
                position += len(piece)
                piece = next(longest(text, position))[1] if position < len(text) else ""
            else:  # step back and go on with the next shorter piece there
                open_positions &= ~(1 << position)
                piece = found.pop()
                position -= len(piece)
                piece = shorter[piece]
        return found

    def _word(self, text: str) -> bytes:
        known = self.characters.issuperset(text)
        if not (known and len(text) <= SHORT_WORD and text[1:].isalpha()):
            cuts = [i + 1 for i in range(len(text) - 1) if text[i : i + 2] not in self.joined]
            if cuts:
                return b"".join([self.words[text[a:b]] for a, b in zip([0, *cuts], [*cuts, len(text)])])
        # A character outside the vocabulary stands alone.
        return array("i", [self.ids[p] for p in self.search(text)] if known else [self.bytes[b] for b in text.encode("utf-8")]).tobytes()

    def encode(self, text: str | None) -> list[int]:
        """The ids of ``text`` with the end id; NULL counts as empty."""
        if not text:
            return [self.end]
        parts = re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", SPACE + text.replace(" ", SPACE))
        ids = array("i", b"".join(map(self.words.__getitem__, parts))).tolist()
        ids.append(self.end)
        self.words.trim()
        return ids

    def release(self) -> None:
        """Forgets all cached ids, so that a worker that is used again does not keep them."""
        self.words.clear()
        self.words.older = {}
        self.compatible.cache_clear()
        give_back_memory()

    def decode(self, ids: list[int]) -> str:
        return self.model.decode(ids)


@lru_cache(1)
def encoder(path: str) -> PieceEncoder:
    """One encoder per Python worker, kept between tasks."""
    return PieceEncoder(path)


def encode_and_decode(text: Column, model_path: str) -> Column:
    """A struct of ``ids`` (with the end id) and ``decoded``, the text that these ids stand for."""

    @F.pandas_udf("ids array<int>, decoded string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pieces = encoder(model_path)
        try:
            for texts in batches:
                # Ids and decoded texts of a whole batch would take several times the memory of its texts.
                for first in range(0, len(texts), ROWS_AT_ONCE):
                    ids = [pieces.encode(t) for t in texts.iloc[first : first + ROWS_AT_ONCE]]
                    decoded = [pieces.decode(i) for i in ids]
                    yield pd.DataFrame({"ids": [np.array(i, np.int32) for i in ids], "decoded": decoded})
        finally:
            pieces.release()

    return of(text)
