"""An FM-index over a sequence of symbols, for passages of a fixed length.

The Burrows-Wheeler transform is held in a wavelet matrix.  Backward search extends a
passage to the left one symbol at a time and keeps the range of suffixes that start
with it; all passages advance together as NumPy arrays.
"""

from __future__ import annotations

import numpy as np

from dwellstat.llm.wavelet import WaveletMatrix


def sorted_suffixes(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes, ordered by their first ``depth`` symbols, then by position."""
    ranks = np.unique(symbols, return_inverse=True)[1].astype(np.int64) + 1
    order, known = np.argsort(ranks, kind="stable"), 1
    while known < depth and len(symbols):
        step = min(known, depth - known)
        after = np.zeros_like(ranks)
        after[: len(ranks) - step] = ranks[step:]
        keys = ranks * (len(ranks) + 1) + after
        order = np.argsort(keys, kind="stable")
        ranks = np.empty_like(ranks)
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=keys[order[:1]]) != 0) + 1
        known += step
    return order


class FMIndex:
    def __init__(self, symbols: np.ndarray, depth: int):
        """``symbols``: small non-negative integers, the last one an end mark that no passage contains.

        Answers passages of up to ``depth`` symbols.
        """
        self.symbols = symbols
        self.suffixes = sorted_suffixes(symbols, depth)
        bits = max(1, int(symbols.max(initial=0)).bit_length())
        self.wavelet = WaveletMatrix.build(symbols[self.suffixes - 1], bits)
        counts = np.bincount(symbols, minlength=1 << bits)
        self.first = np.cumsum(counts) - counts
        every = np.arange(1 << bits)
        self.base = self.wavelet.mapped(every, np.zeros(len(every), dtype=np.int64))

    def _step(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        return self.first[symbol] + self.wavelet.mapped(symbol, position) - self.base[symbol]

    def repeated(self, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Those of the passages at ``starts`` that occur more than once, with their suffix ranges.

        A passage leaves the search as soon as its matching statistic is settled: when the part
        read so far occurs only where it stands.
        """
        low, high = np.zeros(len(starts), dtype=np.int64), np.full(len(starts), len(self.symbols), dtype=np.int64)
        for offset in range(length - 1, -1, -1):
            symbol = self.symbols[starts + offset]
            low, high = self._step(symbol, low), self._step(symbol, high)
            open_ = high - low > 1
            starts, low, high = starts[open_], low[open_], high[open_]
        return starts, low, high

    def with_earlier_copy(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Those of the passages at ``starts`` that also occur at a smaller position."""
        starts, low, high = self.repeated(starts, length)
        if not len(starts):
            return starts
        ranges, which = np.unique(low, return_inverse=True)
        stops = np.zeros(len(ranges), dtype=np.int64)
        stops[which] = high
        bounds = np.column_stack([ranges, stops]).ravel()
        earliest = np.minimum.reduceat(np.append(self.suffixes, len(self.symbols)), bounds)[::2]
        return starts[earliest[which] < starts]
