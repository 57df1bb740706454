"""A wavelet matrix: one integer sequence as succinct bit-planes.

Each plane holds one bit of every symbol, packed; after a plane the zeros move in
front of the ones, in stable order.  Rank on the planes answers access, counting
and occurrence lookup without unpacking the sequence.  All methods take and return
NumPy arrays, so thousands of positions are answered in one call.
"""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    def __init__(self, planes: np.ndarray, length: int):
        """``planes``: one row of packed 64-bit words per bit, the highest bit first."""
        self.planes = planes
        self.length = length
        counts = np.cumsum(np.bitwise_count(planes), axis=1, dtype=np.int64)
        self.ranks = np.concatenate([np.zeros((len(planes), 1), dtype=np.int64), counts], axis=1)
        self.zeros = length - self.ranks[:, -1]

    @classmethod
    def build(cls, symbols: np.ndarray, bits: int) -> WaveletMatrix:
        current = np.asarray(symbols)
        planes = np.zeros((bits, len(current) // 64 + 1), dtype="<u8")
        for level in range(bits):
            ones = (current >> (bits - 1 - level)) & 1 == 1
            packed = np.packbits(ones, bitorder="little")
            planes[level].view(np.uint8)[: len(packed)] = packed
            current = np.concatenate([current[~ones], current[ones]])
        return cls(planes, len(current))

    def to_bytes(self) -> bytes:
        return self.planes.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes, bits: int, length: int) -> WaveletMatrix:
        return cls(np.frombuffer(data, dtype="<u8").reshape(bits, length // 64 + 1), length)

    def _ones_before(self, level: int, positions: np.ndarray) -> np.ndarray:
        word, offset = positions >> 6, (positions & 63).astype(np.uint64)
        inside = self.planes[level][word] & ((np.uint64(1) << offset) - np.uint64(1))
        return self.ranks[level][word] + np.bitwise_count(inside)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """The symbols at ``positions``."""
        positions = np.asarray(positions, dtype=np.int64)
        symbols = np.zeros(len(positions), dtype=np.int64)
        for level in range(len(self.planes)):
            bit = (self.planes[level][positions >> 6] >> (positions & 63).astype(np.uint64)) & np.uint64(1) == 1
            ones = self._ones_before(level, positions)
            positions = np.where(bit, self.zeros[level] + ones, positions - ones)
            symbols = symbols << 1 | bit
        return symbols

    def all_symbols(self) -> np.ndarray:
        """The whole sequence: undoes the stable moves plane by plane."""
        symbols = np.zeros(self.length, dtype=np.uint32)
        for level in reversed(range(len(self.planes))):
            bits = np.unpackbits(self.planes[level].view(np.uint8), count=self.length, bitorder="little").astype(bool)
            before = np.empty_like(symbols)
            zeros = int(self.zeros[level])
            before[~bits] = symbols[:zeros]
            before[bits] = symbols[zeros:] | np.uint32(1 << (len(self.planes) - 1 - level))
            symbols = before
        return symbols

    def mapped(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Where ``positions`` fall after the last plane when followed as ``symbols``."""
        positions = np.asarray(positions, dtype=np.int64)
        for level in range(len(self.planes)):
            bit = (symbols >> (len(self.planes) - 1 - level)) & 1 == 1
            ones = self._ones_before(level, positions)
            positions = np.where(bit, self.zeros[level] + ones, positions - ones)
        return positions

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before the matching position."""
        symbols = np.asarray(symbols)
        return self.mapped(symbols, positions) - self.mapped(symbols, np.zeros(len(symbols), dtype=np.int64))

    def count(self, symbol: int) -> int:
        return int(self.rank(np.array([symbol]), np.array([self.length]))[0])

    def occurrences(self, symbol: int) -> np.ndarray:
        """All positions of ``symbol`` in ascending order (select over every occurrence)."""
        start, stop = self.mapped(np.array([symbol, symbol]), np.array([0, self.length]))
        positions = np.arange(start, stop)
        for level in reversed(range(len(self.planes))):
            bits = np.unpackbits(self.planes[level].view(np.uint8), count=self.length, bitorder="little")
            if symbol >> (len(self.planes) - 1 - level) & 1:
                positions = np.flatnonzero(bits)[positions - self.zeros[level]]
            else:
                positions = np.flatnonzero(bits == 0)[positions]
        return positions
