"""A wavelet matrix over token ids: bit-planes that answer access, count and lookup without being unpacked.

Plane k holds bit ``bits - 1 - k`` of every id, after a stable partition of the sequence by the bits above it. Running
counts of ones at every ``BLOCK`` bits make rank a table look-up and select a binary search.
"""

from __future__ import annotations

import numpy as np

BLOCK = 512


class WaveletMatrix:
    """``n`` ids of ``len(planes)`` bits; ``planes`` and ``ranks`` are the buffers that a shard file stores."""

    def __init__(self, n: int, planes: list[bytes], ranks: list[bytes]):
        self.n = n
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.ranks = [np.frombuffer(r, np.uint32) for r in ranks]

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        """Index the ids, all below ``2 ** bits``."""
        ids = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        planes, ranks = [], []
        for bit in range(bits - 1, -1, -1):
            ones = (ids & ids.dtype.type(1 << bit)) != 0
            plane = np.packbits(ones, bitorder="little")
            padded = np.zeros(-(-len(ids) // BLOCK) * (BLOCK // 8), np.uint8)
            padded[:len(plane)] = plane
            sums = np.bitwise_count(padded.view(np.uint64)).reshape(-1, BLOCK // 64).sum(axis=1, dtype=np.uint32)
            planes.append(padded.tobytes())
            ranks.append(np.concatenate(([0], np.cumsum(sums))).astype(np.uint32).tobytes())
            ids = np.concatenate((ids[~ones], ids[ones]))
        return cls(len(ids), planes, ranks)

    def decode(self) -> np.ndarray:
        """All ids in order."""
        ids = np.zeros(self.n, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level in range(len(self.planes) - 1, -1, -1):
            ones = np.unpackbits(self.planes[level], count=self.n, bitorder="little").view(bool)
            zeros = self.n - int(self.ranks[level][-1])
            above = np.empty_like(ids)
            above[~ones] = ids[:zeros]
            above[ones] = ids[zeros:] | ids.dtype.type(1 << (len(self.planes) - 1 - level))
            ids = above
        return ids

    def _ones(self, level: int, i: int) -> int:
        """Ones before position ``i`` of a plane."""
        block, rest = divmod(i, BLOCK)
        count = int(self.ranks[level][block])
        if rest:
            start = block * BLOCK // 8
            count += int(np.unpackbits(self.planes[level][start:start + BLOCK // 8], bitorder="little")[:rest].sum())
        return count

    def _position(self, level: int, bit: int, k: int) -> int:
        """Position of the ``k``-th one or zero (from 0) of a plane."""
        ranks = self.ranks[level].astype(np.int64)
        before = ranks if bit else np.arange(len(ranks)) * BLOCK - ranks
        block = int(np.searchsorted(before, k, side="right")) - 1
        start = block * BLOCK // 8
        bits = np.unpackbits(self.planes[level][start:start + BLOCK // 8], bitorder="little")
        return block * BLOCK + int(np.flatnonzero(bits == bit)[k - int(before[block])])

    def access(self, i: int) -> int:
        """The id at position ``i``."""
        value = 0
        for level in range(len(self.planes)):
            ones = self._ones(level, i)
            bit = self._ones(level, i + 1) - ones
            i = self.n - int(self.ranks[level][-1]) + ones if bit else i - ones
            value = value << 1 | bit
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the token's occurrences before ``end`` stand after the last plane."""
        low, high = 0, end
        for level in range(len(self.planes)):
            a, b = self._ones(level, low), self._ones(level, high)
            if token >> (len(self.planes) - 1 - level) & 1:
                zeros = self.n - int(self.ranks[level][-1])
                low, high = zeros + a, zeros + b
            else:
                low, high = low - a, high - b
        return low, high

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of the token before position ``end``."""
        if not 0 <= token < 1 << len(self.planes):
            return 0
        low, high = self._range(token, self.n if end is None else end)
        return high - low

    def select(self, token: int, k: int) -> int:
        """Position of the token's ``k``-th occurrence, from 0; an IndexError if there are fewer."""
        if not 0 <= k < self.count(token):
            raise IndexError(k)
        i = self._range(token, self.n)[0] + k
        for level in range(len(self.planes) - 1, -1, -1):
            bit = token >> (len(self.planes) - 1 - level) & 1
            i = self._position(level, bit, i - (self.n - int(self.ranks[level][-1])) * bit)
        return i
