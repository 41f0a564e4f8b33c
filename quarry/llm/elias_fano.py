"""Monotone number sequences in Elias-Fano form, read in place from memory-mapped files."""

from __future__ import annotations

import numpy as np

#: Bits between two entries of the directory that speeds up finding the k-th bit.
BLOCK_BITS = 512
#: Words of 64 bits in which the next bit is looked for before the directory is asked.
NEAR_WORDS = 4

_ONE_PER_BYTE = np.uint64(0x0101010101010101)
_TOP_OF_BYTE = np.uint64(0x8080808080808080)
#: For every byte, the position of its k-th one.
_IN_BYTE = np.zeros((256, 8), dtype=np.int64)
for _byte in range(256):
    _ones = [bit for bit in range(8) if _byte >> bit & 1]
    _IN_BYTE[_byte, : len(_ones)] = _ones


def _select_in_words(words: np.ndarray, k: np.ndarray) -> np.ndarray:
    """Position of the k-th (from 0) one of each 64-bit word."""
    octets = np.bitwise_count(words.view(np.uint8)).view(np.uint64)
    sums = octets * _ONE_PER_BYTE  # byte j holds the ones of bytes 0 to j
    full = ((k.astype(np.uint64) * _ONE_PER_BYTE | _TOP_OF_BYTE) - sums) & _TOP_OF_BYTE
    shift = np.bitwise_count(full).astype(np.uint64) << np.uint64(3)
    passed = (sums << np.uint64(8) >> shift & np.uint64(255)).astype(np.int64)
    byte = (words >> shift & np.uint64(255)).astype(np.int64)
    return shift.astype(np.int64) + _IN_BYTE[byte, k - passed]


class EliasFano:
    """A sorted sequence of numbers: low bits packed side by side, high bits in unary.

    It is made of three arrays (``low``, ``high``, ``ranks``), which may be memory-mapped, the length
    and the number of low bits. All methods take and return arrays.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray, ranks: np.ndarray, size: int, bits: int) -> None:
        self.low, self.high, self.ranks, self.size, self.bits = low, high, ranks, size, bits

    @classmethod
    def encode(cls, values: np.ndarray, universe: int) -> EliasFano:
        """Encode sorted ``values`` below ``universe``."""
        size = len(values)
        bits = max(0, (int(universe) // max(size, 1)).bit_length() - 1)
        values = values.astype(np.uint64)
        low = np.zeros(size * bits // 64 + 2, dtype=np.uint64)
        at = np.arange(size, dtype=np.int64) * bits
        rest = values & np.uint64((1 << bits) - 1)
        shift = (at & 63).astype(np.uint64)
        np.bitwise_or.at(low, at >> 6, rest << shift)
        over = np.flatnonzero((at & 63) + bits > 64)
        np.bitwise_or.at(low, (at[over] >> 6) + 1, rest[over] >> (np.uint64(64) - shift[over]))
        length = -(-(size + (int(universe) >> bits) + 2) // BLOCK_BITS) * BLOCK_BITS
        unary = np.zeros(length, dtype=bool)
        unary[(values >> np.uint64(bits)).astype(np.int64) + np.arange(size)] = True
        high = np.packbits(unary, bitorder="little").view(np.uint64)
        ones = np.bitwise_count(high).reshape(-1, BLOCK_BITS // 64).sum(axis=1, dtype=np.int64)
        return cls(low, high, np.concatenate([[0], np.cumsum(ones)]), size, bits)

    def _select(self, k: np.ndarray, ones: bool) -> np.ndarray:
        """Position of the k-th (from 0) one or zero in the high bits."""
        starts = self.ranks if ones else np.arange(len(self.ranks)) * BLOCK_BITS - self.ranks
        block = np.searchsorted(starts, k, side="right") - 1
        left = k - starts[block]
        word = block * (BLOCK_BITS // 64)
        moving = np.arange(len(k))
        for _ in range(BLOCK_BITS // 64 - 1):
            count = np.bitwise_count(self.high[word[moving]]).astype(np.int64)
            count = count if ones else 64 - count
            further = left[moving] >= count
            moving, count = moving[further], count[further]
            left[moving] -= count
            word[moving] += 1
        value = self.high[word] if ones else ~self.high[word]
        return word * 64 + _select_in_words(value, left)

    def _following(self, at: np.ndarray, k: np.ndarray, ones: bool) -> np.ndarray:
        """Position of the k-th one or zero, which is the next after the position ``at``."""
        word, turned = (at + 1) >> 6, np.uint64(0 if ones else 0xFFFFFFFFFFFFFFFF)
        value = (self.high[word] ^ turned) >> ((at + 1) & 63).astype(np.uint64) << ((at + 1) & 63).astype(np.uint64)
        far = np.flatnonzero(value == 0)
        for _ in range(NEAR_WORDS):
            word[far] += 1
            value[far] = self.high[np.minimum(word[far], len(self.high) - 1)] ^ turned
            far = far[value[far] == 0]
        found = word * 64 + np.bitwise_count((value - np.uint64(1)) & ~value)
        found[far] = self._select(k[far], ones)
        return found

    def _low(self, i: np.ndarray) -> np.ndarray:
        at = i * self.bits
        shift = (at & 63).astype(np.uint64)
        first = self.low[at >> 6] >> shift
        second = self.low[(at >> 6) + 1] << (np.uint64(63) - shift) << np.uint64(1)
        return (first | second) & np.uint64((1 << self.bits) - 1)

    def get(self, i: np.ndarray) -> np.ndarray:
        """The values at the places ``i``."""
        high = (self._select(i, True) - i).astype(np.uint64)
        return high << np.uint64(self.bits) | self._low(i)

    def get_with_next(self, i: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values at the places ``i`` and right after them."""
        at = self._select(i, True)
        following = self._following(at, i + 1, True)
        shift = np.uint64(self.bits)
        return (
            (at - i).astype(np.uint64) << shift | self._low(i),
            (following - i - 1).astype(np.uint64) << shift | self._low(i + 1),
        )

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value, or -1: the first element that isn't smaller decides."""
        high = (values >> np.uint64(self.bits)).astype(np.int64)
        rest = values & np.uint64((1 << self.bits) - 1)
        before = np.full(len(high), -1)
        later = high > 0
        before[later] = self._select(high[later] - 1, False)
        start, end = before - high + 1, self._following(before, high, False) - high
        last = end.copy()
        open_ = np.flatnonzero(start < end)
        while len(open_):
            middle = (start[open_] + end[open_]) >> 1
            smaller = self._low(middle) < rest[open_]
            start[open_[smaller]] = middle[smaller] + 1
            end[open_[~smaller]] = middle[~smaller]
            open_ = open_[start[open_] < end[open_]]
        place = np.where(start < last, start, -1)
        held = np.flatnonzero(place >= 0)
        place[held[self._low(place[held]) != rest[held]]] = -1
        return place
