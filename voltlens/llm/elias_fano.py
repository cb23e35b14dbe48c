"""Sorted numbers in little space, searched where they lie in a memory-mapped file.

A sequence of ``n`` ascending numbers keeps the low bits of each one packed side by side.
The high bits are written in unary: bit ``high + i`` is set for number ``i``, so the zeros
separate the numbers by their high part, and counting zeros finds the few candidates for
any value. Together this takes about two bits more per number than the low bits.
"""

from __future__ import annotations

import numpy as np

_ONE = np.uint64(1)
#: The word of every 64th zero is noted, so that a search begins close to its end.
_SKIP_BITS = 6
#: Values searched together: few enough for all steps to stay in the processor's cache.
_TOGETHER = 1 << 14


def build(values: np.ndarray) -> dict[str, np.ndarray]:
    """Arrays that hold the ascending 64-bit ``values``."""
    n = len(values)
    top = int(values[-1]) if n else 0
    width = max((top // max(n, 1)).bit_length() - 1, 0)
    highs = (values >> np.uint64(width)).astype(np.int64)
    bits = np.zeros((int(highs[-1]) if n else 0) + n + 64, bool)
    bits[highs + np.arange(n)] = True
    unary = np.packbits(np.resize(bits, -(-len(bits) // 64) * 64), bitorder="little").view(np.uint64)
    # np.resize repeats its input to fill up; what lies past the end must be zero.
    unary[-1] &= (_ONE << np.uint64(len(bits) % 64)) - _ONE if len(bits) % 64 else ~np.uint64(0)
    zeros = np.cumsum(64 - np.bitwise_count(unary).astype(np.int64)).astype(np.uint32)
    noted = np.searchsorted(zeros, np.arange(0, int(zeros[-1]), 1 << _SKIP_BITS, dtype=np.uint32), "right")
    return {
        "n": np.array([n, width, len(unary) - 1]),
        "skips": np.array([zeros[-1], *noted, len(zeros) - 1], np.uint32),
        "unary": unary,
        "zeros": zeros,
        "low": _pack(values & np.uint64((1 << width) - 1), width),
    }


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` low bits of each value side by side, with room to read past the end."""
    packed = np.zeros(len(values) * width // 64 + 3, np.uint64)
    at = np.arange(len(values)) * width
    word, shift = at >> 6, (at & 63).astype(np.uint64)
    np.bitwise_or.at(packed, word, values << shift)
    over = shift.astype(np.int64) + width > 64
    np.bitwise_or.at(packed, word[over] + 1, values[over] >> (np.uint64(64) - shift[over]))
    return packed


class Rows:
    """Arrays of one type in a common stretch of memory: row ``r`` begins at ``start[r]``."""

    def __init__(self, flat: np.ndarray, start: np.ndarray):
        self.flat, self.start = flat, start

    def at(self, row: np.ndarray, i: np.ndarray) -> np.ndarray:
        return self.flat[self.start[row] + i]


# Place of the k-th one in each byte, at 8 * byte + k.
_IN_BYTE = np.zeros(2048, np.uint64)
for _byte in range(256):
    for _k, _place in enumerate(i for i in range(8) if _byte >> i & 1):
        _IN_BYTE[8 * _byte + _k] = _place
_BYTES = np.uint64(0x0101010101010101)
_TOPS = _BYTES << np.uint64(7)


def _nth_one(numbers: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Place of the one after ``n`` others in each 64-bit number, from the lowest bit."""
    ones = numbers - ((numbers >> _ONE) & np.uint64(0x5555555555555555))
    ones = (ones & np.uint64(0x3333333333333333)) + ((ones >> np.uint64(2)) & np.uint64(0x3333333333333333))
    # Each byte now counts the ones up to its own end.
    ones = ((ones + (ones >> np.uint64(4))) & np.uint64(0x0F0F0F0F0F0F0F0F)) * _BYTES
    passed = np.bitwise_count((((n * _BYTES) | _TOPS) - ones) & _TOPS).astype(np.uint64)
    start = passed * np.uint64(8)
    left = n - (((ones << np.uint64(8)) >> start) & np.uint64(255))
    return start + _IN_BYTE[((numbers >> start) & np.uint64(255)) * np.uint64(8) + left]


class EliasFano:
    """Many sequences built by :func:`build`, one for each row, searched together."""

    def __init__(self, rows: dict[str, Rows]):
        numbers = np.array([rows["n"].at(r, np.arange(3)) for r in range(len(rows["n"].start))])
        self.n, self.width, self.last_word = numbers.reshape(-1, 3).T
        self.unary, self.zeros, self.low, self.skips = (rows[k] for k in ("unary", "zeros", "low", "skips"))

    def _low(self, row: np.ndarray, i: np.ndarray) -> np.ndarray:
        width = self.width[row]
        at = i * width
        word, shift = self.low.start[row] + (at >> 6), (at & 63).astype(np.uint64)
        # Shifting twice keeps the case of a shift by 64 bits defined.
        above = (self.low.flat[word + 1] << _ONE) << (np.uint64(63) - shift)
        return ((self.low.flat[word] >> shift) | above) & ((_ONE << width.astype(np.uint64)) - _ONE)

    def _up_to(self, row: np.ndarray, high: np.ndarray) -> np.ndarray:
        """How many numbers have a high part of at most ``high``: the ones before its zero."""
        last = self.skips.at(row, np.zeros(len(row), int)).astype(np.int64)
        known = np.minimum(high, last - 1)
        skip = (known >> _SKIP_BITS) + 1
        word, end = (self.skips.at(row, skip + k).astype(np.int64) for k in (0, 1))
        open_ = np.flatnonzero(word < end)
        while len(open_):
            middle = (word[open_] + end[open_]) >> 1
            before = self.zeros.at(row[open_], middle) <= known[open_]
            word[open_] = np.where(before, middle + 1, word[open_])
            end[open_] = np.where(before, end[open_], middle)
            open_ = open_[word[open_] < end[open_]]
        before = np.where(word > 0, self.zeros.at(row, np.maximum(word - 1, 0)), 0).astype(np.int64)
        place = _nth_one(~self.unary.at(row, word), (known - before).astype(np.uint64))
        return np.minimum(word * 64 + place.astype(np.int64) - known, self.n[row])

    def _run_end(self, row: np.ndarray, high: np.ndarray, at: np.ndarray) -> np.ndarray:
        """End of the run of numbers with the high part ``high`` that begins at position ``at``."""
        bit = at + high
        inside = (bit & 63).astype(np.uint64)
        free = ~(self.unary.at(row, np.minimum(bit >> 6, self.last_word[row])) >> inside)
        ones = np.bitwise_count((free & (~free + _ONE)) - _ONE).astype(np.int64)
        end = np.minimum(at + ones, self.n[row])
        beyond = np.flatnonzero(ones + (bit & 63) >= 64)  # the run may go on in the next word
        end[beyond] = self._up_to(row[beyond], high[beyond])
        return end

    def find(self, row: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Position of each value in the sequence of its row, or -1 where that doesn't have it.

        The high part leads to a run of candidates, and halving that run leads to the
        successor of the low part, however many numbers share the high one.
        """
        found = np.full(len(values), -1)
        for i in range(0, len(values), _TOGETHER):
            part = slice(i, i + _TOGETHER)
            found[part] = self._find(row[part], values[part])
        return found

    def _find(self, row: np.ndarray, values: np.ndarray) -> np.ndarray:
        found = np.full(len(values), -1)
        width = self.width[row].astype(np.uint64)
        high = (values >> width).astype(np.int64)
        at = np.where(high > 0, self._up_to(row, np.maximum(high - 1, 0)), 0)
        run_end, wanted = self._run_end(row, high, at), values & ((_ONE << width) - _ONE)
        end, open_ = run_end.copy(), np.flatnonzero(at < run_end)
        while len(open_):
            middle = (at[open_] + end[open_]) >> 1
            smaller = self._low(row[open_], middle) < wanted[open_]
            at[open_] = np.where(smaller, middle + 1, at[open_])
            end[open_] = np.where(smaller, end[open_], middle)
            open_ = open_[at[open_] < end[open_]]
        inside = np.flatnonzero(at < run_end)
        same = inside[self._low(row[inside], at[inside]) == wanted[inside]]
        found[same] = at[same]
        return found
