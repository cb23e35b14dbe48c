"""Words of many texts at once, as 64-bit hashes.

Texts are lower-cased (A-Z only) and split by a set of word bytes; UTF-8 bytes of
non-ASCII characters always belong to words. All steps are numpy operations over the
bytes of a whole group of texts, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are taken together until they reach this many bytes; a longer one comes alone.
GROUP_BYTES = 1 << 20
_SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

#: Words are separated by white space only.
SPACED = np.array([not (c == 32 or 9 <= c <= 13) for c in range(256)])
#: Words are letters, digits and non-ASCII characters.
ALPHANUMERIC = np.array([48 <= c <= 57 or 97 <= c <= 122 or c >= 128 for c in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finishing steps of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def constants(n: int, salt: int) -> np.ndarray:
    """``n`` fixed odd 64-bit numbers, other ones for each ``salt``."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) + np.uint64(salt << 32)) | np.uint64(1)


_BYTE = constants(256, 1)


class _Powers:
    """Powers of the hash base and of its inverse, as many as asked for so far."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                factors = np.full(n, base, np.uint64)
                factors[0] = 1
                setattr(cls, name, np.cumprod(factors))
        return cls.up[:n], cls.down[:n]


def _hash_slice(data: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of the words in ``data``.

    A word's hash is a polynomial of its bytes, taken as a difference of running sums and
    divided by the power at its start, so equal words have equal hashes wherever they are.
    """
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = is_word[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    up, down = _Powers.to(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * up, out=sums[1:])
    return starts, ends, mix((sums[ends] - sums[starts]) * down[starts])


@dataclass
class Words:
    """Words of a group of texts: text ``i`` has the words ``first[i]`` to ``first[i + 1]``."""

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def between(self, a: int, b: int) -> bytes:
        """Words ``a`` to ``b`` (exclusive), lower-cased and joined by single spaces."""
        return b" ".join(self.data[s:e] for s, e in zip(self.starts[a:b], self.ends[a:b]))


def hash_words(texts: list[bytes], is_word: np.ndarray) -> Words:
    data = b"\n".join(texts).lower() + b"\n"
    buffer = np.frombuffer(data, np.uint8)
    parts, at = [], 0
    while at < len(buffer):
        end = min(at + _SLICE_BYTES, len(buffer))
        while end < len(buffer) and is_word[buffer[end - 1]] and is_word[buffer[end]]:
            gap = np.flatnonzero(~is_word[buffer[end : end + 4096]])
            end += int(gap[0]) if len(gap) else min(4096, len(buffer) - end)
        starts, ends, hashes = _hash_slice(buffer[at:end], is_word)
        parts.append((starts + at, ends + at, hashes))
        at = end
    starts, ends, hashes = (np.concatenate(p) for p in zip(*parts))
    text_starts = np.cumsum([0] + [len(t) + 1 for t in texts])
    return Words(data, text_starts, starts, ends, hashes, np.searchsorted(starts, text_starts))


def groups(texts: pa.Array) -> Iterator[list[bytes]]:
    """The texts of a batch as UTF-8, NULL as empty, in groups of about ``GROUP_BYTES``."""
    group, size = [], 0
    for text in texts.cast(pa.large_binary()):
        value = text.as_py() or b""
        if group and size + len(value) > GROUP_BYTES:
            yield group
            group, size = [], 0
        group.append(value)
        size += len(value)
    if group:
        yield group
    pa.default_memory_pool().release_unused()  # Python shares the executor's memory


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words; position ``i`` starts at word ``i``."""
    n = max(len(hashes) - length + 1, 0)
    total = np.zeros(n, np.uint64)
    for k, factor in enumerate(constants(length, 2)):
        total += hashes[k : k + n] * factor
    return mix(total)
