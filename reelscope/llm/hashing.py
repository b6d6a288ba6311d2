"""Vectorised hashes of byte or character spans, and lookups by hash."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 5
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit integers, one to one."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        n = 1 << (n - 1).bit_length()
        up, down = np.full(n, _BASE, np.uint64), np.full(n, _BASE_INVERSE, np.uint64)
        up[0] = down[0] = 1
        _powers, _inverses = np.cumprod(up), np.cumprod(down)
    return _powers, _inverses


class SpanHasher:
    """Hash any span of a sequence in constant time from running sums.

    Equal spans get equal hashes wherever they stand, in every process.
    """

    def __init__(self, values: np.ndarray):
        codes = _BYTE_CODES[values] if values.dtype == np.uint8 else mix(values.astype(np.uint64) + np.uint64(977))
        powers, self._down = _power_tables(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(codes * powers[: len(values)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts] + (ends - starts).astype(np.uint64))


class HashIndex:
    """Find the positions of hashes in an array of distinct, well-mixed hashes."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.ascontiguousarray(keys, np.uint64)
        bits = max(8, int(4 * len(keys)).bit_length())
        self._shift, self._mask = np.uint64(64 - bits), (1 << bits) - 1
        self._slots = np.full(1 << bits, -1, np.int32)
        left, step = np.arange(len(keys), dtype=np.int32), 0
        while len(left):
            at = ((self.keys[left] >> self._shift).astype(np.int64) + step) & self._mask
            free = self._slots[at] < 0
            self._slots[at[free]] = left[free]
            left, step = left[self._slots[at] != left], step + 1
        self._probes = max(step, 1)

    def __getstate__(self):
        return self.keys

    def __setstate__(self, keys):
        self.__init__(keys)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Position of each hash among the keys, -1 where it is absent."""
        if not len(self.keys):
            return np.full(len(hashes), -1, np.int32)
        home = (hashes >> self._shift).astype(np.int64)
        found = self._slots[home]
        wrong = np.flatnonzero((found >= 0) & (self.keys[found] != hashes))
        for step in range(1, self._probes):
            if not len(wrong):
                break
            got = self._slots[(home[wrong] + step) & self._mask]
            found[wrong] = got
            wrong = wrong[(got >= 0) & (self.keys[got] != hashes[wrong])]
        found[wrong] = -1
        return found


_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after the other, and where each starts and ends."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), ends - ends[0]
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def ascii_lower(data: np.ndarray) -> np.ndarray:
    """Lower-case A to Z; every other byte stays."""
    return _LOWER[data]


def runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of True that do not cross ``bounds``: starts, ends, and the run numbers at which each row begins."""
    inner = bounds[(bounds > 0) & (bounds < len(inside))]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    first[inner] = inside[inner]
    last[inner - 1] = inside[inner - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, bounds)


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of bytes other than space, tab, line ends, form feed: see ``runs``."""
    return runs(~_SPACE[data], bounds)
