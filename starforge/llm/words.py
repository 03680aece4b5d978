"""Words of many texts at once, as 64-bit hashes, with numpy instead of a loop per word."""

from __future__ import annotations

import functools

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
MASK = (1 << 64) - 1
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
#: True for the bytes between words: blank and the controls from tab to carriage return.
BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


@functools.lru_cache(maxsize=4)
def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers_to(base: int, n: int) -> np.ndarray:
    """At least ``n`` powers; the length is rounded up so that few tables are made."""
    return powers(base, max(1 << 20, 1 << int(n).bit_length()))


def word_bounds(data: np.ndarray, offsets: np.ndarray, blank: np.ndarray = BLANK) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word; a word never crosses the end of a text."""
    inside = ~blank[data]
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    start, end = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    last = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    start[first] |= inside[first]
    end[last] |= inside[last]
    return np.flatnonzero(start), np.flatnonzero(end) + 1


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word: differences of one running polynomial sum."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    n = len(data)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(BYTE_VALUE[data] * powers_to(BASE, n)[:n], out=total[1:])
    back = powers_to(pow(BASE, -1, 1 << 64), n)
    return mix((total[ends] - total[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def gram_hashes(values: np.ndarray, n: int) -> np.ndarray:
    """Hash of every ``n`` consecutive values; shorter input gives none."""
    if len(values) < n:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(values) - n + 1, np.uint64)
    for i in range(n):
        out *= np.uint64(BASE)
        out += values[i:len(values) - n + 1 + i]
    return mix(out)
