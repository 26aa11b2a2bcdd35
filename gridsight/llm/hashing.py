"""Polynomial hashes of substrings over flat arrays, all modulo 2**64."""

from __future__ import annotations

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread a hash over all its bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class PrefixHash:
    """Hashes of any substring of ``symbols`` from one running sum."""

    def __init__(self, symbols: np.ndarray) -> None:
        n = len(symbols)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(symbols * powers(BASE, n), out=self.sums[1:])
        self.back = powers(INVERSE, n + 1)

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return (self.sums[stop] - self.sums[start]) * self.back[start]


def rolling(symbols: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` symbols, put together from runs of powers of two."""
    out, done, part, size = None, 0, symbols, 1
    while size <= width:
        if width & size:
            here = part[done: len(symbols) - width + done + 1]
            out = here if out is None else mixed(out * BASE + here)
            done += size
        if size * 2 <= width:
            part = mixed(part[:-size] * BASE + part[size:])
        size *= 2
    return out


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of each run of ``width`` neighbours."""
    size = 1
    while size * 2 <= width:
        x = np.minimum(x[:-size], x[size:])
        size *= 2
    return np.minimum(x[: len(x) - (width - size)], x[width - size:]) if size < width else x


def read_words(flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """A hash for each word of joined texts, the words' offsets by text, and where each word starts and stops.

    Words are what stands between blanks; the end of a text ends a word.
    """
    blank = (flat == 32) | ((flat >= 9) & (flat <= 13))
    inside = np.concatenate((~blank, [False]))
    head = np.concatenate(([True], blank)) & inside
    edges = offsets[:-1]
    head[edges] = inside[edges]
    starts = np.flatnonzero(head)
    tail = np.concatenate((blank, [True]))
    tail[offsets[1:]] = True
    breaks = np.flatnonzero(tail)
    stops = breaks[np.searchsorted(breaks, starts, side="right")] if len(starts) else starts
    symbols = mixed(PrefixHash(CODES[flat]).of(starts, stops)) if len(starts) else np.zeros(0, np.uint64)
    return symbols, np.searchsorted(starts, offsets), (starts, stops)
