"""A compressed set of boundaries with fast selection of the k-th smallest.

Boundaries that share their upper 16 bits lie in one container, which stores the lower 16 bits in the
smallest of three ways: a sorted array, a bitmap, or runs of neighbours. Cumulative cardinalities tell
which container holds the k-th boundary; a selection inside it then returns the boundary.
"""

from __future__ import annotations

import numpy as np

LOW_BITS = 16


class ArrayContainer:
    """Lower bits in order, two bytes each."""

    def __init__(self, low: np.ndarray) -> None:
        self.low = low.astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.low[k])


class BitmapContainer:
    """One bit for each of the 65,536 values, with the number of bits set before each 64-bit word."""

    def __init__(self, low: np.ndarray) -> None:
        bits = np.zeros(1 << LOW_BITS, np.uint8)
        bits[low] = 1
        self.words = np.packbits(bits, bitorder="little").view("<u8")
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)))

    def select(self, k: int) -> int:
        word = int(np.searchsorted(self.before, k, side="right")) - 1
        bits = int(self.words[word])
        for _ in range(k - int(self.before[word])):
            bits &= bits - 1  # drop the lowest bit
        return word * 64 + (bits & -bits).bit_length() - 1


class RunContainer:
    """Starts of runs of neighbouring values, with the number of values before each run."""

    def __init__(self, low: np.ndarray, heads: np.ndarray) -> None:
        self.starts, self.before = low[heads].astype(np.uint16), heads.astype(np.uint16)

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.before, k, side="right")) - 1
        return int(self.starts[run]) + k - int(self.before[run])


def container(low: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest container for sorted, distinct lower bits."""
    heads = np.flatnonzero(np.diff(low, prepend=-2) != 1)
    sizes = {"array": 2 * len(low), "bitmap": 8192, "runs": 4 * len(heads)}
    smallest = min(sizes, key=sizes.get)
    return ArrayContainer(low) if smallest == "array" else BitmapContainer(low) if smallest == "bitmap" else RunContainer(low, heads)


class BoundarySet:
    """An immutable set of non-negative integers, made from sorted, distinct values."""

    def __init__(self, values: np.ndarray) -> None:
        high = values >> LOW_BITS
        heads = np.flatnonzero(np.diff(high, prepend=-1))
        self.high = high[heads]
        self.before = np.append(heads, len(values))
        low = values & ((1 << LOW_BITS) - 1)
        self.containers = [container(low[a:b]) for a, b in zip(self.before, self.before[1:])]

    def __len__(self) -> int:
        return int(self.before[-1])

    def select(self, k: int) -> int:
        """The k-th smallest value, counted from 0."""
        if not 0 <= k < len(self):
            raise IndexError(k)
        at = int(np.searchsorted(self.before, k, side="right")) - 1
        return (int(self.high[at]) << LOW_BITS) + self.containers[at].select(k - int(self.before[at]))


def line_boundaries(text: str) -> BoundarySet:
    """Where lines of a text begin and end, in code points: 0, after each line feed, and the text's end."""
    ends = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), "<u4") == 10) + 1
    edges = [0] if not text else [0, len(text)]
    return BoundarySet(np.union1d(ends, edges))
