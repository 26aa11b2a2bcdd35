"""Removal of repeated byte strings, found by a suffix sort that compares by hashes.

Two suffixes are compared by a binary search for their common extension on prefix hashes, so that a
comparison costs the logarithm of the length. Equal neighbours are then verified byte by byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from gridsight.llm.hashing import CODES, PrefixHash
from gridsight.llm.repeats import Alphabet, Block, mark_repeats

LENGTH = 50
ANCHOR = 20


class SuffixSort:
    """Sorts positions of a byte array by the ``length`` bytes that follow them (all within the array)."""

    def __init__(self, text: np.ndarray, length: int) -> None:
        self.text, self.length, self.hash = text, length, PrefixHash(CODES[text])

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common extension of each pair, up to ``length``."""
        found = np.zeros(len(a), np.int64)
        for k in range(self.length.bit_length() - 1, -1, -1):
            more = found + (1 << k)
            fits = np.flatnonzero(more <= self.length)
            i, j, n = a[fits], b[fits], more[fits]
            same = self.hash.of(i, i + n) == self.hash.of(j, j + n)
            found[fits[same]] = n[same]
        return found

    def before(self, a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        n = self.common(a, b)
        same = n == self.length
        k = np.where(same, 0, n)
        return np.where(same, or_equal, self.text[a + k] < self.text[b + k])

    def word(self, at: np.ndarray) -> np.ndarray:
        """The eight bytes from each position as a number that sorts like them."""
        out = np.zeros(len(at), np.uint64)
        for k in range(8):
            out = out << np.uint64(8) | self.text[at + k].astype(np.uint64)
        return out

    def sorted(self, at: np.ndarray) -> np.ndarray:
        """Merge sort: runs start from equal first words, and all pairs of runs are merged at once."""
        word = self.word(at)
        order = np.argsort(word, kind="stable")
        at, word = at[order], word[order]
        first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
        sizes = np.diff(first, append=len(at))
        tied = np.flatnonzero(np.repeat(sizes > 1, sizes))
        start, size = np.repeat(first, sizes)[tied], np.repeat(sizes, sizes)[tied]
        width = 1
        while len(tied):
            place = tied - start
            base = place // (2 * width) * (2 * width)
            right = place - base >= width
            low = start + np.where(right, base, np.minimum(base + width, size))
            begin, high = low.copy(), start + np.minimum(np.where(right, base + width, base + 2 * width), size)
            while len(open_ := np.flatnonzero(low < high)):
                middle = (low[open_] + high[open_]) // 2
                goes = self.before(at[middle], at[tied[open_]], right[open_])
                low[open_] = np.where(goes, middle + 1, low[open_])
                high[open_] = np.where(goes, high[open_], middle)
            target = start + base + (place - base - width * right) + (low - begin)
            at[target] = at[tied].copy()
            width *= 2
            more = size > width
            tied, start, size = tied[more], start[more], size[more]
        return at

    def same(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the hashes and then the bytes of each pair agree over the whole length."""
        equal = self.common(a, b) == self.length
        for k in [*range(0, self.length - 8, 8), self.length - 8]:
            at = np.flatnonzero(equal)
            equal[at] = self.word(a[at] + k) == self.word(b[at] + k)
        return equal


def first_documents(passages: list[bytes], order: list[int], window: int) -> np.ndarray:
    """For each window of each passage, the smallest order of a passage that holds it."""
    sizes = np.array([len(p) for p in passages])
    windows = sizes - window + 1
    number = np.repeat(np.arange(len(passages)), windows)
    starts = np.cumsum(sizes) - sizes
    at = starts[number] + np.arange(len(number)) - (np.cumsum(windows) - windows)[number]
    sort = SuffixSort(np.frombuffer(b"".join(passages), np.uint8), window)
    ranked = sort.sorted(at.copy())
    place = np.full(len(sort.text), -1)
    place[at] = np.arange(len(at))
    ranked = place[ranked]
    new = np.concatenate(([True], ~sort.same(at[ranked[:-1]], at[ranked[1:]])))
    first = np.minimum.reduceat(np.array(order)[number][ranked], np.flatnonzero(new))
    out = np.empty(len(at), np.int64)
    out[ranked] = first[np.cumsum(new) - 1]
    return out


def _bytes(flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, bytes, np.ndarray]:
    return CODES[flat], offsets, flat.tobytes(), np.arange(len(flat) + 1)


def _kept(block: Block, covered: np.ndarray) -> dict[str, pa.Array]:
    edges = np.diff(covered.astype(np.int8), prepend=0, append=0)
    inner = block.offsets[1:-1]
    split = inner[covered[inner - 1] & covered[np.minimum(inner, len(covered) - 1)] & (inner < len(covered)) & (inner > 0)] if len(covered) else inner[:0]
    starts = np.unique(np.concatenate((np.flatnonzero(edges > 0), split)))
    stops = np.unique(np.concatenate((np.flatnonzero(edges < 0), split)))
    by_doc = np.searchsorted(starts, block.offsets)
    base = np.repeat(block.offsets[:-1], np.diff(by_doc))
    spans = pa.StructArray.from_arrays([pa.array(starts - base, pa.int64()), pa.array(stops - base, pa.int64())], ["start", "stop"])
    kept = np.concatenate(([0], np.cumsum(~covered)))[block.offsets]
    body = pa.py_buffer(block.flat[~covered].tobytes())
    return {"removed": pa.ListArray.from_arrays(pa.array(by_doc, pa.int32()), spans),
            "kept": pa.Array.from_buffers(pa.binary(), len(kept) - 1, [None, pa.py_buffer(kept.astype(np.int32)), body])}


def remove_repeated_bytes(df: DataFrame, doc_id: str, text: str, length: int = LENGTH, **limits: int) -> DataFrame:
    """Add ``removed`` (spans of bytes that lie in a repeated string) and ``kept`` (the other bytes).

    A string of ``length`` bytes is repeated if it also starts in a document with a smaller id; the
    input decides, not what is left. Texts count as UTF-8 and NULL as empty; matches never cross
    documents. Documents with equal ids are one document, and a NULL id is later than all others.
    Columns named like results are replaced. ``kept`` may cut through a character.
    """
    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("stop", T.LongType())])
    fields = [T.StructField("removed", T.ArrayType(span)), T.StructField("kept", T.BinaryType())]
    return mark_repeats(df, doc_id, text, Alphabet(length, ANCHOR, len, _bytes, first_documents), fields, _kept, **limits)
