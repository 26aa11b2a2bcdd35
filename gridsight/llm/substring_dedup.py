"""Removal of repeated word passages, found by suffix automata of reference shards."""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from gridsight.llm.hashing import read_words
from gridsight.llm.repeats import Alphabet, Block, mark_repeats

WORDS = 13
ANCHOR = 6


class SuffixAutomaton:
    """All substrings of the texts added so far, each with the order of the first text that held it.

    Texts are added in rising order.
    """

    def __init__(self) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length, self.first = [-1], [0], [0]

    def _state(self, after: dict[bytes, int], link: int, length: int, first: int) -> int:
        self.next.append(after)
        self.link.append(link)
        self.length.append(length)
        self.first.append(first)
        return len(self.next) - 1

    def _split(self, state: int, symbol: bytes, target: int) -> int:
        """The state for ``symbol`` after ``state`` alone, cut out of a longer one where needed."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(dict(self.next[target]), self.link[target], self.length[state] + 1, self.first[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(symbol) == target:
            self.next[state][symbol] = copy
            state = self.link[state]
        return copy

    def add(self, text: list[bytes], order: int) -> None:
        last = 0
        for symbol in text:
            target = self.next[last].get(symbol)
            if target is not None:
                last = self._split(last, symbol, target)
                continue
            new, state = self._state({}, 0, self.length[last] + 1, order), last
            while state >= 0 and symbol not in self.next[state]:
                self.next[state][symbol] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, symbol, self.next[state][symbol])
            last = new

    def first_holders(self, text: list[bytes], window: int, own: int) -> list[int]:
        """Matching statistics: for each window of ``text`` the first text that holds it, else ``own``."""
        state = matched = 0
        out = []
        for at, symbol in enumerate(text):
            while state and symbol not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if symbol in self.next[state]:
                state, matched = self.next[state][symbol], matched + 1
            while state and self.length[self.link[state]] >= window:
                state = self.link[state]
                matched = self.length[state]
            if at >= window - 1:
                out.append(self.first[state] if matched >= window else own)
        return out


def first_documents(passages: list[bytes], order: list[int], window: int) -> np.ndarray:
    """For each window of each passage, the smallest order of a passage that holds it."""
    automaton, out = SuffixAutomaton(), []
    for passage, own in zip(passages, order):
        text = passage.split()
        found = automaton.first_holders(text, window, own)
        if own in found:
            automaton.add(text, own)
        out += found
    return np.array(out, np.int64)


def _words(flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, bytes, np.ndarray]:
    """Words as an alphabet; in their bytes, one space follows each word."""
    symbols, ends, (starts, stops) = read_words(flat, offsets)
    sizes = stops - starts + 1
    places = np.concatenate(([0], np.cumsum(sizes)))
    raw = np.append(flat, np.uint8(32))[np.repeat(starts - places[:-1], sizes) + np.arange(places[-1])]
    raw[places[1:] - 1] = 32
    return symbols, ends, raw.tobytes(), places


def _count(passage: bytes) -> int:
    return passage.count(b" ")


def _kept(block: Block, covered: np.ndarray) -> dict[str, pa.Array]:
    texts, kept = block.flat.tobytes(), []
    for a, b, first, last in zip(block.offsets, block.offsets[1:], block.ends, block.ends[1:]):
        kept.append(b" ".join(compress(texts[a:b].split(), (~covered[first:last]).tolist())))
    n_words = np.diff(block.ends)
    removed = np.diff(np.concatenate(([0], np.cumsum(covered)))[block.ends])
    return {"kept": pa.array(kept, pa.binary()).cast(pa.string()), "n_words": pa.array(n_words), "n_removed": pa.array(removed)}


def remove_repeated_words(df: DataFrame, doc_id: str, text: str, window: int = WORDS, **limits: int) -> DataFrame:
    """Add ``kept`` (the words outside repeated passages, joined by one space), ``n_words`` and ``n_removed``.

    A passage of ``window`` words is repeated if it also starts in a document with a smaller id; the
    input decides, not what is left. Words are what stands between blanks, unchanged. NULL counts as
    empty; documents with equal ids are one document, and a NULL id is later than all others.
    Columns named like results are replaced.
    """
    fields = [T.StructField("kept", T.StringType()), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]
    return mark_repeats(df, doc_id, text, Alphabet(window, ANCHOR, _count, _words, first_documents), fields, _kept, **limits)
