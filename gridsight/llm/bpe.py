"""Byte-pair encoding by batched merge rounds over flat arrays.

The new words of a batch lie in one array of symbols. Each round looks up every neighbouring pair in
the sorted pair keys of the merge table and merges, in every word at once, its lowest-ranked pair.
Few rounds finish all common words. What is left of very long ones goes on with the places of its pairs
kept by rank, so that a round costs only what it merges.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterable
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from gridsight.llm.frames import joined, text_slices, with_results

PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: str.split() also cuts at these separators, which the vocabulary's white space leaves out.
NOT_SPACE = regex.compile(r"[\x1c-\x1f]")
SPACE = regex.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
CACHED_WORDS = 400_000
SHARED_ROUNDS = 16


def vocabulary(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The text of a tokenizer file; ``path`` defaults to ``name`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class _Words(dict):
    """Numbers words in the order in which they are first asked for."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


class WordBpe:
    """Encoder and decoder of a lower-casing, word-end byte-level vocabulary."""

    def __init__(self, spec: str) -> None:
        data = json.loads(spec)
        model, end = data["model"], data["model"]["end_of_word_suffix"]
        ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        size = max([*ids.values(), *self.special.values()]) + 1
        self.strings = [""] * size
        for token, i in {**ids, **self.special}.items():
            self.strings[i] = token
        letters = _byte_letters()
        self.inner = np.array([ids[c] for c in letters], dtype=np.int64)
        self.last = np.array([ids[c + end] for c in letters], dtype=np.int64)
        pairs = np.array([(ids[a], ids[b], ids[a + b]) for a, b in model["merges"]], dtype=np.int64)
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.results = keys[order], order, pairs[:, 2]
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._forget()

    def _forget(self) -> None:
        self.words = _Words()
        self.flat, self.starts, self.sizes = (np.zeros(0, np.int64) for _ in range(3))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of symbols, or the number of ranks for pairs that never merge."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], len(self.keys))

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many pieces (none empty) in one array, and how many each piece has."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        codes = np.frombuffer(b"".join(pieces), np.uint8)
        symbols, word = self.inner[codes], np.repeat(np.arange(len(pieces)), lengths)
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.last[codes[ends]]
        done, done_word = [], []
        none = len(self.ranks)
        for _ in range(SHARED_ROUNDS):
            if not len(symbols):
                break
            rank = np.where(word[:-1] == word[1:], self._ranks(symbols[:-1], symbols[1:]), none)
            rank = np.append(rank, none)
            first = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(first, append=len(word)))
            over = lowest == none
            done.append(symbols[over])
            done_word.append(word[over])
            chosen = (rank == lowest) & ~over
            # Of overlapping pairs, such as those in "aaa", each second one from the left is merged.
            at = np.arange(len(chosen))
            run = at - np.maximum.accumulate(np.where(chosen, -1, at))
            chosen &= run % 2 == 1
            symbols = np.where(chosen, self.results[np.where(chosen, rank, 0)], symbols)
            keep = ~over & ~np.concatenate(([False], chosen[:-1]))
            symbols, word = symbols[keep], word[keep]
        if len(symbols):
            symbols, word = self._merge_long(symbols, word)
            done.append(symbols)
            done_word.append(word)
        word = np.concatenate(done_word) if done_word else np.zeros(0, np.int64)
        order = np.argsort(word, kind="stable")
        flat = np.concatenate(done)[order] if done else np.zeros(0, np.int64)
        return flat, np.bincount(word, minlength=len(pieces))

    def _merge_long(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge what is left of long words, one rank at a time in all of them."""
        none, first = len(self.ranks), np.flatnonzero(np.diff(word, prepend=-1))
        # A mark that merges with nothing stands around each word.
        symbols = np.append(np.insert(symbols, first, -1), -1)
        word = np.append(np.insert(word, first, -1), -1)
        before, after = np.arange(len(symbols)) - 1, np.arange(len(symbols)) + 1
        rank = np.append(self._ranks(symbols[:-1], symbols[1:]), none)
        places: dict[int, list[np.ndarray]] = {}
        agenda: list[int] = []

        def note(at: np.ndarray) -> None:
            at = at[rank[at] < none]
            at = at[np.argsort(rank[at], kind="stable")]
            ranks = rank[at]
            cuts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
            for r, a, b in zip(ranks[cuts].tolist(), cuts, [*cuts[1:], len(at)]):
                if r not in places:
                    places[r] = []
                    heappush(agenda, r)
                places[r].append(at[a:b])

        note(np.arange(len(symbols)))
        while agenda:
            lowest = heappop(agenda)
            left = np.unique(np.concatenate(places.pop(lowest)))
            left = left[rank[left] == lowest]
            # Of overlapping pairs, each second one from the left is merged.
            at = np.arange(len(left))
            apart = np.append(True, after[left[:-1]] != left[1:])[: len(left)]
            left = left[(at - np.maximum.accumulate(np.where(apart, at, 0))) % 2 == 0]
            right = after[left]
            symbols[left], symbols[right], rank[right] = self.results[lowest], -1, none
            after[left] = after[right]
            before[after[left]] = left
            changed = np.concatenate((before[left], left))
            rank[changed] = self._ranks(symbols[changed], symbols[after[changed]])
            note(changed)
        kept = symbols >= 0
        return symbols[kept], word[kept]

    def _learn(self) -> None:
        """Encode the words that were asked for since the last call."""
        pieces: list[bytes] = []
        owner: list[int] = []
        fixed: list[tuple[int, int]] = []
        for number, word in enumerate(self.words.new):
            for part in self.marks.split(word) if self.marks and "<" in word else (word,):
                if part in self.special:
                    fixed.append((len(pieces), self.special[part]))
                    pieces.append(b"x")
                    owner.append(number)
                elif part:
                    # Letter by letter, so that a final sigma is lowered like any other.
                    plain = _normal(part)
                    found = PIECES.findall(plain)
                    pieces += [p.encode() for p in found]
                    owner += [number] * len(found)
        flat, counts = self.merge(pieces)
        if fixed:
            ends = np.cumsum(counts)
            for piece, token in fixed:
                flat[ends[piece] - 1] = token
        sizes = np.bincount(np.array(owner, np.int64), weights=counts, minlength=len(self.words.new)).astype(np.int64)
        starts = np.cumsum(sizes) - sizes + len(self.flat)
        self.flat = np.concatenate((self.flat, flat))
        self.starts, self.sizes = np.concatenate((self.starts, starts)), np.concatenate((self.sizes, sizes))
        self.words.new = []

    def encode(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and how many each text has; NULL counts as empty."""
        if len(self.words) > CACHED_WORDS:
            self._forget()
        numbers, counts = [], []
        for text in texts:
            words = (SPACE.split(text) if NOT_SPACE.search(text) else text.split()) if text else []
            numbers.append(np.fromiter(map(self.words.__getitem__, filter(None, words)), np.int64))
            counts.append(len(numbers[-1]))
        if self.words.new:
            self._learn()
        number = np.concatenate(numbers) if numbers else np.zeros(0, np.int64)
        sizes = self.sizes[number]
        ends = np.cumsum(sizes)
        ids = self.flat[np.repeat(self.starts[number] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
        at = np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))
        return ids, np.diff(np.concatenate(([0], ends))[at])

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens' strings joined by a space, special ones included."""
        return " ".join(map(self.strings.__getitem__, ids))


def _normal(text: str) -> str:
    text = text if text.isascii() else unicodedata.normalize("NFC", text)
    return text.replace("Σ", "σ").lower()


_LOADED: dict[int, WordBpe] = {}


def loaded(spec: str) -> WordBpe:
    """One encoder for each Python worker and vocabulary."""
    key = hash(spec)
    if key not in _LOADED:
        _LOADED[key] = WordBpe(spec)
    return _LOADED[key]


def encode_texts(df: DataFrame, text: str, spec: str) -> DataFrame:
    """Add ``ids`` (array of int) and ``decoded`` (the text that the ids decode to).

    ``spec`` is the tokenizer file's text (a few MB), sent to the executors once. A NULL, empty or
    blank text has no ids and decodes to the empty string; texts of any length are encoded whole.
    Input columns named ``ids`` or ``decoded`` are replaced, others are kept as they are.
    """
    fields = [T.StructField("ids", T.ArrayType(T.IntegerType(), False), False),
              T.StructField("decoded", T.StringType(), False)]
    schema = with_results(df, fields)
    sent = df.sparkSession.sparkContext.broadcast(spec)

    def encode(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        out, bpe = to_arrow_schema(schema), loaded(sent.value)
        for batch in text_slices(batches, text):
            ids, counts = bpe.encode(batch.column(text).to_pylist())
            ends = np.concatenate(([0], np.cumsum(counts)))
            decoded = [bpe.decode(ids[a:b].tolist()) for a, b in zip(ends, ends[1:])]
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
            yield joined(batch, out, {"ids": lists, "decoded": pa.array(decoded, pa.string())})

    return df.mapInArrow(encode, schema)
