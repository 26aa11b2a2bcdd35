"""Byte-pair encoding with a merge-type piece vocabulary, by an agenda of neighbouring symbols.

A stretch of text starts as single characters. The agenda holds every pair of neighbours that is a piece
of the vocabulary; the pair of the highest score, the leftmost of equals, is merged first, and the new
symbol's own pairs join the agenda. Characters that no piece holds become pieces for their bytes.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from gridsight.llm.frames import joined, text_slices, with_results

SPACE = "▁"
"""The visible mark that stands for a space in pieces."""
CACHED = 4_000_000
"""Cached stretches are forgotten beyond this many characters."""


@dataclass(frozen=True)
class PieceVocabulary:
    """Pieces with their scores by id; ``kinds`` tells text pieces (t) from bytes (b) and controls (c)."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: str


def vocabulary(path: str | None = None, name: str = "piece_bpe_32k.model") -> PieceVocabulary:
    """The vocabulary of a model file; ``path`` defaults to ``name`` in the folder TOKENIZER_DIR.

    Only models that keep the text as it is, put one space before it and fall back to bytes are taken.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], name))
    ids = range(model.get_piece_size())
    kinds = "".join("b" if model.is_byte(i) else "c" if model.is_control(i) or model.is_unknown(i) else "t" for i in ids)
    if model.normalize("  Å ﬁ x ") != "▁▁▁Å ﬁ▁x▁" or kinds.count("b") != 256 or any(map(model.is_unused, ids)):
        raise ValueError("the model changes its text, has no byte pieces or has unused pieces")
    return PieceVocabulary(tuple(map(model.id_to_piece, ids)), tuple(map(model.get_score, ids)), kinds)


class PieceBpe(dict):
    """Encoder and decoder; as a dictionary it numbers the stretches of text that it has encoded."""

    def __init__(self, vocabulary: PieceVocabulary) -> None:
        kinds = vocabulary.kinds
        text = {p: i for i, p in enumerate(vocabulary.pieces) if kinds[i] == "t"}
        self.ids = text
        self.costs = {p: -vocabulary.scores[i] for p, i in text.items() if len(p) > 1}
        self.byte_ids = [i for i, kind in enumerate(kinds) if kind == "b"]
        values = {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        self.values = [values.get(i, p.replace(SPACE, " ").encode() if kinds[i] == "t" else b"")
                       for i, p in enumerate(vocabulary.pieces)]
        # No merge crosses from a letter to a space mark, or touches a character that only stands alone.
        if any(SPACE in p.lstrip(SPACE) for p in self.costs):
            self.stretches = re.compile(r".+", re.DOTALL)
        else:
            merging = "".join(map(re.escape, sorted(set("".join(self.costs)) - {SPACE})))
            self.stretches = re.compile(f"{SPACE}*[{merging}]+|{SPACE}+|[^{SPACE}{merging}]+")
        self._forget()

    def _forget(self) -> None:
        self.clear()
        self.flat, self.ends, self.held = array("i"), array("q", [0]), 0

    def __missing__(self, stretch: str) -> int:
        self.flat.extend(self.merge(stretch))
        self.ends.append(len(self.flat))
        self.held += len(stretch)
        self[stretch] = number = len(self.ends) - 2
        return number

    def merge(self, stretch: str) -> list[int]:
        """Ids of one stretch of text with its spaces marked."""
        symbols, cost_of = list(stretch), self.costs.get
        n = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        pairs = enumerate(map(cost_of, map(str.__add__, symbols, symbols[1:])))
        agenda = [(cost, i, i + 1, 2) for i, cost in pairs if cost is not None]
        heapify(agenda)
        while agenda:
            _, left, right, size = heappop(agenda)
            a, b = symbols[left], symbols[right]
            if not a or not b or len(a) + len(b) != size:
                continue  # one of the two was merged since
            symbols[left] = a = a + b
            symbols[right] = None
            i, j = before[left], after[right]
            after[left] = j
            if i >= 0:
                cost = cost_of(symbols[i] + a)
                if cost is not None:
                    heappush(agenda, (cost, i, left, len(symbols[i]) + size))
            if j < n:
                before[j] = left
                cost = cost_of(a + symbols[j])
                if cost is not None:
                    heappush(agenda, (cost, left, j, size + len(symbols[j])))
        out = []
        for symbol in filter(None, symbols):
            i = self.ids.get(symbol)
            if i is None:
                out += [self.byte_ids[b] for b in symbol.encode()]
            else:
                out.append(i)
        return out

    def encode(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and how many each text has; NULL counts as empty."""
        if self.held > CACHED:
            self._forget()
        numbers = [np.fromiter(map(self.__getitem__, self.stretches.findall(SPACE + t.replace(" ", SPACE))), np.int64)
                   if t else np.zeros(0, np.int64) for t in texts]
        number = np.concatenate(numbers) if numbers else np.zeros(0, np.int64)
        flat, ends = np.array(self.flat, np.int32), np.array(self.ends, np.int64)
        sizes = (ends[1:] - ends[:-1])[number]
        stops = np.concatenate(([0], np.cumsum(sizes)))
        ids = flat[np.repeat(ends[number] - stops[:-1], sizes) + np.arange(stops[-1])]
        return ids, np.diff(stops[np.concatenate(([0], np.cumsum([len(x) for x in numbers], dtype=np.int64)))])

    def decode(self, ids: Iterable[int]) -> str:
        """The pieces' text without the space that stands before every text; controls have none."""
        text = b"".join(map(self.values.__getitem__, ids)).decode(errors="replace")
        return text.removeprefix(" ")


@lru_cache(maxsize=4)
def loaded(pieces: PieceVocabulary) -> PieceBpe:
    """One encoder for each Python worker and vocabulary."""
    return PieceBpe(pieces)


def encode_texts(df: DataFrame, text: str, pieces: PieceVocabulary, end_id: int | None = None) -> DataFrame:
    """Add ``piece_ids`` (array of int, closed by ``end_id`` if given) and ``piece_text``, what they decode to.

    The vocabulary (under a megabyte) is sent to the executors once. A NULL or empty text has no ids but
    the end and decodes to the empty string; texts of any length are encoded whole. Input columns of the
    same names are replaced, others are kept as they are.
    """
    fields = [T.StructField("piece_ids", T.ArrayType(T.IntegerType(), False), False), T.StructField("piece_text", T.StringType(), False)]
    schema = with_results(df, fields)
    sent = df.sparkSession.sparkContext.broadcast(pieces)

    def encode(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        out, bpe = to_arrow_schema(schema), loaded(sent.value)
        for batch in text_slices(batches, text):
            ids, counts = bpe.encode(batch.column(text).to_pylist())
            if end_id is not None:
                ids = np.insert(ids, np.cumsum(counts), end_id)
                counts = counts + 1
            ends = np.concatenate(([0], np.cumsum(counts)))
            decoded = [bpe.decode(ids[a:b].tolist()) for a, b in zip(ends, ends[1:])]
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
            yield joined(batch, out, {"piece_ids": lists, "piece_text": pa.array(decoded, pa.string())})

    return df.mapInArrow(encode, schema)


def disagreements(encoded: DataFrame, text: str, path: str, end_id: int | None = None) -> DataFrame:
    """Rows of ``encode_texts`` whose ids or text differ from those of the sentencepiece library.

    ``path`` is the model file, which every executor must be able to read.
    """

    def differ(batches):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        for batch in text_slices(batches, text):
            texts = [t or "" for t in batch.column(text).to_pylist()]
            known = [ids + ([] if end_id is None else [end_id]) for ids in model.encode(texts, num_threads=1)]
            wrong = [a != b or model.decode(a) != t for a, b, t in
                     zip(known, batch.column("piece_ids").to_pylist(), batch.column("piece_text").to_pylist())]
            yield batch.filter(pa.array(wrong, pa.bool_()))

    return encoded.mapInArrow(differ, encoded.schema)
