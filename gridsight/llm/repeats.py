"""Exact search for windows of symbols that an earlier document holds, over any number of documents.

Documents lie in blocks by ``doc_id``. Every window of ``window`` symbols has an anchor, its smallest
hashed run of ``anchor`` symbols, and equal windows have equal anchors. Two exchanges decide:

1. Blocks send the distinct hashes of their anchors and learn which of them others hold too.
2. Around shared anchors they send the distinct passages, and the reference shard that an anchor
   belongs to finds the first document of every window in them.

Blocks send a passage once, however many of their documents repeat it. The passages around an anchor
that very many blocks hold are sent window by window and spread by the window's hash, so that no
shard gathers all neighbours of one common passage.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridsight.llm.frames import range_of, with_results
from gridsight.llm.hashing import mixed, rolling, sliding_min
from gridsight.llm.sharding import weighted_splitters

BLOCK_BYTES = 1 << 20
SHARD_BYTES = 16 << 20
COMMON_BLOCKS = 1_000
RIVALS = 5_000
NOTE = "block int, part int, step int, data binary"


@dataclass(frozen=True)
class Alphabet:
    """How texts become symbols, and what a reference shard does with passages.

    ``read(flat, offsets)`` gives a hash for each symbol, the symbols' offsets by document, the
    symbols' own bytes, and where each symbol starts in them, with the end as the last place. Hashes
    only bring like passages together; their bytes decide. ``count(passage)`` is the number of symbols
    in such bytes. ``resolve(passages, order, window)`` takes distinct passages in rising order of
    their first document and gives, for each window of each passage in turn, the order of the first
    document that holds it.
    """

    window: int
    anchor: int
    count: Callable[[bytes], int]
    read: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, bytes, np.ndarray]]
    resolve: Callable[[list[bytes], list[int], int], np.ndarray]


def flat_texts(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a table's texts in one array, and where each text ends; NULL is empty."""
    texts = table["text"].combine_chunks()
    texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) and texts.num_chunks == 1 else texts
    texts = pa.concat_arrays(texts.chunks) if isinstance(texts, pa.ChunkedArray) else texts
    raw = pa.array([x or b"" for x in texts.cast(pa.binary()).to_pylist()], pa.large_binary())
    offsets = np.frombuffer(raw.buffers()[1], np.int64)[: len(raw) + 1]
    flat = np.frombuffer(raw.buffers()[2] or b"", np.uint8)[: offsets[-1]] if len(raw) and offsets[-1] else np.zeros(0, np.uint8)
    return flat, offsets


class Block:
    """One block's documents in rising order, its windows grouped by anchor."""

    def __init__(self, table: pa.Table, alphabet: Alphabet, n_parts: int) -> None:
        self.table = table.sort_by([("id", "ascending"), ("hash", "ascending")])
        self.flat, self.offsets = flat_texts(self.table)
        self.alphabet, self.n_parts = alphabet, n_parts
        window = alphabet.window
        symbols, self.ends, self.raw, self.places = alphabet.read(self.flat, self.offsets)
        self.n_symbols = len(symbols)
        ids = self.table["id"].to_numpy()
        self.rank = np.cumsum(np.concatenate(([0], ids[1:] != ids[:-1]))) if len(ids) else np.zeros(0, np.int64)
        self.first = self.last = self.doc = np.zeros(0, np.int64)
        self.key = np.zeros(0, np.uint64)
        self.grams = rolling(symbols, alphabet.anchor) if self.n_symbols >= window else self.key
        if self.n_symbols >= window:
            places = np.uint64((1 << max(16, self.n_symbols.bit_length())) - 1)
            packed = (self.grams & ~places) | np.arange(len(self.grams), dtype=np.uint64)
            at = (sliding_min(packed, window - alphabet.anchor + 1) & places).astype(np.int64)
            inside = np.ones(len(at), bool)
            for start, end in zip(self.ends[:-1], self.ends[1:]):
                inside[max(start, end - window + 1): end] = False
            starts = np.flatnonzero(inside)
            new = np.flatnonzero((np.diff(starts, prepend=-9) != 1) | (np.diff(at[starts], prepend=-9) != 0))
            if len(new):
                self.first = starts[new]
                self.last = starts[np.append(new[1:], len(starts)) - 1]
                # Chosen hashes are small ones; mixed again, they spread evenly over the shards.
                self.key = mixed(self.grams[at[self.first]] * np.uint64(3))
                self.doc = self.rank[np.searchsorted(self.ends, self.first, side="right") - 1]
        pa.default_memory_pool().release_unused()
        self.short = self.key >> np.uint64(16)
        self.distinct, self.number = np.unique(self.short, return_inverse=True)

    def part(self, key: np.ndarray) -> np.ndarray:
        """The shard of a 48-bit key; rising keys have rising shards."""
        return ((key >> np.uint64(16)) * np.uint64(self.n_parts) >> np.uint64(32)).astype(np.int64)

    def anchor_notes(self, block: int) -> list[tuple]:
        cuts = np.searchsorted(self.part(self.distinct), np.arange(self.n_parts + 1))
        packed = self.distinct.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]
        return [(block, p, 0, packed[a:b].tobytes()) for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]

    def passages(self, flags: np.ndarray) -> None:
        """Find the distinct passages around shared anchors, given what others hold of each anchor."""
        low = np.full(len(self.distinct), np.iinfo(np.int64).max)
        high = np.full(len(self.distinct), -1)
        np.minimum.at(low, self.number, self.doc)
        np.maximum.at(high, self.number, self.doc)
        level = np.maximum(flags, low < high)[self.number] if len(self.number) else np.zeros(0, int)
        first, last, route, doc = (x[level == 1] for x in (self.first, self.last, self.short, self.doc))
        common = np.flatnonzero(level == 2)
        if len(common):
            sizes = self.last[common] - self.first[common] + 1
            at = np.repeat(self.first[common] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            gap = self.alphabet.window - self.alphabet.anchor
            own = mixed(self.grams[at] * np.uint64(3) + self.grams[at + gap // 2] * np.uint64(5) + self.grams[at + gap]) >> np.uint64(16)
            first, last = np.concatenate((first, at)), np.concatenate((last, at))
            route, doc = np.concatenate((route, own)), np.concatenate((doc, np.repeat(self.doc[common], sizes)))
            order = np.lexsort((first, doc))
            first, last, route, doc = first[order], last[order], route[order], doc[order]
        raw, begin, end = self.raw, self.places[first], self.places[last + self.alphabet.window]
        seen: dict[bytes, int] = {}
        self.runs = first, last, doc
        self.passage = np.fromiter(
            (seen.setdefault(raw[a:b], len(seen)) for a, b in zip(begin.tolist(), end.tolist())),
            np.int64, len(first))
        _, example = np.unique(self.passage, return_index=True)
        self.texts, self.texts_doc, self.texts_route = list(seen), doc[example], route[example]
        self.texts_windows = (last - first + 1)[example]
        self.by_part = np.argsort(self.part(self.texts_route), kind="stable")

    def passage_notes(self, block: int) -> list[tuple]:
        notes, parts = [], self.part(self.texts_route)[self.by_part]
        cuts = np.searchsorted(parts, np.arange(self.n_parts + 1))
        for p, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if b > a:
                chosen = self.by_part[a:b]
                head = np.zeros(b - a, "<u8,<u4,<u4")
                head["f0"], head["f1"] = self.texts_route[chosen], self.texts_doc[chosen]
                texts = [self.texts[i] for i in chosen.tolist()]
                head["f2"] = [len(x) for x in texts]
                notes.append((block, p, 1, np.uint32(b - a).tobytes() + head.tobytes() + b"".join(texts)))
        return notes

    def covered(self, bits: bytes) -> np.ndarray:
        """Which symbols lie in a window that an earlier document holds."""
        first, last, doc = self.runs
        delta = np.zeros(self.n_symbols + 1, np.int64)
        if len(first):
            sizes = self.texts_windows
            starts = np.empty(len(sizes), np.int64)
            starts[self.by_part] = np.cumsum(sizes[self.by_part]) - sizes[self.by_part]
            old = np.frombuffer(bits, np.uint8)
            run = last - first + 1
            at = np.arange(run.sum()) - np.repeat(np.cumsum(run) - run, run)
            hit = old[np.repeat(starts[self.passage], run) + at].astype(bool) | np.repeat(doc > self.texts_doc[self.passage], run)
            begin = (np.repeat(first, run) + at)[hit]
            np.add.at(delta, begin, 1)
            np.add.at(delta, begin + self.alphabet.window, -1)
        return np.cumsum(delta[:-1]) > 0


def notes_table(rows: list[tuple]) -> pa.Table:
    columns = list(zip(*rows)) or [[]] * 4
    return pa.table({n: pa.array(c, t) for n, c, t in zip(
        ("block", "part", "step", "data"), columns, (pa.int32(), pa.int32(), pa.int32(), pa.binary()))})


def note_rows(notes: pa.Table, step: int) -> list[dict]:
    return sorted((r for r in notes.to_pylist() if r["step"] == step), key=lambda r: (r["part"], r["block"]))


def _shared_anchors(notes: pa.Table) -> pa.Table:
    """Per anchor of each block: 0 if no other block holds it, 2 if very many do, else 1."""
    rows = note_rows(notes, 0)
    keys = []
    for row in rows:
        wide = np.zeros((len(row["data"]) // 6, 8), np.uint8)
        wide[:, :6] = np.frombuffer(row["data"], np.uint8).reshape(-1, 6)
        keys.append(wide.view("<u8").ravel())
    _, number, count = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
    level = np.where(count > COMMON_BLOCKS, 2, np.where(count > 1, 1, 0)).astype(np.uint8)[number]
    cuts = np.cumsum([0] + [len(k) for k in keys])
    return notes_table([(r["block"], r["part"], 0, level[a:b].tobytes()) for r, a, b in zip(rows, cuts, cuts[1:])])


def _first_documents(notes: pa.Table, alphabet: Alphabet) -> pa.Table:
    """Per window of each passage of each block: 1 if an earlier document holds it, else 0."""
    rows, sent = note_rows(notes, 1), []
    first: dict[bytes, int] = {}
    by_anchor: dict[int, list[bytes]] = {}
    for row in rows:
        data, n = row["data"], int(np.frombuffer(row["data"], "<u4", 1)[0])
        head = np.frombuffer(data, "<u8,<u4,<u4", n, 4)
        at, own = 4 + 16 * n, []
        for key, doc, size in head.tolist():
            text, order = data[at: at + size], (row["block"] << 32) + doc
            at += size
            if text not in first:
                by_anchor.setdefault(key, []).append(text)
                first[text] = order
            elif order < first[text]:
                first[text] = order
            own.append((text, order))
        sent.append(own)
    # A passage without a rival at its anchor is decided by its own first document. Rivals are
    # resolved in batches of whole anchors, which bounds the memory of a shard.
    windows: dict[bytes, np.ndarray] = {}
    batch: list[bytes] = []
    groups = [texts for texts in by_anchor.values() if len(texts) > 1]
    for k, texts in enumerate(groups):
        batch += texts
        if k == len(groups) - 1 or len(batch) >= RIVALS:
            batch.sort(key=first.__getitem__)
            found, at = alphabet.resolve(batch, [first[t] for t in batch], alphabet.window), 0
            for text in batch:
                size = alphabet.count(text) - alphabet.window + 1
                windows[text] = found[at: at + size]
                at += size
            batch = []
    out = []
    for row, own in zip(rows, sent):
        flags = []
        for text, order in own:
            if text in windows:
                flags.append((windows[text] < order).astype(np.uint8).tobytes())
            else:
                flags.append((b"\1" if first[text] < order else b"\0") * (alphabet.count(text) - alphabet.window + 1))
        out.append((row["block"], row["part"], 1, b"".join(flags)))
    return notes_table(out)


def in_blocks(df: DataFrame, doc_id: str, text: str, block_bytes: int) -> tuple[DataFrame, float]:
    """Documents with the ``block`` that their id falls into, and the bytes of all texts.

    A block holds about ``block_bytes`` of text. The columns besides id and text travel in ``rest``.
    """
    length = F.coalesce(F.octet_length(text), F.lit(0)).cast("double") + 64
    place = F.coalesce(F.col(doc_id).cast("long"), F.lit((1 << 63) - 1))
    sizes = df.select(place.alias("id"), length.alias("size"))
    total = sizes.agg(F.sum("size")).first()[0] or 0.0
    splitters = weighted_splitters(sizes, F.col("id"), F.col("size"), int(total // block_bytes) + 1, total)
    docs = df.select(range_of(place, splitters).alias("block"), place.alias("id"), F.xxhash64(text).alias("hash"),
                     F.col(text).alias("text"), F.struct(*[F.col(f"`{c}`") for c in df.columns if c != text]).alias("rest"))
    return docs, total


def mark_repeats(df: DataFrame, doc_id: str, text: str, alphabet: Alphabet, fields: list[T.StructField],
                 results: Callable[[Block, np.ndarray], dict[str, pa.Array]], block_bytes: int = BLOCK_BYTES,
                 shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Mark repeated symbols in every text and add the columns that ``results`` makes of the marks.

    Documents with equal ids are one document here; a NULL id counts as later than any other.
    """
    docs, total = in_blocks(df, doc_id, text, block_bytes)
    n_parts = int(total // shard_bytes) + 1
    schema = with_results(df, fields)
    inner = T.StructType([T.StructField("text", T.StringType()), docs.schema["rest"], *[
        T.StructField(f"_result_{i}", f.dataType) for i, f in enumerate(fields)]])
    blocks = docs.groupBy("block")

    def anchors(table: pa.Table) -> pa.Table:
        return notes_table(Block(table, alphabet, n_parts).anchor_notes(table["block"][0].as_py()))

    def passages(table: pa.Table, notes: pa.Table) -> pa.Table:
        if not table.num_rows:
            return notes_table([])
        block = Block(table, alphabet, n_parts)
        block.passages(np.frombuffer(b"".join(r["data"] for r in note_rows(notes, 0)), np.uint8))
        return notes_table(block.passage_notes(table["block"][0].as_py()))

    def finish(table: pa.Table, notes: pa.Table) -> pa.Table:
        from pyspark.sql.pandas.types import to_arrow_schema

        out = to_arrow_schema(inner)
        if not table.num_rows:
            return out.empty_table()
        block = Block(table, alphabet, n_parts)
        block.passages(np.frombuffer(b"".join(r["data"] for r in note_rows(notes, 0)), np.uint8))
        made = results(block, block.covered(b"".join(r["data"] for r in note_rows(notes, 1))))
        columns = [block.table["text"], block.table["rest"], *[made[f.name] for f in fields]]
        return pa.Table.from_arrays([c.cast(f.type) for c, f in zip(columns, out)], schema=out)

    shared = blocks.applyInArrow(anchors, NOTE).groupBy("part").applyInArrow(_shared_anchors, NOTE)
    found = blocks.cogroup(shared.groupBy("block")).applyInArrow(passages, NOTE).groupBy("part").applyInArrow(
        lambda notes: _first_documents(notes, alphabet), NOTE)
    out = blocks.cogroup(shared.unionByName(found).groupBy("block")).applyInArrow(finish, inner)
    made = {f.name: F.col(f"_result_{i}") for i, f in enumerate(fields)}
    return out.select(*[(made[f.name] if f.name in made else F.col("text") if f.name == text else F.col("rest")[f.name]).alias(f.name)
                        for f in schema])
