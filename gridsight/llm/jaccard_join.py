"""Near-duplicate join on word shingles by a blocked sparse product of documents and n-grams.

Two documents link when their shingle sets reach the Jaccard threshold. A document can only link if
enough of its shingles occur elsewhere, and a linked pair shares one of its rarest shingles; both
bounds follow from the sizes. What passes them forms loose groups, in which a sparse product counts
the overlaps exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsight.llm.components import connected_components
from gridsight.llm.frames import stored
from gridsight.llm.hashing import mixed, read_words, rolling
from gridsight.llm.repeats import BLOCK_BYTES, NOTE, SHARD_BYTES, flat_texts, in_blocks, note_rows, notes_table

WORDS = 5
PERCENT = 75
GROUP_ROWS = 2_048
SETS = "doc_id long, n_shingles long, low long, high long, n_rare int, shingles binary"


def pack48(values: np.ndarray) -> bytes:
    """48-bit numbers in six bytes each."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def unpack48(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // 6, 8), np.uint8)
    wide[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return wide.view("<u8").ravel()


def least_overlap(n: np.ndarray, percent: int) -> np.ndarray:
    """The fewest shingles that a set of ``n`` shares with any set that it links with."""
    return -(-n * percent // 100)


class ShingleBlock:
    """The distinct shingles of each document of a block, as 48-bit hashes."""

    def __init__(self, table: pa.Table, width: int, n_parts: int) -> None:
        self.table = table.sort_by([("id", "ascending"), ("hash", "ascending")])
        flat, offsets = flat_texts(self.table)
        flat = np.where((flat >= 65) & (flat <= 90), flat + 32, flat).astype(np.uint8)
        symbols, ends, _ = read_words(flat, offsets)
        grams = rolling(symbols, width) if len(symbols) >= width else symbols[:0]
        sets = []
        for a, b in zip(ends, ends[1:]):
            found = grams[a: b - width + 1] if b - a >= width else rolling(symbols[a:b], b - a) + np.uint64(b - a) if b > a else symbols[:0]
            sets.append(np.unique(mixed(found) >> np.uint64(16)))
        self.sizes = np.array([len(s) for s in sets], np.int64)
        self.values = np.concatenate(sets) if sets else symbols[:0]
        # Half of all shingles, chosen by their hash, are counted over all documents; that shows
        # which documents are mostly unlike any other at half the cost.
        self.counted = self.values & np.uint64(1) == 0
        self.distinct, self.number, self.here = np.unique(self.values[self.counted], return_inverse=True, return_counts=True)
        self.n_parts = n_parts

    def notes(self, block: int) -> list[tuple]:
        part = ((self.distinct >> np.uint64(16)) * np.uint64(self.n_parts) >> np.uint64(32)).astype(np.int64)
        cuts = np.searchsorted(part, np.arange(self.n_parts + 1))
        return [(block, p, 0, pack48(self.distinct[a:b])) for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]

    def sets(self, elsewhere: np.ndarray, percent: int) -> pa.Table:
        """A row for each document; only those that may link carry their shingles, rarest first."""
        level = np.full(len(self.values), 99, np.uint64)
        level[self.counted] = np.where(elsewhere > 0, elsewhere + 1, self.here > 1)[self.number]
        ids, rows, at = self.table["id"].to_numpy(), [], 0
        for doc, n in zip(ids.tolist(), self.sizes.tolist()):
            values, levels = self.values[at: at + n], level[at: at + n]
            at += n
            alone, spare = int(np.count_nonzero(levels == 0)), n - int(least_overlap(n, percent))
            low, high = (int(x) for x in np.array([values.sum(), (mixed(values)).sum()], np.uint64).view(np.int64)) if n else (0, 0)
            if not n or alone > spare:
                rows.append((doc, n, low, high, 0, None))
            else:
                order = np.argsort(levels << np.uint64(48) | values)
                rows.append((doc, n, low, high, spare + 1 - alone, pack48(np.roll(values[order], -alone))))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary())
        names = ("doc_id", "n_shingles", "low", "high", "n_rare", "shingles")
        return pa.table({n: pa.array(c, k) for n, c, k in zip(names, list(zip(*rows)) or [[]] * 6, kinds)})


def _spread(notes: pa.Table) -> pa.Table:
    """For each shingle of each block, 0 if no other block has it, else the logarithm of their number."""
    rows = note_rows(notes, 0)
    keys = [unpack48(r["data"]) for r in rows]
    _, number, count = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
    level = np.where(count > 1, np.log2(count).astype(int) + 1, 0).astype(np.uint8)[number]
    cuts = np.cumsum([0] + [len(k) for k in keys])
    return notes_table([(r["block"], r["part"], 0, level[a:b].tobytes()) for r, a, b in zip(rows, cuts, cuts[1:])])


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """A label for each set; sets that links connect, directly or not, share it.

    A row of the product counts the overlaps of one set with all others. Rows run until all that are
    left belong to one component: no link between those could change it.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    column = np.unique(np.concatenate(sets), return_inverse=True)[1]
    owner = np.repeat(np.arange(n), sizes)
    by_column = owner[np.argsort(column, kind="stable")]
    cuts = np.concatenate(([0], np.cumsum(np.bincount(column))))
    starts = np.cumsum(sizes) - sizes
    label, open_ = np.arange(n), np.ones(n, bool)
    while True:
        main = np.bincount(label).argmax()
        left = np.flatnonzero(open_ & (label != main))
        if not len(left):
            return label
        row = left[0]
        open_[row] = False
        columns = column[starts[row]: starts[row] + sizes[row]]
        length = cuts[columns + 1] - cuts[columns]
        at = np.repeat(cuts[columns] - np.cumsum(length) + length, length) + np.arange(length.sum())
        overlap = np.bincount(by_column[at], minlength=n)
        near = np.flatnonzero(100 * overlap >= percent * (sizes + sizes[row] - overlap))
        joined = np.unique(label[near])
        if len(joined) > 1:
            label[np.isin(label, joined)] = joined[0]


def _hubs(table: pa.Table) -> pa.Table:
    """Tie the documents that share a rare shingle to the first of them."""
    key = np.concatenate([unpack48(x) for x in table["keys"].to_pylist()])
    doc = np.concatenate([np.frombuffer(x, "<i8") for x in table["docs"].to_pylist()])
    order = np.lexsort((doc, key))
    key, doc = key[order], doc[order]
    first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
    pairs = np.stack((np.repeat(doc[first], np.diff(first, append=len(key))), doc))
    pairs = np.unique(pairs[:, pairs[0] != pairs[1]], axis=1)
    return pa.table({"a": pairs[0], "b": pairs[1]})


def link_documents(df: DataFrame, doc_id: str, text: str, width: int = WORDS, percent: int = PERCENT,
                   block_bytes: int = BLOCK_BYTES, shard_bytes: int = SHARD_BYTES, group_rows: int = GROUP_ROWS) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    Words are lower-cased (A-Z) and stand between blanks. A text of fewer than ``width`` words is one
    shingle; a NULL or blank one has none and links with nothing. Rows with equal ids are compared
    one by one and then share a component. NULL ids count as one id, the largest long.
    """
    docs, total = in_blocks(df.select(doc_id, text), doc_id, text, block_bytes)
    docs, n_parts = docs.drop("rest"), int(total // shard_bytes) + 1
    blocks = docs.groupBy("block")

    def shingles(table: pa.Table) -> pa.Table:
        return notes_table(ShingleBlock(table, width, n_parts).notes(table["block"][0].as_py()))

    def sets(table: pa.Table, notes: pa.Table) -> pa.Table:
        block = ShingleBlock(table, width, n_parts)
        return block.sets(np.frombuffer(b"".join(r["data"] for r in note_rows(notes, 0)), np.uint8), percent)

    spread = blocks.applyInArrow(shingles, NOTE).groupBy("part").applyInArrow(_spread, NOTE)
    known = stored(blocks.cogroup(spread.groupBy("block")).applyInArrow(sets, SETS), "shingle-sets")

    # Equal sets are one class; only its first document takes part in the product.
    same = ["n_shingles", "low", "high"]
    likely = known.where("shingles IS NOT NULL")
    classes = stored(likely.groupBy(*same).agg(F.min("doc_id").alias("first")), "shingle-classes")

    # Few shards, because a pair of documents is tied anew in each.
    n_ties = n_parts // 8 + 1

    def rare(batches):
        for batch in batches:
            found = [unpack48(x[: 6 * n]) for x, n in zip(batch["shingles"].to_pylist(), batch["n_rare"].to_pylist())]
            if found:
                key = np.concatenate(found)
                doc = np.repeat(batch["doc_id"].to_numpy(), [len(f) for f in found])
                part = (key % np.uint64(n_ties)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                cuts = np.searchsorted(part[order], np.arange(n_ties + 1))
                rows = [(p, pack48(key[order[a:b]]), doc[order[a:b]].astype("<i8").tobytes())
                        for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))],
                                                 names=["part", "keys", "docs"])

    firsts = likely.join(classes.select(F.col("first").alias("doc_id"), *same), ["doc_id", *same]).dropDuplicates(["doc_id", *same])
    firsts = stored(firsts.select("doc_id", "n_rare", "shingles"), "shingle-firsts")
    ties = firsts.mapInArrow(rare, "part int, keys binary, docs binary").groupBy("part").applyInArrow(_hubs, "a long, b long")
    loose = connected_components(ties)

    # A large group is cut into pieces, and each pair of pieces is a task of its own.
    counts = loose.groupBy("component").agg(F.ceil(F.count("*") / group_rows).cast("int").alias("pieces"))
    piece = F.pmod(F.xxhash64("node"), F.col("pieces")).cast("int")
    placed = loose.join(counts, "component").select(F.col("node").alias("doc_id"), "component", "pieces", piece.alias("piece"))
    tasks = firsts.join(placed, "doc_id").select(
        "doc_id", "shingles", "component", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("other"), "piece").select(
        "doc_id", "shingles", "component", F.least("piece", "other").alias("i"), F.greatest("piece", "other").alias("j"))

    def links(table: pa.Table) -> pa.Table:
        doc = table["doc_id"].to_numpy()
        order = np.argsort(doc, kind="stable")
        data = table["shingles"].to_pylist()
        label = linked_groups([unpack48(data[i]) for i in order], percent)
        _, first, number = np.unique(label, return_index=True, return_inverse=True)
        return pa.table({"a": doc[order][first[number]], "b": doc[order]})

    found = connected_components(tasks.groupBy("component", "i", "j").applyInArrow(links, "a long, b long")
                                 .unionByName(likely.join(classes, same).select(F.col("first").alias("a"), F.col("doc_id").alias("b"))))
    return known.select("doc_id", "n_shingles").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
