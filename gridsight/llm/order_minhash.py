"""Order MinHash fingerprints: signatures that react to moved text as well as to changed text.

A text's k-mers are numbered by occurrence, so that repeats differ. Each bin of the hash range keeps
its smallest k-mers, puts them back into text order and hashes the tuple. Two texts agree in a bin
if they share its smallest k-mers in the same order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridsight.llm.frames import joined, range_of, text_slices, with_results
from gridsight.llm.sharding import weighted_splitters

BINS, KEPT, K = 64, 2, 8
MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def signature(text: str) -> np.ndarray:
    """One unsigned 32-bit number for each bin; 0 marks a bin without k-mers.

    Texts shorter than ``K`` characters use k-mers of the largest power of two that fits; the empty text has only empty bins.
    """
    out = np.zeros(BINS, np.uint32)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
    if not len(codes):
        return out
    width, kmers = 1, codes * MIX
    while width < K and len(kmers) > width:
        kmers = kmers[:-width] * (MIX + np.uint64(2 * width)) + kmers[width:]
        kmers ^= kmers >> np.uint64(29)
        width *= 2
    hashes = _mixed(kmers)
    ordered = np.sort(hashes)
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if len(repeated):
        at = np.flatnonzero(np.isin(hashes, repeated))
        at = at[np.argsort(hashes[at], kind="stable")]
        first = np.flatnonzero(np.concatenate(([True], hashes[at][1:] != hashes[at][:-1])))
        number = np.arange(len(at)) - np.repeat(first, np.diff(first, append=len(at)))
        hashes[at] = _mixed(hashes[at] + number.astype(np.uint64) * MIX)
    # The high bits of a hash choose the bin and rank it there; the low bits hold its place.
    bits = np.uint64(max(20, len(hashes).bit_length()))
    places = np.uint64((1 << int(bits)) - 1)
    packed = np.sort((hashes & ~places) | np.arange(len(hashes), dtype=np.uint64))
    starts = np.searchsorted(packed, np.arange(BINS, dtype=np.uint64) << np.uint64(58))
    ends = np.append(starts[1:], len(packed))
    chosen = np.minimum(starts[:, None] + np.arange(KEPT), len(packed) - 1)
    there = starts[:, None] + np.arange(KEPT) < ends[:, None]
    place = np.sort(np.where(there, packed[chosen] & places, places), axis=1)
    values = np.where(place < places, hashes[np.minimum(place, np.uint64(len(hashes) - 1)).astype(np.int64)], np.uint64(0))
    tuple_hash = np.zeros(BINS, np.uint64)
    for column in values.T:
        tuple_hash = _mixed(tuple_hash * MIX + column)
    return np.where(there[:, 0], np.maximum(tuple_hash.astype(np.uint32), 1), 0).astype(np.uint32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the bins used by either text that agree; 1 for two empty texts."""
    used = np.count_nonzero(a | b)
    return float(np.count_nonzero((a == b) & (a > 0)) / used) if used else 1.0


def written(sig: np.ndarray) -> str:
    """A signature as text: eight hexadecimal digits for each bin."""
    return sig.astype(">u4").tobytes().hex()


def fingerprint_texts(df: DataFrame, text: str) -> DataFrame:
    """Add ``fingerprint``; NULL counts as the empty text. Equal texts have equal fingerprints."""
    schema = with_results(df, [T.StructField("fingerprint", T.StringType(), False)])

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        out = to_arrow_schema(schema)
        for batch in text_slices(batches, text):
            found = [written(signature(x or "")) for x in batch.column(text).to_pylist()]
            yield joined(batch, out, {"fingerprint": pa.array(found, pa.string())})

    return df.mapInArrow(run, schema)


def compare_neighbours(df: DataFrame, doc_id: str, text: str, n_ranges: int | None = None) -> DataFrame:
    """Fingerprints of each text, of an edited form of it, and their likeness to each other.

    Documents stand in descending order of ``doc_id`` (NULL last, equal ids by their text's hash) and
    the first follows the last. The edited text replaces the last half of a document's characters by
    as many from the start of the next one. Returns ``doc_id``, ``n_chars``, ``edited``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``.

    Documents are sorted in ranges of ``doc_id``; a copy of each range's first document closes the
    range before it, so that every range sees its neighbours without a global sort in one task.
    """
    place = F.coalesce(F.col(doc_id).cast("long"), F.lit(-(1 << 63)))
    docs = df.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"),
                     F.struct(place.alias("id"), F.xxhash64(F.coalesce(text, F.lit(""))).alias("hash")).alias("place"))
    if n_ranges is None:
        n_ranges = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = df.select(place.alias("id"))
    splitters = weighted_splitters(ids, F.col("id"), F.lit(1.0), n_ranges, float(ids.count()))
    ranged = docs.withColumn("range", range_of(F.col("place.id"), splitters)).withColumn("tail", F.lit(False))
    # The range before a given one holds the larger ids; the very first document closes the last range.
    falling = Window.orderBy(F.desc("range"))
    heads = ranged.groupBy("range").agg(F.max("place").alias("place")).withColumn(
        "to", F.coalesce(F.lag("range").over(falling), F.min("range").over(Window.partitionBy(F.lit(1)))))
    tails = ranged.join(F.broadcast(heads), ["range", "place"]).dropDuplicates(["range", "place"])
    ranged = ranged.unionByName(tails.withColumn("tail", F.lit(True)).withColumn("range", F.col("to")).drop("to"))
    schema = T.StructType([
        T.StructField("doc_id", T.LongType()), T.StructField("n_chars", T.LongType()),
        T.StructField("edited", T.StringType()), T.StructField("fingerprint", T.StringType()),
        T.StructField("edited_fingerprint", T.StringType()), T.StructField("near_edited", T.DoubleType()),
        T.StructField("near_next", T.DoubleType())])

    def run(batches):
        held, rows = None, []
        for batch in text_slices(batches, "text"):
            for number, doc, body, tail in zip(*(batch.column(c).to_pylist() for c in ("range", "doc_id", "text", "tail"))):
                mark = signature(body)
                if held and not held[3]:
                    half = len(held[1]) // 2
                    edited = held[1][: len(held[1]) - half] + body[:half]
                    changed = signature(edited)
                    rows.append((held[0], len(held[1]), edited, written(held[2]), written(changed),
                                 likeness(held[2], changed), likeness(held[2], mark)))
                held = (doc, body, mark, tail)
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 2 + [pa.string()] * 3 + [pa.float64()] * 2)],
                    names=schema.names)
                rows = []

    spread = ranged.repartition("range").sortWithinPartitions("range", "tail", F.desc("place"))
    return spread.select("range", "doc_id", "text", "tail").mapInArrow(run, schema)
