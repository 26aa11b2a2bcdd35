"""Packing by power-of-two decomposition: every piece of a document fills a sequence of its own."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridsight.llm.bpe import loaded
from gridsight.llm.frames import joined, text_slices, with_results


def binary_lengths(n: int, longest: int) -> list[int]:
    """Powers of two that sum to ``n``, longest first, none over ``longest`` (itself a power of two)."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


def pack_documents(df: DataFrame, text: str, spec: str, end_id: int, longest: int = 4096) -> DataFrame:
    """Cut each document's ids, closed by ``end_id``, into pieces whose lengths are powers of two.

    Returns a row for each piece: the input columns without the text, ``start`` (ids of the document
    before it), ``length``, ``tokens`` (little-endian unsigned 32-bit ids), ``doc_tokens`` (ids of the
    whole document), ``bucket`` (the length's power of two), ``sequence_id`` and ``offset``. A piece
    is a sequence without padding and never shares it; batches take equal lengths from one
    ``bucket``. A NULL or empty text is one piece that holds ``end_id`` alone.
    """
    fields = [T.StructField(n, T.LongType(), False) for n in ("start", "length", "doc_tokens")]
    fields += [T.StructField("tokens", T.BinaryType(), False), T.StructField("bucket", T.IntegerType(), False)]
    schema = with_results(df, fields)
    schema = T.StructType([f for f in schema if f.name not in (text, "sequence_id", "offset")])
    sent = df.sparkSession.sparkContext.broadcast(spec)

    def pack(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        out, bpe = to_arrow_schema(schema), loaded(sent.value)
        for batch in text_slices(batches, text):
            ids, counts = bpe.encode(batch.column(text).to_pylist())
            closed = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
            totals = counts + 1
            pieces = [binary_lengths(int(n), longest) for n in totals]
            rows = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
            lengths = np.concatenate(pieces).astype(np.int64)
            ends = np.cumsum(lengths)
            tokens = pa.Array.from_buffers(pa.binary(), len(lengths), [
                None, pa.py_buffer(np.concatenate(([0], ends * 4)).astype(np.int32)), pa.py_buffer(closed)])
            yield joined(batch, out, {
                "start": pa.array(ends - lengths - (np.cumsum(totals) - totals)[rows]),
                "length": pa.array(lengths),
                "doc_tokens": pa.array(totals[rows]),
                "tokens": tokens,
                "bucket": pa.array(np.log2(lengths).astype(np.int32)),
            }, rows=pa.array(rows))

    return df.mapInArrow(pack, schema).withColumns(
        {"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
