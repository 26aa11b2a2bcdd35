"""Small helpers that the corpus operators share: names, stored tables and Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridsight.session import shared_dir

BLANKS = " \t\n\x0b\f\r"
"""The characters that separate words: the space and the controls from tab to carriage return."""


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame below the shared folder and read it back, which cuts its lineage."""
    path = f"{shared_dir(df.sparkSession)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_results(df: DataFrame, fields: list[T.StructField]) -> T.StructType:
    """The frame's schema followed by result fields; a result replaces an input column of its name."""
    new = {f.name.lower() for f in fields}
    return T.StructType([f for f in df.schema if f.name.lower() not in new] + fields)


def words_of(text: Column) -> Column:
    """The words of a text as an array; NULL and blank texts give an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+"), "")


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and use it several times in ``body``."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def range_of(value: Column, splitters: list[int], step: int = 64) -> Column:
    """How many of the sorted ``splitters`` are at most ``value``, found by two short scans."""
    whole = F.lit(0)
    if not splitters:
        return whole
    longs = lambda xs: F.array(*[F.lit(x) for x in xs]).cast("array<bigint>")
    below = lambda xs: F.size(F.filter(xs, lambda s: s <= value))
    if len(splitters) <= step:
        return below(longs(splitters))
    head = below(longs(splitters[::step]))
    return F.when(head == 0, whole).otherwise(
        (head - 1) * step + below(F.slice(longs(splitters), (head - 1) * step + 1, step))
    )


def text_slices(batches: Iterator[pa.RecordBatch], text: str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``max_bytes`` of text; a longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def joined(batch: pa.RecordBatch, schema: pa.Schema, results: dict[str, pa.Array], rows=None) -> pa.RecordBatch:
    """Input columns (or the given rows of them) and result columns in the order of ``schema``."""
    column = lambda name: batch.column(name) if rows is None else batch.column(name).take(rows)
    return pa.RecordBatch.from_arrays(
        [(results[f.name] if f.name in results else column(f.name)).cast(f.type) for f in schema], schema=schema
    )
