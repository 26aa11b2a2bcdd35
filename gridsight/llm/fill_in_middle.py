"""Fill-in-the-middle training texts: a document's middle lines are moved to its end.

A text is cut between lines at two places that depend on the document's id alone, so a repeated or
resumed run gives the same texts.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridsight.llm.boundaries import line_boundaries
from gridsight.llm.frames import joined, text_slices, with_results

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
"""Marks before each part. A text that holds one of them stays as it is."""


def draws(key: Column, seed: int) -> Column:
    """Four unsigned 32-bit numbers from the SHA-256 of the seed and a document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")).cast("binary"), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])


def arranged(text: str, first: int, second: int, suffix_first: bool) -> tuple[str, int, int]:
    """The text with its middle last, and the lengths of prefix and middle."""
    prefix, rest, middle = text[:first], text[second:], text[first:second]
    parts = (SUFFIX, rest, PREFIX, prefix) if suffix_first else (PREFIX, prefix, SUFFIX, rest)
    return "".join((*parts, MIDDLE, middle)), first, second - first


def fill_in_middle(df: DataFrame, key: str, text: str, seed: int = 7, percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """Add the rearranged text as ``fim_text``, with ``form``, ``n_lines``, ``prefix_chars`` and ``middle_chars``.

    ``percent`` of the documents are rearranged; of these, ``suffix_first_percent`` have the form ``spm``
    (suffix, prefix, middle) and the others ``psm``. The rest, empty texts and texts that hold a mark are
    ``plain``: they stay as they are and their lengths are NULL. A NULL text counts as empty; a NULL id
    draws like the empty id. Input columns of the same names are replaced, others are kept.
    """
    long = T.LongType()
    fields = [T.StructField("fim_text", T.StringType(), False), T.StructField("form", T.StringType(), False),
              T.StructField("n_lines", long, False), T.StructField("prefix_chars", long), T.StructField("middle_chars", long)]
    schema = with_results(df, fields)
    drawn = df.withColumn("_draws", draws(F.coalesce(F.col(key).cast("string"), F.lit("")), seed))

    def rearrange(value: str, numbers: list[int]) -> tuple[str, str, int, int | None, int | None]:
        edges = line_boundaries(value)
        n, (h1, h2, h3, h4) = len(edges) - 1, numbers
        if not value or any(mark in value for mark in (PREFIX, SUFFIX, MIDDLE)) or h3 % 100 >= percent:
            return value, "plain", n, None, None
        first, second = sorted((h1 % (n + 1), h2 % (n + 1)))
        suffix_first = h4 % 100 < suffix_first_percent
        out, prefix, middle = arranged(value, edges.select(first), edges.select(second), suffix_first)
        return out, "spm" if suffix_first else "psm", n, prefix, middle

    def convert(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        out = to_arrow_schema(schema)
        for batch in text_slices(batches, text):
            rows = [rearrange(t or "", h) for t, h in zip(batch.column(text).to_pylist(), batch.column("_draws").to_pylist())]
            yield joined(batch, out, {f.name: pa.array(column, out.field(f.name).type) for f, column in zip(fields, zip(*rows))})

    return drawn.mapInArrow(convert, schema)


def restored(fim_text: Column, form: Column) -> Column:
    """The original text, put together again from a rearranged one and its form."""

    def part(mark: str, until: str | None) -> Column:
        after = F.split_part(fim_text, F.lit(mark), F.lit(2))
        return F.split_part(after, F.lit(until), F.lit(1)) if until else after

    psm = F.concat(part(PREFIX, SUFFIX), part(MIDDLE, None), part(SUFFIX, MIDDLE))
    spm = F.concat(part(PREFIX, MIDDLE), part(MIDDLE, None), part(SUFFIX, PREFIX))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(fim_text)
