"""Aggregation operators shared by the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def quantiles(c: Column | str, probs: Sequence[float]) -> Column:
    """Exact, linearly interpolated percentiles (position ``p * (n - 1)``), as an array."""
    return F.percentile(c, [float(p) for p in probs])


def zero_filled(fn, c: Column | str) -> Column:
    """Aggregate with NULL counted as 0 (changes ``avg`` and ``min``)."""
    col = F.col(c) if isinstance(c, str) else c
    return fn(F.coalesce(col, F.lit(0.0)))


def shares(df: DataFrame, by: str, count_name: str = "rows", share_name: str = "share") -> DataFrame:
    """Count per value of ``by`` and its share of all rows."""
    counts = df.groupBy(by).agg(F.count(F.lit(1)).alias(count_name))
    # The grouped table has one row per distinct value, so a window over all of it is small.
    total = F.sum(count_name).over(Window.partitionBy())
    return counts.select(by, count_name, (F.col(count_name) / total).alias(share_name))


def dense_days(df: DataFrame, day: str) -> DataFrame:
    """The rows of ``df`` and, for each calendar day missing between its first and last, a row of NULLs.

    ``df`` is one short daily series. It is read once, as each row adds the missing days before the next.
    """
    others = [c for c in df.columns if c != day]
    ahead = df.withColumn("_next", F.lead(day).over(Window.orderBy(day)))
    last = F.greatest(F.date_sub("_next", 1), F.col(day))
    days = ahead.select("*", F.posexplode(F.sequence(F.col(day), last)).alias("_missing", "_day"))
    return days.select(F.col("_day").alias(day), *[F.when(F.col("_missing") == 0, F.col(c)).alias(c) for c in others])
