"""Time-series window operators.

All frames count rows, not days: "7 previous rows" reaches across gaps in the
calendar. Every window is partitioned by an entity key (region, station,
plant), so the work spreads over tasks by entity; a series without an entity
key is a short daily series bounded by its date range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def series_window(partition: Sequence[str] | None, order: Sequence[Column | str]) -> WindowSpec:
    w = Window.partitionBy(*partition) if partition else Window.partitionBy()
    return w.orderBy(*order)


def previous(c: Column | str, w: WindowSpec, n: int = 1) -> Column:
    """Value ``n`` rows earlier."""
    return F.lag(c, n).over(w)


def following(c: Column | str, w: WindowSpec, n: int = 1) -> Column:
    """Value ``n`` rows later."""
    return F.lead(c, n).over(w)


def trailing(fn, c: Column | str, w: WindowSpec, n: int = 7) -> Column:
    """``fn`` over up to ``n`` earlier rows; partial frames count and the first row is NULL."""
    return fn(c).over(w.rowsBetween(-n, -1))


def trailing_full(fn, c: Column | str, w: WindowSpec, n: int) -> Column:
    """``fn`` over exactly ``n`` earlier rows, NULL unless all ``n`` values exist."""
    frame = w.rowsBetween(-n, -1)
    return F.when(F.count(c).over(frame) == n, fn(c).over(frame))


def rolling_stats(c: Column | str, w: WindowSpec, n: int = 14, min_periods: int = 5) -> tuple[Column, Column]:
    """Mean and sample standard deviation over the current and ``n - 1`` earlier rows.

    NULL unless at least ``min_periods`` values exist.
    """
    frame = w.rowsBetween(-(n - 1), 0)
    enough = F.count(c).over(frame) >= min_periods
    return F.when(enough, F.avg(c).over(frame)), F.when(enough, F.stddev_samp(c).over(frame))


def forward_fill(c: Column | str, w: WindowSpec) -> Column:
    """Last non-NULL value up to and including the current row."""
    return F.last(c, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))


def backward_fill(c: Column | str, partition: Sequence[str] | None, order_desc: Sequence[Column]) -> Column:
    """Next non-NULL value from the current row on, as a forward fill in reverse order."""
    return forward_fill(c, series_window(partition, order_desc))


def forward_fill_chunked(
    df: DataFrame,
    entity: Sequence[str],
    chunk: Column,
    order: Sequence[Column],
    columns: Sequence[str],
) -> DataFrame:
    """Forward fill ``columns`` per ``entity`` in ``order``, split into chunks.

    A plain forward fill is one window per entity; a hot entity then lands in a
    single task. Here each (entity, chunk) fills locally, the last known value
    of every chunk is carried over the short per-entity series of chunk
    summaries, and the carried value fills the chunk's leading gaps. The
    result equals a forward fill over the whole entity series provided the
    chunks follow ``order`` (for example a month of the timestamp being
    ordered on).
    """
    # One key column, in which NULL equals NULL, so that fill, summary and join all use the same shuffle.
    keyed = df.withColumn("_key", F.struct(*entity, chunk.alias("_chunk"))).repartition("_key")
    local_w = series_window(["_key"], order)
    ordering = F.struct(*order)
    filled = keyed.select(
        "*",
        *[forward_fill(c, local_w).alias(f"_ff_{c}") for c in columns],
    )
    # Per chunk: the last non-NULL value of each column in order.
    summary = keyed.groupBy("_key").agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), ordering)).alias(f"_last_{c}") for c in columns]
    )
    carry_w = series_window([f"_key.{k}" for k in entity], ["_key._chunk"]).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(
        "_key",
        *[F.last(f"_last_{c}", ignorenulls=True).over(carry_w).alias(f"_in_{c}") for c in columns],
    )
    out = filled.join(carried, ["_key"], "left")
    for c in columns:
        out = out.withColumn(c, F.coalesce(F.col(f"_ff_{c}"), F.col(f"_in_{c}")))
    return out.drop("_key", *[f"_ff_{c}" for c in columns], *[f"_in_{c}" for c in columns])


def percentile_position(c: Column | str, partition: Sequence[str]) -> Column:
    """``percent_rank * 100`` in ascending order of ``c``; ties share the lowest rank."""
    return F.percent_rank().over(Window.partitionBy(*partition).orderBy(c)) * F.lit(100.0)
