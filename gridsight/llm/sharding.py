"""Even shards by sampled splitters.

Groups of records are ordered by a key, a size-weighted sample gives quantile boundaries, and the exact
totals of the ranges between them place every group on one line of bytes that is cut into shards.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridsight.llm.frames import range_of, stored

SAMPLES_PER_RANGE = 32
ROWS_PER_RANGE = 200_000
LARGE_SHARE = 50


def weighted_splitters(records: DataFrame, key: Column, weight: Column, n_ranges: int, total: float) -> list[int]:
    """Boundaries of ``n_ranges`` key ranges of about equal weight.

    A record is drawn with a probability in proportion to its weight, decided by a hash of its key,
    so that a repeated run draws the same sample: about ``SAMPLES_PER_RANGE`` keys for each range.
    """
    drawn = n_ranges * SAMPLES_PER_RANGE
    share = weight * F.lit(drawn / max(total, 1.0))
    chance = F.pmod(F.xxhash64(key, F.lit(17)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = records.where(chance < share).select(key.alias("key"), F.greatest(share, F.lit(1.0)).alias("share"))
    rows = sorted((r["key"], r["share"]) for r in sample.collect() if r["key"] is not None)
    step, seen, splitters = sum(s for _, s in rows) / n_ranges, 0.0, []
    for k, s in rows:
        if seen >= step * (len(splitters) + 1) and (not splitters or k > splitters[-1]):
            splitters.append(k)
        seen += s
    return splitters


def _balance(items: list[tuple[int, int]], n_shards: int) -> tuple[list[int], list[int], list[int], list[int]]:
    """Give each item of (size, rows), in falling order of size, to the emptiest shard.

    Returns the items' shards and first slots, and the shards' loads and rows.
    """
    heap, shards, slots = [(0, s, 0) for s in range(n_shards)], [], []
    for size, rows in items:
        load, shard, count = heapq.heappop(heap)
        shards.append(shard)
        slots.append(count)
        heapq.heappush(heap, (load + size, shard, count + rows))
    by_shard = sorted(heap, key=lambda x: x[1])
    return shards, slots, [load for load, _, _ in by_shard], [count for _, _, count in by_shard]


def _room(loads: list[int], total: int) -> list[float]:
    """Room in each shard when ``total`` more bytes raise the emptiest ones to one level."""
    low, high = 0.0, float(max(loads) + total)
    for _ in range(100):
        level = (low + high) / 2
        low, high = (level, high) if sum(max(0.0, level - x) for x in loads) < total else (low, level)
    return [max(0.0, high - x) for x in loads]


def assign_shards(records: DataFrame, group: str, size: str, n_shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    ``group`` names a long, such as a hash of the text: records of a group share a shard, unless the
    group is larger than an even shard; then its records are placed one by one. ``size`` names a
    positive long; the shards' sums of it are nearly equal. Groups over 1/50 of a shard (fewer than
    50 * ``n_shards`` exist) go to the emptiest shard first; the others fill what is left in key order.
    NULL groups are a group of their own; repeated rows get slots of their own; an empty table
    stays empty. Input columns named ``shard`` or ``slot`` are replaced.
    """
    base = [c for c in records.columns if c.lower() not in ("shard", "slot")]
    low = (1 << 20) - 1
    unit = F.coalesce(F.col(group), F.lit(0)).bitwiseAND(F.lit(~low))
    # Repeated rows differ in their number alone, which spreads them if their group has to be split.
    spread = F.xxhash64(*[F.col(f"`{c}`") for c in base], F.monotonically_increasing_id()).bitwiseAND(F.lit(low))
    keyed = stored(records.select(F.struct(*[F.col(f"`{c}`") for c in base]).alias("record"), unit.alias("unit"),
                                  spread.alias("spread"), F.col(size).alias("size")), "shard-keys")
    measures = [F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")]
    units = stored(keyed.groupBy(F.col("unit").alias("key")).agg(*measures), "shard-groups")
    rows, total = units.agg(F.coalesce(F.sum("rows"), F.lit(0)), F.coalesce(F.sum("size"), F.lit(0))).first()
    split = [r["key"] for r in units.where(F.col("size") > total / n_shards).collect()]  # fewer than n_shards
    single = keyed.withColumn("key", F.when(F.col("unit").isin(split), F.col("unit").bitwiseOR(F.col("spread"))).otherwise(F.col("unit")))
    items = units.where(~F.col("key").isin(split)).unionByName(
        single.where(F.col("unit").isin(split)).groupBy("key").agg(*measures))
    large_size = total / (LARGE_SHARE * n_shards)
    large, small = items.where(F.col("size") > large_size), items.where(F.col("size") <= large_size)

    large = large.withColumn("place", F.row_number().over(Window.orderBy(F.desc("size"), "key")))
    sizes = [(r["size"], r["rows"]) for r in large.orderBy("place").collect()]
    shards, slots, loads, taken = _balance(sizes, n_shards)
    at = lambda xs: F.get(F.array(*[F.lit(x) for x in xs or [0]]).cast("array<bigint>"), F.col("place") - 1)
    placed = large.select("key", at(shards).alias("shard"), at(slots).alias("first_slot"))

    # Bytes and rows count alike, so that no range holds many tiny records.
    weight = F.col("size") / F.lit(max(total, 1)) + F.col("rows") / F.lit(max(rows, 1))
    n_ranges = max(4 * n_shards, rows // ROWS_PER_RANGE)
    splitters = weighted_splitters(small, F.col("key"), weight, n_ranges, 2.0)
    for _ in range(3):
        ranged = small.withColumn("range", range_of(F.col("key"), splitters))
        ranges = sorted(ranged.groupBy("range").agg(F.sum("size"), F.sum("rows"), F.sum(weight)).collect())
        full = [r for r in ranges if r[3] > 6.0 / n_ranges]
        if not full:
            break
        inside = ranged.where(F.col("range").isin([r[0] for r in full]))
        more = weighted_splitters(inside, F.col("key"), weight, 4 * len(full), sum(r[3] for r in full))
        if set(more) <= set(splitters):
            break
        splitters = sorted({*splitters, *more})
    else:
        ranged = small.withColumn("range", range_of(F.col("key"), splitters))
        ranges = sorted(ranged.groupBy("range").agg(F.sum("size"), F.sum("rows")).collect())

    bytes_before, rows_before = [0] * (len(splitters) + 2), [0] * (len(splitters) + 2)
    sums = {r[0]: (r[1], r[2]) for r in ranges}
    for k in range(len(splitters) + 1):
        bytes_before[k + 1] = bytes_before[k] + sums.get(k, (0, 0))[0]
        rows_before[k + 1] = rows_before[k] + sums.get(k, (0, 0))[1]
    start = lambda xs: F.get(F.array(*[F.lit(x) for x in xs]).cast("array<bigint>"), F.col("range"))
    line = Window.partitionBy("range").orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    on_line = ranged.select(
        "key",
        (start(bytes_before) + F.sum("size").over(line) - (F.col("size") / 2).cast("long")).alias("position"),
        (start(rows_before) + F.sum("rows").over(line) - F.col("rows")).alias("row"),
    )
    cuts, seen = [], 0.0
    for room in _room(loads, bytes_before[-1])[:-1]:
        seen += room
        cuts.append(int(seen) + 1)
    on_line = on_line.withColumn("shard", range_of(F.col("position"), cuts))
    first = {r[0]: r[1] for r in on_line.groupBy("shard").agg(F.min("row")).collect()}
    shift = F.array(*[F.lit(taken[s] - first.get(s, 0)) for s in range(n_shards)]).cast("array<bigint>")
    filled = on_line.select("key", F.col("shard").cast("long").alias("shard"), (F.col("row") + F.get(shift, F.col("shard"))).alias("first_slot"))
    # A group's records are numbered in one task; a group that is not split is no larger than a shard.
    number = F.row_number().over(Window.partitionBy("key").orderBy("spread", "record"))
    return single.join(placed.unionByName(filled), "key").select(
        "record.*", F.col("shard").cast("int").alias("shard"), (F.col("first_slot") + number - 1).alias("slot"))
