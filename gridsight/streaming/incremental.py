"""Daily facts maintained incrementally while hourly rows arrive as a stream.

Each micro-batch is reduced to additive per-key state (sums and counts per day
and entity) and upserted by key into two stored tables: the state, and the
finished fact that readers use. Both are kept by month, and a batch rewrites
only the months that its rows fall in, so its cost follows its own size and
not the length of the history.

A month's new contents are written under the batch's number, and the highest
number is the month's current version. A batch that is run again after a
failure rewrites its own version from the same inputs, so nothing is counted
twice; late rows add to their day's state, so nothing is dropped for lateness
and no key appears twice.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsight.functions.parsing import parse_number
from gridsight.plans import facts
from gridsight.plans.staging import stage_thermal
from gridsight.streaming.ingest import landed_files


def month_number(day: Column | str) -> Column:
    """A date's year and month as one number, such as 202401."""
    return F.year(day) * 100 + F.month(day)


def current_months(
    spark: SparkSession, table: str, months: Sequence[int] | None = None, before: int | None = None
) -> DataFrame | None:
    """The current version of every month (or of ``months``), or the one before a batch; None if there is none."""
    try:
        versions = spark.read.parquet(table)
    except AnalysisException as error:
        # Neither the folder nor a file in it exists: no version was written yet.
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
    if before is not None:
        versions = versions.filter(F.col("v") < before)
    if months is not None:
        versions = versions.filter(F.col("month").isin(*months))
    by_version = defaultdict(list)
    for month, version in versions.groupBy("month").agg(F.max("v")).collect():
        by_version[version].append(month)
    if not by_version:
        return None
    # Both are partition columns, so only the current versions' files are read.
    current = [(F.col("v") == v) & F.col("month").isin(*found) for v, found in by_version.items()]
    return versions.filter(reduce(Column.__or__, current)).drop("v")


def maintain(
    spark: SparkSession,
    stream: DataFrame,
    target: str,
    partials: Callable[[DataFrame], DataFrame],
    finish: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    sums: Sequence[str],
) -> DataFrame:
    """Run the stream to completion and return the fact's table; its first key is the day."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        new = partials(batch).withColumn("month", month_number(keys[0])).cache()
        months = [r["month"] for r in new.select("month").distinct().collect()]
        if months:
            previous = current_months(spark, f"{target}/state", months, before=batch_id)
            combined = new if previous is None else previous.unionByName(new)
            # Keys may be NULL (a NULL key is a group of its own), which groupBy keeps.
            state = combined.groupBy("month", *keys).agg(*[F.sum(c).alias(c) for c in sums])
            replace_months(state, "state", batch_id)
            stored = spark.read.parquet(f"{target}/state/v={batch_id}")
            replace_months(finish(stored).withColumn("month", month_number(keys[0])), "table", batch_id)
        new.unpersist()

    def replace_months(rows: DataFrame, table: str, batch_id: int) -> None:
        rows.repartition("month").write.mode("overwrite").partitionBy("month").parquet(f"{target}/{table}/v={batch_id}")

    query = (
        stream.writeStream.foreachBatch(upsert)
        .option("checkpointLocation", f"{target}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"incremental update failed: {query.exception()}")
    fact = finish(partials(spark.createDataFrame([], stream.schema)))
    current = current_months(spark, f"{target}/table")
    return fact if current is None else current.select(fact.columns)


# ------------------------------------------------------------------ daily balance

BALANCE_KEYS = ["data_referencia", "id_subsistema", "nom_subsistema"]
BALANCE_SUMS = [*facts.BALANCE_MEASURES, "_sum_intercambio", "_n_intercambio", "num_registros_horarios"]


def balance_partials(batch: DataFrame) -> DataFrame:
    rows = batch.filter(F.col("din_instante").isNotNull() & F.col("id_subsistema").isNotNull())
    parsed = rows.select(
        F.to_date("din_instante").alias("data_referencia"), "id_subsistema", "nom_subsistema",
        *[parse_number(src).alias(dst) for dst, src in facts.BALANCE_MEASURES.items()],
        parse_number("val_intercambio").alias("intercambio"),
    )
    return parsed.groupBy(*BALANCE_KEYS).agg(
        *[F.sum(c).alias(c) for c in facts.BALANCE_MEASURES],
        F.sum("intercambio").alias("_sum_intercambio"),
        F.count("intercambio").alias("_n_intercambio"),
        F.count(F.lit(1)).alias("num_registros_horarios"),
    )


def finish_balance(state: DataFrame) -> DataFrame:
    mean = F.col("_sum_intercambio") / F.col("_n_intercambio")
    return facts.finish_balance(state.withColumn("intercambio_mw_medio_dia", mean), audit=False)


def stream_daily_balance(spark: SparkSession, landing: str, target: str, max_files_per_batch: int | None = None) -> DataFrame:
    """Keep the daily balance current from the hourly feed's stream; return the current fact."""
    stream = landed_files(spark, landing, "energy_balance", max_files_per_batch)
    return maintain(spark, stream, target, balance_partials, finish_balance, BALANCE_KEYS, BALANCE_SUMS)


# ------------------------------------------------------------------ daily thermal

THERMAL_SUMS = ["sum_r", "sum_g", "sum_total", "n_rows", "n_r", "n_g"]


def thermal_partials(batch: DataFrame) -> DataFrame:
    return facts.thermal_partials(facts.thermal_rows(stage_thermal(batch)))


def stream_daily_thermal(spark: SparkSession, landing: str, target: str, max_files_per_batch: int | None = None) -> DataFrame:
    """Keep daily out-of-merit thermal dispatch current from the dispatch feed's stream."""
    stream = landed_files(spark, landing, "thermal_dispatch", max_files_per_batch)
    return maintain(spark, stream, target, thermal_partials, facts.finish_thermal, facts.THERMAL_KEYS, THERMAL_SUMS)
