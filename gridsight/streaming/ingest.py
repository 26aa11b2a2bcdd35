"""Exactly-once ingest of landed raw files into partitioned raw tables.

Each feed is a file stream with its declared schema. The Parquet file sink
commits every micro-batch in its own log and the checkpoint records which
landed files were consumed, so a rerun or a restart after a stop at any point
adds no rows and loses none. ``availableNow`` consumes what has landed and
stops, which suits a scheduled run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsight.sources.schemas import RAW_SCHEMAS, SHARD_COLUMNS

FEEDS = [
    "energy_balance", "stored_energy", "natural_inflow", "plant_availability", "station_weather",
    "thermal_dispatch", "capacity_factor", "solar_curtailment",
]


def feed_path(landing: str, name: str) -> str:
    return f"{landing.rstrip('/')}/{name}*.parquet"


def landed_files(spark: SparkSession, landing: str, name: str, max_files_per_batch: int | None = None) -> DataFrame:
    """A file stream over the landed data of one feed: ``<landing>/<name>.parquet`` and any further
    ``<name>*.parquet`` beside it. Each may be a file or a folder of part files."""
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(feed_path(landing, name))


def ingest_feed(spark: SparkSession, landing: str, raw_root: str, checkpoints: str, name: str) -> None:
    """Append newly landed files of one feed to ``<raw_root>/<name>.parquet``, partitioned by shard tags."""
    stream = landed_files(spark, landing, name)
    writer = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoints}/{name}")
        .outputMode("append")
        .trigger(availableNow=True)
    )
    if SHARD_COLUMNS[name]:
        writer = writer.partitionBy(*SHARD_COLUMNS[name])
    query = writer.start(f"{raw_root}/{name}.parquet")
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"ingest of {name} failed: {query.exception()}")


def ingest_raw(
    spark: SparkSession, landing: str, raw_root: str, checkpoints: str, feeds: Sequence[str] = FEEDS
) -> DataFrame:
    """Ingest every feed (stopping at the first failure); one row per raw table with its row count."""
    counts = []
    for name in feeds:
        ingest_feed(spark, landing, raw_root, checkpoints, name)
        written = spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{raw_root}/{name}.parquet")
        rows = written.count()
        if not rows and not spark.read.schema(RAW_SCHEMAS[name]).parquet(feed_path(landing, name)).isEmpty():
            raise RuntimeError(f"{name} has landed rows, but none were ingested")
        counts.append((name, rows))
    return spark.createDataFrame(counts, "table_name string, rows bigint").select(
        "table_name", F.col("rows").cast("long").alias("rows")
    )
