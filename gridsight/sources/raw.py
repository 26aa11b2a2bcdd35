"""Readers for the raw Parquet feeds.

A feed lives at ``<root>/<name>.parquet``: a single file or a folder of files,
possibly partitioned by its shard tags (``ano_referencia`` or
``ano_dados``/``mes_dados``), as written by the ingest job. Every read uses the
declared schema, so column pruning and filter pushdown reach the Parquet scan
and a drifting file cannot change the types downstream.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from gridsight.sources.schemas import RAW_SCHEMAS


def raw_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one raw feed with its declared schema."""
    schema = RAW_SCHEMAS[name]
    return spark.read.schema(schema).parquet(raw_path(root, name)).select(schema.fieldNames())


def union_shards(shards: DataFrame | list[DataFrame], columns: list[str]) -> DataFrame:
    """``UNION ALL`` of shard frames with an explicit column list; duplicates survive."""
    frames = shards if isinstance(shards, list) else [shards]
    return reduce(lambda a, b: a.unionByName(b), [f.select(*columns) for f in frames])


def union_positional(shards: DataFrame | list[DataFrame]) -> DataFrame:
    """``UNION ALL`` matching columns by position, as feeds with a fixed layout allow."""
    frames = shards if isinstance(shards, list) else [shards]
    return reduce(lambda a, b: a.union(b), frames)


class RawFeeds:
    """Lazily scanned raw feeds under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return read_raw(self.spark, self.root, name)
        raise AttributeError(name)
