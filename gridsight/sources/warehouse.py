"""Where built relations are stored: versioned Parquet tables below one shared root folder.

Staging relations are published as temporary views (lazy, never stored);
dimensions and facts are written in full and read back from storage so that
later jobs start from the stored files rather than from a long lineage.

Replacing a table writes a new version folder and never touches the older
ones, so a result that still reads an earlier version stays readable. A
version counts from the moment its ``_SUCCESS`` marker exists, which Spark
writes last; the newest complete version is the table. A version that this
process wrote is removed once it was replaced more than ``retention`` ago.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession

from gridsight.session import shared_dir


class Warehouse:
    # Versions written by this process: table folder -> (version folder, when it was replaced), oldest first.
    _written: dict[str, list[tuple[str, datetime | None]]] = {}

    def __init__(self, spark: SparkSession, root: str, retention: timedelta = timedelta(days=1)):
        self.spark = spark
        self.root = root.rstrip("/")
        self.retention = retention

    @classmethod
    def shared(cls, spark: SparkSession, name: str = "warehouse") -> "Warehouse":
        """A warehouse inside the cluster's shared folder (``spark.checkpoint.dir``)."""
        return cls(spark, f"{shared_dir(spark)}/{name}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def publish_view(self, df: DataFrame, name: str) -> DataFrame:
        """Expose a relation without storing it."""
        df.createOrReplaceTempView(name)
        return df

    def write_table(
        self,
        df: DataFrame,
        name: str,
        sort_by: Sequence[Column | str] | None = None,
        partition_by: Sequence[str] | None = None,
    ) -> DataFrame:
        """Replace a table in full and return it as stored.

        ``sort_by`` stores the rows in that order (a range-partitioned sort, so
        no single task sees the whole table).
        """
        out = df.orderBy(*sort_by) if sort_by else df
        written = datetime.now(timezone.utc)
        # The time comes first in the name, so names sort by age.
        version = f"{self.path(name)}/version-{written:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        writer = out.write.mode("error")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(version)
        self._replaced(name, version)
        stored = self._read(version).select(*df.columns)
        stored.createOrReplaceTempView(name)
        return stored

    def versions(self, name: str) -> list[str]:
        """Folders of the complete versions of a table, oldest first."""
        fs, folder = self._folder(self.path(name))
        if not fs.exists(folder):
            return []
        found = [s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().startswith("version-")]
        marker = self.spark._jvm.org.apache.hadoop.fs.Path
        return sorted(p.toString() for p in found if fs.exists(marker(p, "_SUCCESS")))

    def read_table(self, name: str, back: int = 0) -> DataFrame:
        """The current version of a table, or the one ``back`` replacements earlier."""
        versions = self.versions(name)
        if len(versions) <= back:
            raise LookupError(f"table {name} has {len(versions)} versions below {self.root}")
        return self._read(versions[-1 - back])

    def _read(self, version: str) -> DataFrame:
        return self.spark.read.parquet(version)

    def _folder(self, path: str):
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return folder.getFileSystem(self.spark._jsc.hadoopConfiguration()), folder

    def _replaced(self, name: str, version: str) -> None:
        """Note the new version and remove this process's versions that were replaced long enough ago."""
        now = datetime.now(timezone.utc)
        earlier = [(v, at or now) for v, at in Warehouse._written.get(self.path(name), [])]
        expired = [v for v, at in earlier if now - at > self.retention]
        for old in expired:
            fs, folder = self._folder(old)
            fs.delete(folder, True)
        Warehouse._written[self.path(name)] = [e for e in earlier if e[0] not in expired] + [(version, None)]
