"""Building the 21 grid relations from the raw feeds, in dependency order.

Staging relations are published as views; dimensions and facts are written in
full as a new version of their table and every later job reads the stored
table, so the lineage of each relation starts at its own storage.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from gridsight.plans import dimensions as dims
from gridsight.plans import facts
from gridsight.plans.staging import STAGING
from gridsight.sources.raw import raw_path, read_raw
from gridsight.sources.warehouse import Warehouse

STAGING_ORDER = [
    "stage_balance", "stage_storage", "stage_inflow", "stage_availability", "stage_weather", "stage_thermal",
    "stage_capacity", "stage_curtailment",
]
DIMENSION_ORDER = ["dim_calendar", "dim_regions", "dim_plants", "dim_fuels", "dim_stations"]
FACT_ORDER = [
    "daily_balance", "daily_reservoir", "daily_availability", "daily_weather", "daily_thermal", "daily_capacity",
    "daily_curtailment", "daily_risk",
]
# What the risk fact reads, in the order of its arguments.
RISK_INPUTS = ["daily_balance", "daily_reservoir", "daily_availability", "daily_weather"]
RELATIONS = STAGING_ORDER + DIMENSION_ORDER + FACT_ORDER
BUILDS_AT_ONCE = 4


class GridMarts:
    """Builds staged relations, dimensions and facts on demand, each at most once.

    ``raw_root`` holds the raw feeds (``<name>.parquet``; ``feed_roots`` may
    point single feeds elsewhere); ``warehouse`` is
    where dimensions and facts are stored. ``region`` is the focus region of
    the capacity, curtailment and risk facts; ``as_of`` fixes the audit
    timestamps (default: build time).
    """

    def __init__(
        self,
        spark: SparkSession,
        raw_root: str,
        warehouse: Warehouse,
        region: str = "SE",
        as_of=None,
        feed_roots: dict[str, str] | None = None,
        reuse: bool = False,
    ):
        self.spark = spark
        self.raw_root = raw_root
        self.feed_roots = feed_roots or {}
        self.reuse = reuse
        self.warehouse = warehouse
        self.region = region
        self.as_of = as_of
        self._built: dict[str, DataFrame] = {}
        self._signature: tuple | None = None

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.feed_roots.get(name, self.raw_root), name)

    def staged(self, name: str) -> DataFrame:
        if name not in self._built:
            feed, fn = STAGING[name]
            self._built[name] = self.warehouse.publish_view(fn(self.raw(feed)), name)
        return self._built[name]

    # Tables stored by earlier builds in this process: key -> (input signature, stored table).
    _stored: dict[tuple, tuple[tuple, DataFrame]] = {}

    def input_signature(self) -> tuple:
        """Path, size and time of the raw files; new and replaced files change it."""
        if self._signature is None:
            feeds = sorted({f for f, _ in STAGING.values()} | {"holiday_calendar"})
            paths = [raw_path(self.feed_roots.get(f, self.raw_root), f) for f in feeds]
            files = self.spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
            self._signature = tuple(sorted(map(tuple, files.select("path", "length", "modificationTime").collect())))
        return self._signature

    def relation(self, name: str) -> DataFrame:
        """A staged view, or a stored dimension or fact (built first if needed).

        With ``reuse``, a table this process already stored from the same raw
        files, region and warehouse is read back instead of rebuilt.
        """
        if name.startswith("stage_"):
            return self.staged(name)
        if name not in self._built:
            cached = GridMarts._stored.get(self._key(name))
            if self.reuse and cached is not None and cached[0] == self.input_signature():
                self._built[name] = cached[1]
            else:
                self.rebuilt(name)
        return self._built[name]

    def relations(self, names: Sequence[str]) -> list[DataFrame]:
        """Relations that do not read each other, built side by side, so that small ones fill idle cores."""
        self.input_signature()
        with ThreadPoolExecutor(max_workers=BUILDS_AT_ONCE) as pool:
            return list(pool.map(self.relation, names))

    def _key(self, name: str) -> tuple:
        feeds = tuple(sorted(self.feed_roots.items()))
        return self.spark.sparkContext.applicationId, self.warehouse.root, self.raw_root, feeds, self.region, name

    def rebuilt(self, name: str) -> DataFrame:
        """A dimension or fact computed anew from the relations it reads and stored as the table's new version."""
        df, order = self._define(name)
        self._built[name] = self.warehouse.write_table(df, name, sort_by=order)
        GridMarts._stored[self._key(name)] = (self.input_signature(), self._built[name])
        return self._built[name]

    def _define(self, name: str):
        s, a = self.staged, self.as_of
        if name == "dim_calendar":
            return dims.dim_calendar(self.spark, self.raw("holiday_calendar"), as_of=a), None
        if name == "dim_regions":
            return dims.dim_regions(self.raw("energy_balance"), as_of=a), None
        if name == "dim_plants":
            return dims.dim_plants(self.raw("plant_availability"), as_of=a), None
        if name == "dim_fuels":
            return dims.dim_fuels(self.raw("plant_availability"), as_of=a), None
        if name == "dim_stations":
            return dims.dim_stations(self.raw("station_weather"), as_of=a), None
        if name == "daily_balance":
            return facts.daily_balance(s("stage_balance"), as_of=a), None
        if name == "daily_reservoir":
            return facts.daily_reservoir(s("stage_storage"), s("stage_inflow"), as_of=a), None
        if name == "daily_availability":
            return facts.daily_availability(s("stage_availability"), as_of=a), None
        if name == "daily_weather":
            return facts.daily_weather(s("stage_weather"), as_of=a), None
        if name == "daily_thermal":
            return facts.daily_thermal(s("stage_thermal")), facts.thermal_order()
        if name == "daily_capacity":
            return facts.daily_capacity(s("stage_capacity"), self.region), facts.capacity_order()
        if name == "daily_curtailment":
            return facts.daily_curtailment(s("stage_curtailment"), self.region), facts.curtailment_order()
        if name == "daily_risk":
            return facts.daily_risk(*self.relations(RISK_INPUTS), region=self.region, as_of=a), None
        raise KeyError(name)

    def build_all(self, rebuild: bool = True) -> DataFrame:
        """Build all 21 relations in dependency order; one row per relation with its row count.

        With ``rebuild`` every table is rebuilt in full even if this process
        stored it before. A failing relation stops the run with its error.
        """
        if rebuild:
            self.reuse = False
            self._built.clear()
            self._signature = None
        self.input_signature()
        for name in STAGING_ORDER:
            self.staged(name)

        def count(name: str) -> tuple[str, int]:
            return name, self.relation(name).count()

        # Only the risk fact reads other facts; the rest are built side by side, so that small ones fill idle cores.
        with ThreadPoolExecutor(max_workers=BUILDS_AT_ONCE) as pool:
            counts = list(pool.map(count, RELATIONS[:-1]))
        counts.append(count(RELATIONS[-1]))
        return self.spark.createDataFrame(counts, "relation string, row_count bigint")


def build_marts(spark: SparkSession, raw_root: str, warehouse: Warehouse, region: str = "SE", as_of=None) -> DataFrame:
    """Build every staged relation, dimension and fact; report each relation's row count."""
    return GridMarts(spark, raw_root, warehouse, region, as_of).build_all()


def risk_all_regions(marts: GridMarts) -> DataFrame:
    """Risk labels for every region at once, from the stored daily facts."""
    return facts.daily_risk_all_regions(*marts.relations(RISK_INPUTS)).select(*facts.RISK_COLUMNS)


__all__ = ["GridMarts", "build_marts", "risk_all_regions", "RELATIONS"]
