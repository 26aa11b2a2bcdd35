"""Ingest and incremental facts over feeds that are folders, and stored tables after a replaced file."""

import datetime as dt
import shutil

from pyspark.sql import functions as F

from gridsight.plans.marts import GridMarts
from gridsight.sources.warehouse import Warehouse
from gridsight.session import shared_dir
from gridsight.sources.raw import read_raw
from gridsight.sources.schemas import ENERGY_BALANCE
from gridsight.streaming.incremental import stream_daily_balance
from gridsight.streaming.ingest import ingest_raw


def test_folder_feeds_are_ingested_once_and_grow(spark, data_dir, tmp_path):
    rows = read_raw(spark, f"{data_dir}/sf0.001", "energy_balance")
    landing = str(tmp_path / "landing")
    parts = rows.randomSplit([0.5, 0.5], seed=1)
    parts[0].repartition(2).write.parquet(f"{landing}/energy_balance.parquet")
    run = lambda: ingest_raw(spark, landing, str(tmp_path / "raw"), str(tmp_path / "checkpoints"), ["energy_balance"]).first()["rows"]
    assert run() == parts[0].count() > 0
    assert run() == parts[0].count()
    parts[1].write.mode("append").parquet(f"{landing}/energy_balance.parquet")
    assert run() == rows.count()
    stored = read_raw(spark, str(tmp_path / "raw"), "energy_balance")
    assert stored.exceptAll(rows).isEmpty() and rows.exceptAll(stored).isEmpty()


def test_stream_over_several_batches_equals_one_batch(spark, data_dir, tmp_path):
    rows = read_raw(spark, f"{data_dir}/sf0.001", "energy_balance")
    landing = str(tmp_path / "landing")
    rows.repartition(3).write.parquet(f"{landing}/energy_balance.parquet")
    whole = stream_daily_balance(spark, landing, f"{shared_dir(spark)}/whole-{tmp_path.name}")
    split = stream_daily_balance(spark, landing, f"{shared_dir(spark)}/split-{tmp_path.name}", max_files_per_batch=1)
    counts = ["data_referencia", "id_subsistema", "num_registros_horarios"]
    assert whole.count() > 0
    assert whole.select(counts).exceptAll(split.select(counts)).isEmpty()
    assert split.count() == whole.count()


def test_a_batch_rewrites_only_its_own_months(spark, tmp_path):
    hour = lambda month, load: ("SE", "SUDESTE", dt.datetime(2024, month, 31, 5), "1", "1", "1", "1", load, "2", 2024)
    landing, target = str(tmp_path / "landing"), f"{shared_dir(spark)}/months-{tmp_path.name}"

    def land(*rows):
        spark.createDataFrame(rows, ENERGY_BALANCE).coalesce(1).write.mode("append").parquet(f"{landing}/energy_balance.parquet")
        loads = stream_daily_balance(spark, landing, target).select(F.month("data_referencia"), "carga_mwh_dia", "num_registros_horarios")
        return sorted(map(tuple, loads.collect()))

    assert land(hour(1, "5"), hour(3, "7")) == [(1, 5.0, 1), (3, 7.0, 1)]
    assert land(hour(3, "1"), hour(5, "2")) == [(1, 5.0, 1), (3, 8.0, 2), (5, 2.0, 1)]
    table = spark.read.parquet(f"{target}/table").select("v", "month").distinct()
    assert sorted(map(tuple, table.collect())) == [(0, 202401), (0, 202403), (1, 202403), (1, 202405)]


def test_a_replaced_file_makes_new_tables(spark, data_dir, tmp_path):
    raw = tmp_path / "raw"
    shutil.copytree(f"{data_dir}/sf0.001", raw)
    warehouse = Warehouse(spark, f"{shared_dir(spark)}/replaced-{tmp_path.name}")
    build = lambda: GridMarts(spark, str(raw), warehouse, reuse=True).relation("daily_balance").count()
    before = build()
    rows = read_raw(spark, f"{data_dir}/sf0.001", "energy_balance").where("din_instante < '2024-06-01'").toPandas()
    target = raw / "energy_balance.parquet"
    (target if target.is_file() else next(target.glob("*.parquet"))).chmod(0o644)
    raw.chmod(0o755)
    rows.to_parquet(target, coerce_timestamps="us")
    assert 0 < build() < before
