"""Versions of stored tables."""

from datetime import timedelta

import pytest

from gridsight import jobs
from gridsight.sources.warehouse import Warehouse


def numbers(df):
    return sorted(r["id"] for r in df.collect())


def test_replaced_table_stays_readable(spark, tmp_path):
    w = Warehouse(spark, str(tmp_path))
    first = w.write_table(spark.range(3), "t")
    second = w.write_table(first.selectExpr("id + 10 AS id"), "t")  # reads the version that it replaces
    assert numbers(first) == numbers(w.read_table("t", back=1)) == [0, 1, 2]
    assert numbers(second) == numbers(w.read_table("t")) == [10, 11, 12]
    with pytest.raises(LookupError):
        w.read_table("t", back=2)


def test_unfinished_version_is_not_the_table(spark, tmp_path):
    w = Warehouse(spark, str(tmp_path))
    w.write_table(spark.range(3), "t")
    broken = tmp_path / "t" / "version-99990101T000000000000-stopped"
    broken.mkdir()
    (broken / "part-0.parquet").write_bytes(b"half a file, made up for this test")
    assert numbers(w.read_table("t")) == [0, 1, 2]


def test_old_versions_of_this_process_are_removed_after_their_retention(spark, tmp_path):
    other = tmp_path / "t" / "version-20200101T000000000000-elsewhere"
    spark.range(1).write.parquet(str(other))
    w = Warehouse(spark, str(tmp_path), retention=timedelta(0))
    for i in range(4):
        w.write_table(spark.range(i), "t")
    # The version just replaced is kept until the next write; that of another process is never removed.
    assert len(w.versions("t")) == 3 and other.exists()


def test_training_jobs_read_on_after_the_risk_table_is_replaced(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    jobs.run_build_marts(spark, root)
    first = jobs.run_daily_risk(spark, root)
    jobs.run_build_features(spark, root).count()
    jobs.run_daily_risk(spark, root)
    assert jobs.run_risk_training_set(spark, root).count() > 0
    assert first.count() > 0
