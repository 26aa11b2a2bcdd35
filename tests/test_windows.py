"""Warm-up rules of the trailing windows, checked against hand-computed values and pandas."""

import math
import random

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from gridsight.operators.windows import forward_fill, forward_fill_chunked, rolling_stats, trailing, trailing_full


def _series(spark, values):
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "t int, v double")


def test_trailing_counts_partial_frames(spark):
    w = Window.orderBy("t")
    rows = _series(spark, range(1, 10)).select("t", trailing(F.avg, "v", w).alias("m")).orderBy("t").collect()
    assert [r["m"] for r in rows] == [None, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 5.0]


def test_trailing_full_needs_all_values(spark):
    w = Window.orderBy("t")
    rows = _series(spark, range(1, 10)).select("t", trailing_full(F.avg, "v", w, 7).alias("m")).orderBy("t").collect()
    assert [r["m"] for r in rows] == [None] * 7 + [4.0, 5.0]


def test_rolling_stats_match_pandas(spark):
    values = [1, 2, 3, 4, 5, 6, 7, 8, 9]
    w = Window.orderBy("t")
    mean, std = rolling_stats("v", w, 14, 5)
    rows = _series(spark, values).select("t", mean.alias("m"), std.alias("s")).orderBy("t").collect()
    s = pd.Series(values, dtype=float)
    want_m = s.rolling(14, min_periods=5).mean()
    want_s = s.rolling(14, min_periods=5).std()
    for r, m, sd in zip(rows, want_m, want_s):
        assert (r["m"] is None) == math.isnan(m)
        if r["m"] is not None:
            assert math.isclose(r["m"], m) and math.isclose(r["s"], sd)
    assert math.isclose(rows[4]["m"], 3.0) and math.isclose(rows[4]["s"], 1.5811388300841898)


def test_chunked_forward_fill_equals_plain_fill(spark):
    rng = random.Random(7)
    data = []
    for station in ["A", "B", None]:
        for hour in range(24 * 70):
            v = None if rng.random() < 0.4 else rng.random()
            data.append((station, hour, v))
    df = spark.createDataFrame(data, "st string, h int, v double")
    plain_w = Window.partitionBy("st").orderBy("h")
    plain = df.select("st", "h", forward_fill("v", plain_w).alias("v"))
    chunked = forward_fill_chunked(df, ["st"], (F.col("h") / 100).cast("int"), [F.col("h")], ["v"])
    assert plain.exceptAll(chunked.select("st", "h", "v")).count() == 0
    assert chunked.count() == df.count()
