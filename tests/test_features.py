"""Feature building on short series whose windows can be worked out by hand."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from gridsight.functions.columns import cyclical, decode_label, standardize, with_audit
from gridsight.operators.aggregates import dense_days, shares
from gridsight.plans import features
from gridsight.sources.raw import union_positional, union_shards

FIRST = dt.date(2024, 1, 1)


def day(n: int) -> dt.date:
    return FIRST + dt.timedelta(days=n)


@pytest.fixture(scope="module")
def built(spark):
    """Forty days on which imports, load and storage rise by a fixed step; day 35 is a holiday."""
    extract = spark.createDataFrame(
        [(day(i), "SUDESTE", "Baixo", 1, 100.0 + i, 1000.0 + 10 * i, -1.0 - i, 50.0 + i, 30.0) for i in range(40)],
        "DATA_REFERENCIA date, NOM_SUBSISTEMA string, NIVEL_RISCO_CATEGORIA string, SCORE_RISCO_NUMERICO int, "
        "TOTAL_GERACAO_MWH_DIA double, CARGA_MWH_DIA double, INTERCAMBIO_MW_MEDIO_DIA double, EAR_PERCENTUAL double, "
        "FC_MEDIO_PCT double")
    pooled = spark.createDataFrame(
        [(day(i), 1.0, 20.0 + i, 25.0 + i, 15.0, 60.0, 2.0) for i in range(40)],
        "DATA_REFERENCIA date, " + ", ".join(f"{c} double" for c in features.POOLED_COLUMNS))
    holidays = spark.createDataFrame([(day(35),), (day(35),)], "dia date")
    return features.build_features(extract, pooled, holidays).cache()


def test_features_start_when_the_longest_window_is_full(built):
    assert [r[0] for r in built.select("DATA_REFERENCIA").orderBy("DATA_REFERENCIA").collect()] == [day(i) for i in range(30, 40)]


def test_lags_windows_and_flags(built):
    rows = {r["DATA_REFERENCIA"]: r for r in built.collect()}
    last = rows[day(39)]
    assert last["INTERCAMBIO_MW_MEDIO_DIA_d1"] == -39
    assert last["INTERCAMBIO_MW_MEDIO_DIA_7d"] == pytest.approx(-36)
    assert last["INTERCAMBIO_MW_MEDIO_DIA_min_7d"] == -39
    assert last["CARGA_MWH_DIA_d1"] == 1380
    assert last["INTERCAMBIO_MW_MEDIO_DIA_d1_mean_14d"] == pytest.approx(-32.5)
    assert last["INTERCAMBIO_MW_MEDIO_DIA_d1_std_14d"] == pytest.approx(math.sqrt(17.5))
    assert last["PRECIP_SOMA_7d"] == 7 and last["PRECIP_SOMA_30d"] == 30
    assert last["TEMP_MAX_C_7d"] == pytest.approx(60) and last["TEMP_AMPLITUDE_C_d1"] == 48
    assert last["IMPORT_RATIO_d1"] == pytest.approx(39 / 1380)
    assert last["STRESS_HIDRICO"] == pytest.approx(12 * 39 / 1380)
    assert [(r["E_VESPERA_FERIADO"], r["E_FERIADO"], r["E_POS_FERIADO"]) for r in (rows[day(34)], rows[day(35)], rows[day(36)])] == [
        (1, 0, 0), (0, 1, 0), (0, 0, 1)]
    assert all(r["E_FINALDESEMANA"] == (d.weekday() >= 5) for d, r in rows.items())


def test_labels_follow_the_quantiles_of_the_series(spark):
    values = spark.createDataFrame([(float(i),) for i in range(11)], "INTERCAMBIO_MW_MEDIO_DIA double")
    labelled = features.quantile_labels(values)
    found = [r[1] for r in labelled.orderBy("INTERCAMBIO_MW_MEDIO_DIA").collect()]
    assert found == ["Alto"] * 3 + ["Medio"] * 3 + ["Baixo"] * 5
    counts = {r[0]: (r[1], r[2]) for r in features.label_shares(labelled).collect()}
    assert counts == {"Alto": (3, 3 / 11), "Medio": (3, 3 / 11), "Baixo": (5, 5 / 11)}


def test_feature_matrix_fills_forward_then_backward(spark):
    rows = [(day(i), 4, 0, "Medio", v, i) for i, v in enumerate([None, 5.0, None, 7.0])]
    df = spark.createDataFrame(rows, "DATA_REFERENCIA date, MES int, DOW int, NIVEL_RISCO_CATEGORIA2 string, CARGA_MWH_DIA_d1 double, _pos int")
    out = features.feature_matrix(df).orderBy("DATA_REFERENCIA").collect()
    assert [r["CARGA_MWH_DIA_d1"] for r in out] == [5, 5, 5, 7]
    assert {r["label"] for r in out} == {1}
    assert out[0]["MES_sin"] == pytest.approx(1) and out[0]["DOW_cos"] == 1


def test_holdout_days_leave_the_training_set(spark):
    start = dt.date(2025, 8, 27)
    days = spark.createDataFrame([(start + dt.timedelta(days=i), i) for i in range(7)], "DATA_REFERENCIA date, _pos int")
    matrix = days.select("*", F.lit(0).alias("label"), *[F.lit(float(i)).alias(f) for i, f in enumerate(features.FEATURES)])
    roles = features.hold_out_split(matrix).orderBy("data_referencia").collect()
    assert [r["role"] for r in roles] == ["train"] * 2 + ["holdout"] * 3 + ["train"] * 2
    kept = features.training_set(matrix).orderBy("time_index").collect()
    assert [(r["time_index"], r["data_referencia"].day) for r in kept] == [(0, 27), (1, 28), (2, 1), (3, 2)]
    assert kept[0]["features"] == [float(i) for i in range(34)]
    latest = features.latest_days_context(matrix, 2).select("DATA_REFERENCIA").collect()
    assert [r[0].day for r in latest] == [2, 1]
    earliest = features.earliest_days(days, 2).collect()
    assert [r[0].day for r in earliest] == [27, 28]


def test_target_day_is_the_latest_in_august_else_the_latest(spark):
    rows = [("A", dt.date(2024, 8, 30)), ("A", dt.date(2024, 8, 2)), ("A", dt.date(2025, 3, 1)), ("B", dt.date(2025, 1, 2)), ("B", dt.date(2024, 1, 2))]
    df = spark.createDataFrame(rows, "NOM_SUBSISTEMA string, DATA date")
    assert {tuple(r) for r in features.latest_day_per_region(df).collect()} == {("A", dt.date(2024, 8, 30)), ("B", dt.date(2025, 1, 2))}


def test_stations_pool_after_each_fills_its_own_gaps(spark):
    hour = "1200 UTC"
    rows = [("SE", "SP", "A", "2024/01/31", hour, 1.0, 20.0, 50.0, 2.0), ("SE", "SP", "A", "2024/02/02", hour, None, None, None, None),
            ("SE", "SP", "B", "2024/02/02", hour, 2.0, 30.0, 70.0, 4.0)]
    raw = spark.createDataFrame(rows, "regiao string, uf string, estacao string, data string, hora_utc string, precipitacao_total double, "
                                "temp_ar_bulbo_seco double, umidade_relativa double, vento_velocidade double")
    out = [tuple(r) for r in features.pooled_weather(raw).orderBy("DATA_REFERENCIA").collect()]
    assert out == [(dt.date(2024, 1, 31), 1, 20, 20, 20, 50, 2), (dt.date(2024, 2, 1), 0, None, None, None, None, None),
                   (dt.date(2024, 2, 2), 3, 25, 30, 20, 60, 3)]


def test_shards_stack_by_name_or_position(spark):
    a, b = spark.createDataFrame([(1, 2)], "x int, y int"), spark.createDataFrame([(3, 4), (3, 4)], "y int, x int")
    assert sorted(map(tuple, union_shards([a, b], ["x", "y"]).collect())) == [(1, 2), (4, 3), (4, 3)]
    assert sorted(map(tuple, union_positional([a, b]).collect())) == [(1, 2), (3, 4), (3, 4)]


def test_small_column_helpers(spark):
    df = spark.createDataFrame([(" se ", 1, day(0)), ("", 7, day(2))], "t string, n int, d date")
    sin, cos = cyclical("n", 12, 1)
    rows = df.select(standardize("t"), decode_label("n"), sin, cos).collect()
    assert tuple(rows[0]) == ("SE", "Medio", 0, 1) and rows[1][:2] == ("", "7") and rows[1][3] == pytest.approx(-1)
    assert [r[0] for r in dense_days(df, "d").orderBy("d").collect()] == [day(0), day(1), day(2)]
    assert {tuple(r) for r in shares(df, "n").collect()} == {(1, 1, 0.5), (7, 1, 0.5)}
    audited = with_audit(df, "2024-05-01 00:00:00").first()
    assert audited["data_criacao"] == audited["data_atualizacao"] == dt.datetime(2024, 5, 1)


def test_pooled_weather_reads_the_feed_once(spark, tmp_path):
    hours = [("S", "PR", name, f"2024/{month}/{d}", "0900 UTC", 1.0, 20.0, None, 2.0)
             for name in ("A", None) for month, d in ((1, 30), (2, 2))]
    columns = ("regiao string, uf string, estacao string, data string, hora_utc string, precipitacao_total double, "
               "temp_ar_bulbo_seco double, umidade_relativa double, vento_velocidade double")
    spark.createDataFrame(hours, columns).write.parquet(f"{tmp_path}/weather")
    pooled = features.pooled_weather(spark.read.parquet(f"{tmp_path}/weather"))
    rows = sorted(map(tuple, pooled.collect()))
    assert [r[:3] for r in rows] == [(dt.date(2024, 1, 30), 2, 20), (dt.date(2024, 1, 31), 0, None),
                                     (dt.date(2024, 2, 1), 0, None), (dt.date(2024, 2, 2), 2, 20)]
    final_plan = pooled._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final_plan.count("FileScan parquet") == 1
