"""Column expressions on small hand-made rows, including odd values."""

import math

from pyspark.sql import functions as F

from gridsight.functions.columns import (
    band, classify_keywords, decode_label, encode_label, import_ratio, pct0, pct_null, surrogate_key, water_stress,
)
from gridsight.functions.parsing import parse_decimal, parse_day, parse_instant, parse_number, to_double_or_zero


def test_parse_number_decimal_comma_and_junk(spark):
    df = spark.createDataFrame(
        [("1,5",), ("1.234,5",), ("",), (None,), (" ",), ("-",), ("N/A",), ("12.25",), ("NaN",), ("1d",), (" 7 ",)],
        "t string",
    )
    got = [r[0] for r in df.select(parse_number("t")).collect()]
    assert got == [1.5, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 12.25, 0.0, 0.0, 7.0]


def test_parse_decimal_rounds_half_up_and_nulls_tokens(spark):
    df = spark.createDataFrame([("1,2345",), ("N/A",), ("-",), ("x",), (" - ",), ("NULL",), ("1.234,5",)], "t string")
    got = [r[0] for r in df.select(parse_decimal("t", 15, 3)).collect()]
    assert [None if v is None else float(v) for v in got] == [1.235, None, None, None, None, None, None]


def test_parse_day_accepts_unpadded_parts(spark):
    df = spark.createDataFrame([("2024/01/31",), ("2024/1/5",), ("////",), (None,), ("2024/13/01",)], "t string")
    got = [r[0] for r in df.select(parse_day("t")).collect()]
    assert [str(v) if v else None for v in got] == ["2024-01-31", "2024-01-05", None, None, None]


def test_parse_instant_from_hour_text(spark):
    df = spark.createDataFrame([("2024/01/31", "0100 UTC"), ("2024/1/31", "01:00"), ("2024/01/31", "100"),
                                ("2024/01/31", "12345 UTC"), ("junk", "0100 UTC")], "d string, h string")
    got = [r[0] for r in df.select(parse_instant("d", "h")).collect()]
    assert [str(v) if v else None for v in got] == [
        "2024-01-31 01:00:00", "2024-01-31 01:00:00", "2024-01-31 01:00:00", None, None]


def test_surrogate_key_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("2024-01-02", "SE"), ("2024-01-02", None)], "d string, r string")
    got = [r[0] for r in df.select(surrogate_key(F.col("d").cast("date"), "r")).collect()]
    import hashlib
    assert got == [hashlib.md5(b"2024-01-02|SE").hexdigest(), None]


def test_ratios_and_stress(spark):
    df = spark.createDataFrame(
        [(-8039.553291664167, 1067512.13399996), (100.0, 50.0), (-5.0, 0.0), (None, 10.0)], "x double, load double"
    )
    got = [r[0] for r in df.select(import_ratio("x", "load")).collect()]
    assert math.isclose(got[0], 0.007531111858691498, rel_tol=1e-12)
    assert got[1:] == [0.0, None, None]
    stress = spark.createDataFrame([(58.1889, 0.006785690761787319)], "s double, r double").select(
        water_stress("s", "r")).first()[0]
    assert math.isclose(stress, 0.2837171950101658, rel_tol=1e-12)


def test_percent_helpers(spark):
    df = spark.createDataFrame([(1.0, 8.0), (1.0, 0.0), (None, 4.0)], "a double, b double")
    rows = df.select(pct0("a", "b"), pct_null("a", "b")).collect()
    assert [tuple(r) for r in rows] == [(12.5, 12.5), (0.0, None), (None, None)]


def test_band_null_takes_default(spark):
    df = spark.createDataFrame([(85.0,), (55.0,), (30.0,), (10.0,), (None,)], "v double")
    rules = [(">=", 80, "BAIXO_RISCO"), (">=", 50, "RISCO_MODERADO"), (">=", 30, "RISCO_ALTO")]
    got = [r[0] for r in df.select(band("v", rules, "RISCO_CRITICO")).collect()]
    assert got == ["BAIXO_RISCO", "RISCO_MODERADO", "RISCO_ALTO", "RISCO_CRITICO", "RISCO_CRITICO"]


def test_keywords_do_not_fold_accents(spark):
    df = spark.createDataFrame([("Hidraulica",), ("Hidráulica",), ("Agua",), (None,)], "f string")
    rules = [(["HIDRA", "AGUA"], "Hidrelétrica")]
    got = [r[0] for r in df.select(classify_keywords("f", rules, "Outros")).collect()]
    assert got == ["Hidrelétrica", "Outros", "Hidrelétrica", "Outros"]


def test_labels_round_trip(spark):
    df = spark.createDataFrame([("Baixo",), ("Medio",), ("Alto",), ("x",)], "l string")
    assert [r[0] for r in df.select(encode_label("l")).collect()] == [0, 1, 2, None]
    idx = spark.createDataFrame([(0,), (2,), (7,)], "i int")
    assert [r[0] for r in idx.select(decode_label("i")).collect()] == ["Baixo", "Alto", "7"]


def test_to_double_or_zero(spark):
    df = spark.createDataFrame([("x",), ("Infinity",), ("NaN",), (None,), ("2.5",)], "t string")
    assert [r[0] for r in df.select(to_double_or_zero("t")).collect()] == [0.0, 0.0, 0.0, 0.0, 2.5]
