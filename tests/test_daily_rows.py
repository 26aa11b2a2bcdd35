"""Reservoir, weather, dimension, extract, file and model-selection jobs on small hand-made rows."""

import datetime as dt

import pytest

from gridsight.plans import dimensions, facts, features, training, validation
from gridsight.plans.facts import capacity_order
from gridsight.plans.staging import stage_weather
from gridsight.sources.files import feature_file_schema, read_feature_csv, read_station_csv
from gridsight.sources.schemas import NATURAL_INFLOW, PLANT_AVAILABILITY, STATION_WEATHER, STORED_ENERGY
from gridsight.sources.warehouse import Warehouse

DAY = [dt.date(2024, 1, i) for i in range(1, 6)]


def full(schema, rows):
    return [tuple(r.get(f.name) for f in schema) for r in rows]


def test_reservoir_ratios_changes_and_bands(spark):
    storage = [{"id_subsistema": "SE", "nom_subsistema": "SUDESTE", "ear_data": d, "ear_max_subsistema": "200", "ear_verif_subsistema_mwmes": m,
                "ear_verif_subsistema_percentual": p} for d, m, p in ((DAY[0], "160,0", "80"), (DAY[1], "100", "50"), (DAY[3], "50", "25"))]
    inflow = [{"id_subsistema": "SE", "nom_subsistema": "x", "ena_data": d, "ena_bruta_regiao_mwmed": g, "ena_armazenavel_regiao_mwmed": "30",
               "ena_bruta_regiao_percentualmlt": "100"} for d, g in ((DAY[0], "40"), (DAY[2], "0"))]
    out = facts.daily_reservoir(spark.createDataFrame(full(STORED_ENERGY, storage), STORED_ENERGY),
                                spark.createDataFrame(full(NATURAL_INFLOW, inflow), NATURAL_INFLOW))
    rows = out.orderBy("data_referencia").collect()
    assert [r["data_referencia"] for r in rows] == DAY[:4] and [r["nom_subsistema"] for r in rows] == ["SUDESTE", "SUDESTE", "x", "SUDESTE"]
    first = rows[0]
    assert (first["razao_ear_ena"], first["eficiencia_armazenamento_pct"], first["taxa_ocupacao_reservatorio_pct"]) == (4.0, 75.0, 80.0)
    # A day without storage has no percentage, so the next change has nothing to compare with.
    assert [r["variacao_ear_percentual_d1"] for r in rows] == [None, -30.0, None, None]
    assert [r["tendencia_ear_7d"] for r in rows] == [None, -30.0, None, -40.0]
    assert [r["classificacao_risco_ear"] for r in rows] == ["BAIXO_RISCO", "RISCO_MODERADO", "RISCO_CRITICO", "RISCO_CRITICO"]
    assert rows[2]["razao_ear_ena"] is None


def test_station_days_changes_and_categories(spark):
    def hour(station, day, hour, temp, rain, hum=50.0):
        return {"regiao": "SE", "uf": "SP", "estacao": station, "data": day, "hora_utc": f"{hour:02}00 UTC", "temp_ar_bulbo_seco": temp,
                "temp_max_ant": temp + 1, "temp_min_ant": temp - 1, "precipitacao_total": rain, "umidade_relativa": hum}

    rows = [hour("A", "2024/1/1", 0, 20.0, 0.0), hour("A", "2024/01/01", 1, 22.0, 4.0), hour("A", "2024/01/02", 0, 31.0, 30.0),
            hour("B", "2024/01/02", 0, 10.0, 0.0), hour("A", "junk", 0, 1.0, 1.0)]
    out = facts.daily_weather(stage_weather(spark.createDataFrame(full(STATION_WEATHER, rows), STATION_WEATHER))).orderBy("estacao", "data_referencia")
    assert [(r["temperatura_media_dia_c"], r["amplitude_termica_dia_c"], r["precipitacao_total_dia_mm"], r["pct_horas_com_chuva"],
             r["variacao_temperatura_d1"], r["variacao_precipitacao_d1"], r["precipitacao_acumulada_7d"],
             r["categoria_conforto_termico"], r["categoria_precipitacao"]) for r in out.collect()] == [
        (21.0, 4.0, 4.0, 50.0, None, None, None, "CONFORTAVEL", "CHUVA_FRACA"),
        (31.0, 2.0, 30.0, 100.0, 10.0, 26.0, 4.0, "DESCONFORTAVEL_QUENTE_UMIDO", "CHUVA_FORTE"),
        (10.0, 2.0, 0.0, 0.0, None, None, None, "DESCONFORTAVEL_FRIO", "SEM_CHUVA")]


def test_regions_and_plants_are_listed_once(spark):
    regions = spark.createDataFrame([("SE", "SUDESTE"), ("SE", "SUDESTE"), ("SE", "sudeste"), ("XX", "NOVO"), (None, "X")], "id_subsistema string, nom_subsistema string")
    rows = {(r["id_subsistema"], r["nom_subsistema"]): r for r in dimensions.dim_regions(regions).collect()}
    assert set(rows) == {("SE", "SUDESTE"), ("SE", "sudeste"), ("XX", "NOVO")}
    new = rows["XX", "NOVO"]
    assert (new["nome_subsistema_completo"], new["regiao_geografica"], new["estados_principais"]) == ("NOVO", "Não Classificado", "N/A")
    plant = {"nom_usina": "P", "id_subsistema": "SE", "nom_subsistema": "SUDESTE", "id_estado": "MG"}
    made = [{**plant, "nom_tipocombustivel": "Óleo"}, {**plant, "nom_tipocombustivel": "Óleo"}, {**plant, "nom_tipocombustivel": None}, {**plant, "nom_usina": None}]
    found = dimensions.dim_plants(spark.createDataFrame(full(PLANT_AVAILABILITY, made), PLANT_AVAILABILITY)).collect()
    assert len(found) == 2 and len({r["sk_usina"] for r in found}) == 1 and {r["nome_usina"] for r in found} == {"P"}


def test_extract_takes_one_region_within_its_dates(spark):
    days = [dt.date(2023, 12, 31), DAY[0], DAY[1]]
    risk = spark.createDataFrame([(d, i, n, "Alto", 100) for d in days for i, n in (("SE", "Sudeste/CO"), ("S", "SUL"))],
        "data_referencia date, id_subsistema string, nom_subsistema string, nivel_risco_categoria string, score_risco_numerico int")
    balance = spark.createDataFrame([(DAY[0], "SE", 10.0, 9.0, 1.0), (DAY[0], "S", 1.0, 1.0, 1.0)],
        "data_referencia date, id_subsistema string, total_geracao_mwh_dia double, carga_mwh_dia double, intercambio_mw_medio_dia double")
    reservoir = spark.createDataFrame([(DAY[0], "SE", 40.0), (DAY[0], "SE", 41.0)], "data_referencia date, id_subsistema string, ear_percentual double")
    capacity = spark.createDataFrame([(DAY[1], 30.0), (DAY[1], 50.0)], "data_operacao date, fator_capacidade_medio_pct double")
    out = features.training_extract(risk, balance, reservoir, capacity).orderBy("DATA_REFERENCIA", "EAR_PERCENTUAL").collect()
    assert [(r["DATA_REFERENCIA"], r["CARGA_MWH_DIA"], r["EAR_PERCENTUAL"], r["FC_MEDIO_PCT"]) for r in out] == [
        (DAY[0], 9.0, 40.0, None), (DAY[0], 9.0, 41.0, None), (DAY[1], None, None, 40.0)]


def test_features_are_conformed_to_the_manifest(spark):
    rows = spark.createDataFrame([(DAY[0], "1.5", float("nan"), 9), (DAY[1], "junk", None, 9)], "DATA_REFERENCIA date, b string, a double, extra int")
    out = features.align_features(rows, ["a", "b", "absent"])
    assert out.columns == ["DATA_REFERENCIA", "a", "b", "absent"]
    assert sorted(tuple(r)[1:] for r in out.collect()) == [(0.0, 0.0, 0.0), (0.0, 1.5, 0.0)]


def test_tables_keep_their_stored_order(spark, tmp_path):
    rows = [(DAY[0], "MG", "B"), (DAY[1], None, "A"), (DAY[1], "MG", "C"), (DAY[1], "MG", "B")]
    df = spark.createDataFrame(rows, "data_operacao date, nome_estado string, nome_usina_conjunto string")
    stored = Warehouse(spark, str(tmp_path)).write_table(df, "ordered", sort_by=capacity_order())
    assert [tuple(r) for r in stored.collect()] == [rows[3], rows[2], rows[1], rows[0]]


def test_feature_file_matches_columns_by_name(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("b,DATA_REFERENCIA,other,a\n2.5,2024-01-01,x,1e-5\nbad,2024-13-01,y,\n", encoding="utf-8")
    out = read_feature_csv(spark, str(tmp_path), feature_file_schema(["a", "b", "c"]))
    assert [tuple(r) for r in out.collect()] == [(DAY[0], None, 1e-5, 2.5, None), (None, None, None, None, None)]


def test_station_file_readings(spark, tmp_path):
    head = "Data;Hora UTC;PRECIPITAÇÃO TOTAL, HORÁRIO (mm);TEMPERATURA DO AR - BULBO SECO, HORARIA (°C);"
    text = f"REGIAO:;SE\nUF:;SP\nESTACAO:;SÃO PAULO\n{head}\n2024/01/01;0000 UTC;,8;21,5;\n2024/01/02;0100 UTC;;-3;\n"
    (tmp_path / "A.CSV").write_text(text, encoding="latin-1")
    rows = read_station_csv(spark, str(tmp_path)).orderBy("DATA_REFERENCIA").collect()
    assert [tuple(v for v in r if v is not None) for r in rows] == [
        ("A.CSV", DAY[0], "0000 UTC", 0.8, 21.5), ("A.CSV", DAY[1], "0100 UTC", -3.0)]


@pytest.fixture(scope="module")
def series(spark):
    """Sixty days whose label follows the first feature, but for the last ten, which lack a class."""
    rows = [(i, DAY[0] + dt.timedelta(i), [float(i % 3 if i < 50 else 1), float(i % 7)], i % 3 if i < 50 else 1) for i in range(60)]
    return spark.createDataFrame(rows, "time_index long, data_referencia date, features array<double>, label int").cache()


def test_chosen_fold_holds_every_class(spark, series):
    folds = validation.time_folds(series, k=4, test=10, gap=2)
    assert tuple(validation.choose_holdout_fold(folds, series).first()) == (2, 38, 10, 3)
    constant = series.withColumn("label", series["time_index"].cast("int") % 2)
    late = constant.where("time_index < 59")  # every fold has both classes, so the last one is taken
    assert validation.choose_holdout_fold(validation.time_folds(late, k=4, test=10, gap=2), late).first()["fold"] == 3


def test_cross_validation_tuning_and_backtest(spark, series):
    folds = validation.time_folds(series, k=2, test=15, gap=2)
    small = {"n_estimators": 5, "max_depth": 3, "min_samples_leaf": 1, "max_features": 2}
    checked = training.cross_validate_forest(spark, series, folds, small).orderBy("fold").collect()
    assert [(r["fold"], r["train_rows"], r["test_rows"]) for r in checked] == [(0, 28, 15), (1, 43, 15)]
    assert all(r["accuracy"] == 1.0 and r["mean_acc"] == 1.0 and r["std_acc"] == 0.0 for r in checked)
    grid = {"n_estimators": [5], "max_depth": [1, 3], "min_samples_leaf": [1], "max_features": [2]}
    table, best = training.tune_forest(spark, series, folds, grid)
    ranks = {r["max_depth"]: (r["rank"], r["is_best"]) for r in table.collect()}
    assert best["max_depth"] == 3 and ranks == {3: (1, True), 1: (2, False)}

    replayed = training.backtest(series, folds, lambda train: training.fit_forest(train, small)).collect()
    assert sorted((r["fold"], r["time_index"]) for r in replayed) == [(0, i) for i in range(30, 45)] + [(1, i) for i in range(45, 60)]
    assert all(r["prediction"] == r["label"] for r in replayed)
