"""Daily facts and dimensions on small hand-made raw rows, including odd rows."""

import datetime as dt
import math

from pyspark.sql import functions as F

from gridsight.plans import dimensions as dims
from gridsight.plans import facts
from gridsight.plans.staging import stage_capacity, stage_curtailment
from gridsight.sources.schemas import CAPACITY_FACTOR, ENERGY_BALANCE, PLANT_AVAILABILITY, SOLAR_CURTAILMENT, THERMAL_DISPATCH
from gridsight.plans.staging import stage_thermal

AS_OF = "2026-01-01 00:00:00"


def _balance_rows(day, region, hours, interchange=-10.0):
    rows = []
    for h in range(hours):
        ts = dt.datetime.combine(day, dt.time(h % 24))
        rows.append((region, "SUDESTE", ts, "10", "5,0", "1", "0", "12", str(interchange), 2024))
    return rows


def test_completeness_bands(spark):
    rows = []
    for i, n in enumerate([19, 20, 24, 25]):
        rows += _balance_rows(dt.date(2024, 1, 1 + i), "SE", n)
    rows.append((None, "SUDESTE", dt.datetime(2024, 1, 1), "1", "1", "1", "1", "1", "1", 2024))  # no region id
    df = spark.createDataFrame(rows, ENERGY_BALANCE)
    out = facts.daily_balance(df, as_of=AS_OF).orderBy("data_referencia").collect()
    assert [r["status_qualidade_dados"] for r in out] == ["INCOMPLETO", "QUASE_COMPLETO", "COMPLETO", "QUASE_COMPLETO"]
    first = out[0]
    assert first["total_geracao_mwh_dia"] == 19 * 16.0
    assert first["pct_ger_hidraulica"] == 62.5
    assert first["deficit_superavit_mwh_dia"] == 19 * 4.0


def test_availability_sums_readings_and_bands_rounded_rates(spark):
    rows = [("C1", "O1", "MG", "Minas", "P1", "UHE", "SE", "SUDESTE", "HIDRAULICA",
             dt.datetime(2024, 1, 1, h), "100", "95", "90") for h in range(24)]
    rows.append(("C2", "O2", "MG", "Minas", None, "UHE", "SE", "SUDESTE", "HIDRAULICA",
                 dt.datetime(2024, 1, 1, 3), "0", "0", "0"))  # a reading without a plant name
    out = facts.daily_availability(spark.createDataFrame(rows, PLANT_AVAILABILITY), as_of=AS_OF).collect()
    assert len(out) == 1
    r = out[0]
    assert r["pot_instalada_total_mw"] == 2400.0
    assert r["taxa_disponibilidade_sincronizada_pct"] == 90.0
    assert r["categoria_disponibilidade"] == "ALTA"
    assert (r["num_usinas_tipo"], r["num_usinas_ativas"]) == (1, 1)


def _thermal_row(r, g, hour=0):
    base = {f.name: None for f in THERMAL_DISPATCH.fields}
    base.update(din_instante=dt.datetime(2024, 3, 1, hour), nom_tipopatamar="Média", id_subsistema="SE",
                nom_subsistema=" sudeste", nom_usina="ute a ", cod_usinaplanejamento=1, ceg="x",
                val_prograzaoeletrica=r, val_proggarantiaenergetica=g, ano_dados=2024, mes_dados=3)
    return tuple(base[f.name] for f in THERMAL_DISPATCH.fields)


def test_thermal_out_of_merit(spark):
    rows = [_thermal_row(30.0, None, 0), _thermal_row(-1.0, 10.0, 1), _thermal_row(None, None, 2)]
    df = spark.createDataFrame(rows, THERMAL_DISPATCH)
    out = facts.daily_thermal(stage_thermal(df)).collect()
    assert len(out) == 1
    r = out[0]
    assert r["ger_termica_nao_economica_mwh"] == 40.0
    assert (r["pct_razao_eletrica"], r["pct_garantia_energetica"]) == (75.0, 25.0)
    assert r["total_registros_dia"] == 2 and r["media_horaria_ger_nao_economica_mw"] == 20.0
    assert r["nome_usina"] == "UTE A" and r["nome_subsistema"] == "SUDESTE"


def test_curtailment_status_and_applied(spark):
    def row(g, lim, h):
        base = {f.name: None for f in SOLAR_CURTAILMENT.fields}
        base.update(id_subsistema="SE", nom_subsistema="SUDESTE", id_estado="MG", nom_estado="MG", nom_usina="U",
                    id_ons="o", ceg="c", din_instante=dt.datetime(2024, 5, 1, h), val_geracao=g,
                    val_geracaolimitada=lim, val_disponibilidade=20.0, ano_dados=2024, mes_dados=5)
        return tuple(base[f.name] for f in SOLAR_CURTAILMENT.fields)

    df = spark.createDataFrame([row(10.0, 8.0, 0), row(5.0, 8.0, 1), row(5.0, 0.0, 2), row(-1.0, 8.0, 3)],
                               SOLAR_CURTAILMENT)
    out = stage_curtailment(df).orderBy("hora_operacao").collect()
    assert [r["restricao_aplicada_mw"] for r in out] == [2.0, -3.0, None, None]
    assert [r["status_restricao"] for r in out] == ["RESTRINGIDA", "NORMAL", "SEM_LIMITE", "NORMAL"]
    assert out[3]["val_geracao"] is None


def test_risk_quantile_cuts_and_flag(spark):
    values = [-50.0, -40.0, -30.0, -20.0, -10.0]
    balance = spark.createDataFrame(
        [(dt.date(2024, 1, i + 1), "SE", "SUDESTE", v, 1.0, 1.0, 1.0, 1.0, 5.0) for i, v in enumerate(values)],
        "data_referencia date, id_subsistema string, nom_subsistema string, intercambio_mw_medio_dia double, "
        "ger_hidraulica_mwh_dia double, ger_termica_mwh_dia double, ger_eolica_mwh_dia double, "
        "ger_solar_mwh_dia double, carga_mwh_dia double",
    )
    reservoir = spark.createDataFrame([], "data_referencia date, id_subsistema string, ear_percentual double, "
                                          "ena_bruta_percentual_mlt double")
    availability = spark.createDataFrame([], "data_referencia date, id_subsistema string, "
                                             "disp_sincronizada_total_mw double")
    weather = spark.createDataFrame([], "data_referencia date, temperatura_media_dia_c double, "
                                        "precipitacao_total_dia_mm double")
    out = facts.daily_risk(balance, reservoir, availability, weather, as_of=AS_OF).orderBy("data_referencia").collect()
    assert [r["nivel_risco_categoria"] for r in out] == ["Alto", "Medio", "Medio", "Baixo", "Baixo"]
    assert [r["score_risco_numerico"] for r in out] == [100, 50, 50, 20, 20]
    assert [r["flag_importacao_critica"] for r in out] == [False] * 4 + [True]
    assert math.isclose(out[0]["limite_risco_alto"], -42.0) and math.isclose(out[0]["limite_risco_baixo"], -30.0)
    assert [r["intercambio_percentil_atual"] for r in out] == [0.0, 25.0, 50.0, 75.0, 100.0]
    assert out[0]["carga_d_menos_1"] is None and out[1]["carga_d_menos_1"] == 5.0


def test_dimensions_lookups(spark):
    weather = spark.createDataFrame(
        [("NE", "SE", "ARACAJU", "2024/01/01"), ("SE", "SP", "A", "2024/01/01"), ("X", "XX", "B", "2024/01/01"),
         ("X", "XX", "B", "2024/01/02"), ("X", "XX", None, "2024/01/01")],
        "regiao string, uf string, estacao string, data string",
    )
    st = {r["uf"]: r for r in dims.dim_stations(weather, as_of=AS_OF).collect()}
    assert len(st) == 3
    assert (st["SE"]["subsistema_eletrico"], st["SP"]["subsistema_eletrico"], st["XX"]["subsistema_eletrico"]) == (
        "NE", "SE", "OUTROS")
    assert st["SP"]["nome_estado"] == "São Paulo" and st["XX"]["nome_estado"] == "XX"
    fuels = spark.createDataFrame([(f,) for f in ["Hidraulica", "Hidráulica", "Agua", "Vento", None, "Gás Natural"]],
                                  "nom_tipocombustivel string")
    fd = {r["nom_tipocombustivel"]: r for r in dims.dim_fuels(fuels, as_of=AS_OF).collect()}
    assert (fd["Hidraulica"]["fonte_energetica"], fd["Hidraulica"]["classificacao_renovavel"]) == ("Hidrelétrica", "Renovável")
    assert (fd["Hidráulica"]["fonte_energetica"], fd["Hidráulica"]["classificacao_renovavel"]) == ("Outros", "Não Renovável")
    assert (fd["Agua"]["fonte_energetica"], fd["Agua"]["classificacao_renovavel"]) == ("Hidrelétrica", "Não Renovável")
    assert fd["Vento"]["fonte_energetica"] == "Eólica" and fd["Gás Natural"]["fonte_energetica"] == "Outros"
    assert len(fd) == 5


def test_calendar(spark):
    cal = dims.dim_calendar(spark, None, as_of=AS_OF)
    assert cal.count() == 3653
    r = cal.filter(F.col("data_completa") == "2025-08-30").first()
    assert (r["dia_semana_num"], r["nome_dia_semana"], r["is_final_semana"], r["tipo_dia"]) == (7, "Sat", True,
                                                                                               "Final de Semana")
    assert (r["nome_mes"], r["estacao_ano"], r["periodo_hidrologico"], r["quinzena"], r["ano_mes"]) == (
        "Aug", "Inverno", "Seca", 2, "2025-08")
    assert cal.agg(F.max("data_completa")).first()[0] == dt.date(2029, 12, 31)


def test_capacity_filter_does_not_parse_numbers(spark):
    """A filter on parsed readings would parse each of them a second time."""
    raw = spark.createDataFrame([(None,) * len(CAPACITY_FACTOR)], CAPACITY_FACTOR)
    plan = facts.daily_capacity(stage_capacity(raw))._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "RLIKE" in line]
