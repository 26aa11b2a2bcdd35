"""Daily facts: one row per entity and day, rebuilt in full from the staged relations.

Scale notes. Every fact is a ``groupBy`` on (day, entity): Spark runs a
map-side partial aggregation before the shuffle, so a hot entity (one plant
group holding a large share of all rows) is reduced to one partial row per
task before it reaches a reducer. Trailing windows run on the daily output,
partitioned by entity, never on raw hourly rows. Joins between daily tables
are left to adaptive execution, which broadcasts a side only when its
measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridsight.functions.columns import band, pct0, pct_null, surrogate_key, with_audit
from gridsight.functions.parsing import parse_number
from gridsight.operators.aggregates import quantiles, zero_filled
from gridsight.operators.windows import percentile_position, previous, series_window, trailing

BALANCE_MEASURES = {
    "ger_hidraulica_mwh_dia": "val_gerhidraulica",
    "ger_termica_mwh_dia": "val_gertermica",
    "ger_eolica_mwh_dia": "val_gereolica",
    "ger_solar_mwh_dia": "val_gersolar",
    "carga_mwh_dia": "val_carga",
}


# ------------------------------------------------------------------ balance

def daily_balance(staged_balance: DataFrame, as_of=None, audit: bool = True) -> DataFrame:
    """Generation mix, load, mean interchange, surplus and completeness per region and day."""
    rows = staged_balance.filter(F.col("din_instante").isNotNull() & F.col("id_subsistema").isNotNull())
    parsed = rows.select(
        F.to_date("din_instante").alias("data_referencia"),
        "id_subsistema",
        "nom_subsistema",
        *[parse_number(src).alias(dst) for dst, src in BALANCE_MEASURES.items()],
        parse_number("val_intercambio").alias("intercambio"),
    )
    daily = parsed.groupBy("data_referencia", "id_subsistema", "nom_subsistema").agg(
        *[F.sum(c).alias(c) for c in BALANCE_MEASURES],
        F.avg("intercambio").alias("intercambio_mw_medio_dia"),
        F.count(F.lit(1)).alias("num_registros_horarios"),
    )
    return finish_balance(daily, as_of, audit)


def finish_balance(daily: DataFrame, as_of=None, audit: bool = True) -> DataFrame:
    """Derived columns of the daily balance from its per-day sums, mean and count."""
    total = (
        F.col("ger_hidraulica_mwh_dia") + F.col("ger_termica_mwh_dia")
        + F.col("ger_eolica_mwh_dia") + F.col("ger_solar_mwh_dia")
    )
    n = F.col("num_registros_horarios")
    out = daily.withColumn("total_geracao_mwh_dia", total).select(
        surrogate_key("data_referencia", "id_subsistema").alias("sk_fato_balanco"),
        "data_referencia", "id_subsistema", "nom_subsistema",
        *BALANCE_MEASURES.keys(),
        "intercambio_mw_medio_dia",
        "total_geracao_mwh_dia",
        (F.col("total_geracao_mwh_dia") - F.col("carga_mwh_dia")).alias("deficit_superavit_mwh_dia"),
        *[
            pct0(f"ger_{src}_mwh_dia", "total_geracao_mwh_dia").alias(f"pct_ger_{src}")
            for src in ("hidraulica", "termica", "eolica", "solar")
        ],
        n.alias("num_registros_horarios"),
        F.when(n == 24, "COMPLETO").when(n >= 20, "QUASE_COMPLETO").otherwise("INCOMPLETO").alias(
            "status_qualidade_dados"
        ),
    )
    return with_audit(out, as_of) if audit else out


# ------------------------------------------------------------------ reservoir

def daily_reservoir(staged_storage: DataFrame, staged_inflow: DataFrame, as_of=None) -> DataFrame:
    """Stored energy and natural inflow per region and day, with ratios, trends and risk bands."""
    e = staged_storage.filter(F.col("ear_data").isNotNull() & F.col("id_subsistema").isNotNull()).select(
        F.col("ear_data").alias("data_referencia"),
        "id_subsistema",
        F.col("nom_subsistema").alias("_nom_e"),
        parse_number("ear_max_subsistema").alias("ear_max_mwmes"),
        parse_number("ear_verif_subsistema_mwmes").alias("ear_verificada_mwmes"),
        parse_number("ear_verif_subsistema_percentual").alias("ear_percentual"),
    )
    f = staged_inflow.filter(F.col("ena_data").isNotNull() & F.col("id_subsistema").isNotNull()).select(
        F.col("ena_data").alias("data_referencia"),
        "id_subsistema",
        F.col("nom_subsistema").alias("_nom_f"),
        parse_number("ena_bruta_regiao_mwmed").alias("ena_bruta_mwmed"),
        parse_number("ena_armazenavel_regiao_mwmed").alias("ena_armazenavel_mwmed"),
        parse_number("ena_bruta_regiao_percentualmlt").alias("ena_bruta_percentual_mlt"),
        parse_number("ena_armazenavel_regiao_percentualmlt").alias("ena_armazenavel_percentual_mlt"),
    )
    # USING-join keys are coalesced, storage side first.
    joined = e.join(f, on=["data_referencia", "id_subsistema"], how="full").withColumn(
        "nom_subsistema", F.coalesce("_nom_e", "_nom_f")
    )
    gross = F.col("ena_bruta_mwmed")
    ratios = joined.select(
        "data_referencia", "id_subsistema", "nom_subsistema",
        "ear_max_mwmes", "ear_verificada_mwmes", "ear_percentual",
        "ena_bruta_mwmed", "ena_armazenavel_mwmed", "ena_bruta_percentual_mlt", "ena_armazenavel_percentual_mlt",
        F.when(gross > 0, F.round(F.try_divide(F.col("ear_verificada_mwmes"), gross), 4)).alias("razao_ear_ena"),
        pct_null("ena_armazenavel_mwmed", gross).alias("eficiencia_armazenamento_pct"),
        pct_null("ear_verificada_mwmes", "ear_max_mwmes").alias("taxa_ocupacao_reservatorio_pct"),
    )
    # Rows, not days: a missing day makes "previous" reach further back. Ties on a
    # repeated day are broken by the remaining columns so the result is repeatable.
    w = series_window(
        ["id_subsistema"],
        ["data_referencia", F.col("nom_subsistema").asc_nulls_first(), "ear_percentual", "ena_bruta_percentual_mlt",
         "ear_max_mwmes", "ear_verificada_mwmes", "ena_bruta_mwmed", "ena_armazenavel_mwmed",
         "ena_armazenavel_percentual_mlt"],
    )
    ear, ena = F.col("ear_percentual"), F.col("ena_bruta_percentual_mlt")
    trended = ratios.select(
        "*",
        trailing(F.avg, ear, w).alias("ear_percentual_media_7d_anterior"),
        trailing(F.avg, ena, w).alias("ena_percentual_media_7d_anterior"),
        previous(ear, w).alias("ear_percentual_dia_anterior"),
        previous(ena, w).alias("ena_percentual_dia_anterior"),
    )
    out = trended.select(
        surrogate_key("data_referencia", "id_subsistema").alias("sk_fato_reservatorio"),
        "data_referencia", "id_subsistema", "nom_subsistema",
        "ear_max_mwmes", "ear_verificada_mwmes", "ear_percentual",
        "ena_bruta_mwmed", "ena_armazenavel_mwmed", "ena_bruta_percentual_mlt", "ena_armazenavel_percentual_mlt",
        "razao_ear_ena", "eficiencia_armazenamento_pct", "taxa_ocupacao_reservatorio_pct",
        "ear_percentual_media_7d_anterior", "ena_percentual_media_7d_anterior",
        "ear_percentual_dia_anterior", "ena_percentual_dia_anterior",
        F.round(ear - F.col("ear_percentual_dia_anterior"), 2).alias("variacao_ear_percentual_d1"),
        F.round(ena - F.col("ena_percentual_dia_anterior"), 2).alias("variacao_ena_percentual_d1"),
        F.round(ear - F.col("ear_percentual_media_7d_anterior"), 2).alias("tendencia_ear_7d"),
        band(ear, [(">=", 80, "BAIXO_RISCO"), (">=", 50, "RISCO_MODERADO"), (">=", 30, "RISCO_ALTO")],
             "RISCO_CRITICO").alias("classificacao_risco_ear"),
        band(ena, [(">=", 100, "ACIMA_DA_MEDIA"), (">=", 80, "NORMAL"), (">=", 60, "ABAIXO_DA_MEDIA")],
             "MUITO_ABAIXO_DA_MEDIA").alias("classificacao_ena"),
    )
    return with_audit(out, as_of)


# ------------------------------------------------------------------ availability

def daily_availability(staged_availability: DataFrame, as_of=None) -> DataFrame:
    """Installed, operational and synchronized MW and active plants per region, raw fuel and day.

    MW are summed over every reading (24 hourly readings give 24 x capacity).
    The two distinct plant counts are computed in two aggregation steps (per
    plant and day first), which avoids the row expansion of several distinct
    aggregates and shrinks the data 24-fold before the second shuffle.
    """
    keys = ["data_referencia", "id_subsistema", "nom_subsistema", "nom_tipocombustivel"]
    rows = staged_availability.filter(
        F.col("din_instante").isNotNull() & F.col("id_subsistema").isNotNull()
        & F.col("nom_tipocombustivel").isNotNull()
    ).select(
        F.to_date("din_instante").alias("data_referencia"),
        "id_subsistema", "nom_subsistema", "nom_tipocombustivel", "nom_usina",
        parse_number("val_potenciainstalada").alias("inst"),
        parse_number("val_dispoperacional").alias("oper"),
        parse_number("val_dispsincronizada").alias("sync"),
    )
    per_plant = rows.groupBy(*keys, "nom_usina").agg(
        F.sum("inst").alias("inst"),
        F.sum("oper").alias("oper"),
        F.sum("sync").alias("sync"),
        F.max((F.col("sync") > 0).cast("int")).alias("active"),
    )
    plant = F.col("nom_usina")
    daily = per_plant.groupBy(*keys).agg(
        F.sum("inst").alias("pot_instalada_total_mw"),
        F.sum("oper").alias("disp_operacional_total_mw"),
        F.sum("sync").alias("disp_sincronizada_total_mw"),
        F.count(plant).alias("num_usinas_tipo"),
        F.count(F.when(plant.isNotNull() & (F.col("active") == 1), plant)).alias("num_usinas_ativas"),
    )
    inst = "pot_instalada_total_mw"
    rated = daily.select(
        surrogate_key("data_referencia", "id_subsistema", "nom_tipocombustivel").alias("sk_fato_disponibilidade"),
        *keys,
        "pot_instalada_total_mw", "disp_operacional_total_mw", "disp_sincronizada_total_mw",
        "num_usinas_tipo", "num_usinas_ativas",
        pct0("disp_operacional_total_mw", inst).alias("taxa_disponibilidade_operacional_pct"),
        pct0("disp_sincronizada_total_mw", inst).alias("taxa_disponibilidade_sincronizada_pct"),
        pct0("num_usinas_ativas", "num_usinas_tipo").alias("taxa_usinas_ativas_pct"),
    )
    out = rated.select(
        "*",
        band("taxa_disponibilidade_sincronizada_pct", [(">=", 90, "ALTA"), (">=", 70, "MEDIA")], "BAIXA").alias(
            "categoria_disponibilidade"
        ),
        band("taxa_usinas_ativas_pct", [(">=", 80, "OTIMA"), (">=", 60, "BOA")], "REGULAR").alias(
            "categoria_operacao_usinas"
        ),
    )
    return with_audit(out, as_of)


# ------------------------------------------------------------------ weather

def daily_weather(staged_weather: DataFrame, as_of=None) -> DataFrame:
    """Weather summary per station and day, with trailing trends, comfort and rain categories."""
    keys = ["regiao", "uf", "estacao"]
    rows = staged_weather.filter(F.col("data_medicao").isNotNull())
    rain = F.col("precipitacao_mm")
    daily = rows.groupBy(F.col("data_medicao").alias("data_referencia"), *keys).agg(
        F.avg("temperatura_ar_c").alias("temperatura_media_dia_c"),
        F.max("temperatura_maxima_c").alias("temperatura_maxima_dia_c"),
        F.min("temperatura_minima_c").alias("temperatura_minima_dia_c"),
        zero_filled(F.sum, rain).alias("precipitacao_total_dia_mm"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(rain > 0).alias("_rainy"),
        F.avg("umidade_relativa_pct").alias("umidade_relativa_media_dia_pct"),
        F.avg("vento_velocidade_ms").alias("vento_velocidade_media_dia_ms"),
        F.avg("pressao_atmosferica_mb").alias("pressao_atmosferica_media_mb"),
        F.avg("radiacao_global_kj_m2").alias("radiacao_global_media_kj_m2"),
    )
    # Per station (area, state and name: a name can repeat across states), by day.
    w = series_window(keys, ["data_referencia"])
    temp, hum = F.col("temperatura_media_dia_c"), F.col("umidade_relativa_media_dia_pct")
    total_rain = F.col("precipitacao_total_dia_mm")
    comfort = (
        F.when(temp.between(18, 26) & hum.between(40, 70), "CONFORTAVEL")
        .when((temp > 30) | (hum > 80), "DESCONFORTAVEL_QUENTE_UMIDO")
        .when(temp < 15, "DESCONFORTAVEL_FRIO")
        .otherwise("MODERADO")
    )
    out = daily.select(
        surrogate_key("data_referencia", *keys).alias("sk_fato_clima"),
        "data_referencia", *keys,
        "temperatura_media_dia_c", "temperatura_maxima_dia_c", "temperatura_minima_dia_c",
        (F.col("temperatura_maxima_dia_c") - F.col("temperatura_minima_dia_c")).alias("amplitude_termica_dia_c"),
        "precipitacao_total_dia_mm",
        pct0("_rainy", "_rows").alias("pct_horas_com_chuva"),
        "umidade_relativa_media_dia_pct", "vento_velocidade_media_dia_ms", "pressao_atmosferica_media_mb",
        "radiacao_global_media_kj_m2",
        trailing(F.avg, "temperatura_maxima_dia_c", w).alias("temp_maxima_media_7d"),
        trailing(F.sum, total_rain, w).alias("precipitacao_acumulada_7d"),
        F.round(temp - previous(temp, w), 2).alias("variacao_temperatura_d1"),
        F.round(total_rain - previous(total_rain, w), 2).alias("variacao_precipitacao_d1"),
        comfort.alias("categoria_conforto_termico"),
        band(total_rain, [("==", 0, "SEM_CHUVA"), ("<=", 5, "CHUVA_FRACA"), ("<=", 25, "CHUVA_MODERADA")],
             "CHUVA_FORTE").alias("categoria_precipitacao"),
    )
    return with_audit(out, as_of)


# ------------------------------------------------------------------ thermal

THERMAL_KEYS = [
    "data_operacao", "id_subsistema", "nome_subsistema", "nome_usina", "codigo_usina_planejamento", "ceg",
    "ano_dados", "mes_dados",
]
THERMAL_COLUMNS = [
    *THERMAL_KEYS, "ger_termica_nao_economica_mwh", "prog_razao_eletrica_total_mwh",
    "prog_garantia_energetica_total_mwh", "pct_razao_eletrica", "pct_garantia_energetica", "total_registros_dia",
    "periodos_com_razao_eletrica", "periodos_com_garantia_energetica", "media_horaria_ger_nao_economica_mw",
]


def thermal_order():
    """Stored order: day descending, region name, plant."""
    return [F.col("data_operacao").desc(), F.col("nome_subsistema").asc_nulls_last(),
            F.col("nome_usina").asc_nulls_last()]


def thermal_rows(staged_thermal: DataFrame) -> DataFrame:
    """Out-of-merit dispatch rows keyed for the daily thermal fact."""
    r, g = F.col("val_prograzaoeletrica"), F.col("val_proggarantiaenergetica")
    return staged_thermal.filter(r.isNotNull() | g.isNotNull()).select(
        F.to_date("din_instante").alias("data_operacao"),
        "id_subsistema",
        F.col("nom_subsistema").alias("nome_subsistema"),
        F.col("nom_usina").alias("nome_usina"),
        F.col("cod_usinaplanejamento").alias("codigo_usina_planejamento"),
        "ceg", "ano_dados", "mes_dados",
        F.coalesce(r, F.lit(0.0)).alias("r"),
        F.coalesce(g, F.lit(0.0)).alias("g"),
    )


def thermal_partials(rows: DataFrame) -> DataFrame:
    """Per-group additive state: sums and counts that later batches can add to."""
    return rows.groupBy(*THERMAL_KEYS).agg(
        F.sum("r").alias("sum_r"),
        F.sum("g").alias("sum_g"),
        F.sum(F.col("r") + F.col("g")).alias("sum_total"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("r") > 0).alias("n_r"),
        F.count_if(F.col("g") > 0).alias("n_g"),
    )


def finish_thermal(partials: DataFrame) -> DataFrame:
    total = F.col("sum_total")
    return partials.filter(total > 0).select(
        *THERMAL_KEYS,
        total.alias("ger_termica_nao_economica_mwh"),
        F.col("sum_r").alias("prog_razao_eletrica_total_mwh"),
        F.col("sum_g").alias("prog_garantia_energetica_total_mwh"),
        pct0("sum_r", total).alias("pct_razao_eletrica"),
        pct0("sum_g", total).alias("pct_garantia_energetica"),
        F.col("n_rows").alias("total_registros_dia"),
        F.col("n_r").alias("periodos_com_razao_eletrica"),
        F.col("n_g").alias("periodos_com_garantia_energetica"),
        F.round(F.try_divide(total, F.col("n_rows")), 2).alias("media_horaria_ger_nao_economica_mw"),
    )


def daily_thermal(staged_thermal: DataFrame) -> DataFrame:
    """Electrical-reason and energy-guarantee dispatch per plant, day and shard.

    Only groups with a positive total are kept; repeated rows count each time.
    """
    return finish_thermal(thermal_partials(thermal_rows(staged_thermal)))


# ------------------------------------------------------------------ capacity factor

def capacity_order():
    """Stored order: day descending, state name, plant group."""
    return [F.col("data_operacao").desc(), F.col("nome_estado").asc_nulls_last(),
            F.col("nome_usina_conjunto").asc_nulls_last()]


def daily_capacity(staged_capacity: DataFrame, region: str = "SE") -> DataFrame:
    """Scheduled against verified generation and capacity factor per plant group and day.

    Generation sums stay exact decimals until the final double conversion.
    The factor is a fraction, so the performance bands (meant for percent)
    never reach the top classes; the thresholds are kept as given.
    """
    cap, sched, verif, factor = (
        F.col("val_capacidadeinstalada"), F.col("val_geracaoprogramada"), F.col("val_geracaoverificada"),
        F.col("val_fatorcapacidade"),
    )
    # Rows without capacity and generation count for nothing. A filter on them would parse their numbers twice,
    # so they are left out of each aggregate instead; a group of such rows alone is dropped at the end.
    known = cap.isNotNull() | sched.isNotNull() | verif.isNotNull()
    factor = F.when(known, factor)
    rows = staged_capacity.filter(F.col("id_subsistema") == region)
    keys = [
        F.col("data_operacao"), F.col("id_subsistema"), F.col("nom_subsistema").alias("nome_subsistema"),
        F.col("id_estado"), F.col("nom_estado").alias("nome_estado"), F.col("nom_usina_conjunto").alias(
            "nome_usina_conjunto"), F.col("nom_tipousina").alias("tipo_usina"),
        F.col("nom_modalidadeoperacao").alias("modalidade_operacao"), F.col("ceg"), F.col("id_ons"),
        F.col("ano_dados"), F.col("mes_dados"),
    ]
    zero = F.lit(0).cast("decimal(15,3)")
    daily = rows.groupBy(*keys).agg(
        F.max(cap).alias("capacidade_instalada_mw"),
        F.sum(F.coalesce(sched, zero)).alias("_sched"),
        F.sum(F.coalesce(verif, zero)).alias("_verif"),
        (F.sum(factor).cast("double") / F.count(factor)).alias("fator_capacidade_medio_pct"),
        F.min(factor).cast("double").alias("fator_capacidade_minimo_pct"),
        F.max(factor).cast("double").alias("fator_capacidade_maximo_pct"),
        F.count_if(known).alias("total_registros_dia"),
        F.count_if(verif > 0).alias("periodos_com_geracao"),
        F.count_if(factor > 0).alias("periodos_com_fator_capacidade"),
    )
    v = F.col("_verif").cast("double")
    s = F.col("_sched").cast("double")
    c = F.col("capacidade_instalada_mw")
    out = daily.select(
        "data_operacao", "id_subsistema", "nome_subsistema", "id_estado", "nome_estado", "nome_usina_conjunto",
        "tipo_usina", "modalidade_operacao", "ceg", "id_ons", "ano_dados", "mes_dados",
        "capacidade_instalada_mw",
        s.alias("geracao_programada_total_mwh"),
        v.alias("geracao_verificada_total_mwh"),
        (F.col("_verif") - F.col("_sched")).cast("double").alias("diferenca_prog_verif_mwh"),
        pct_null(v, s).alias("percentual_realizacao"),
        "fator_capacidade_medio_pct", "fator_capacidade_minimo_pct", "fator_capacidade_maximo_pct",
        F.when(c > 0, F.round(F.try_divide(v, c * F.lit(24.0)) * F.lit(100.0), 2)).alias("utilizacao_capacidade_pct"),
        F.lit(region).alias("regiao_foco"),
        band("fator_capacidade_medio_pct",
             [(">=", 70, "ALTA_PERFORMANCE"), (">=", 40, "MEDIA_PERFORMANCE"), (">", 0, "BAIXA_PERFORMANCE")],
             "SEM_DADOS").alias("classificacao_performance"),
        "total_registros_dia", "periodos_com_geracao", "periodos_com_fator_capacidade",
        F.round(F.try_divide(v, F.col("total_registros_dia")), 2).alias("media_horaria_geracao_mw"),
    )
    return out.filter(
        (F.col("geracao_verificada_total_mwh") > 0) | (F.col("geracao_programada_total_mwh") > 0) | (c > 0)
    )


# ------------------------------------------------------------------ curtailment

def curtailment_order():
    """Stored order: day descending, state name, plant."""
    return [F.col("data_operacao").desc(), F.col("nome_estado").asc_nulls_last(),
            F.col("nome_usina").asc_nulls_last()]


def daily_curtailment(staged_curtailment: DataFrame, region: str | None = "SE") -> DataFrame:
    """Curtailment per solar plant and day of one region, or of all: amounts, severity and dominant cause.

    The dominant reason and origin are the most frequent non-NULL codes, ties
    going to the smallest code.
    """
    g, lim, avail = F.col("val_geracao"), F.col("val_geracaolimitada"), F.col("val_disponibilidade")
    wanted = F.col("id_subsistema").isNotNull() if region is None else F.col("id_subsistema") == region
    rows = staged_curtailment.filter(wanted & (g.isNotNull() | lim.isNotNull() | avail.isNotNull()))
    keys = [
        F.col("data_operacao"), F.col("id_subsistema"), F.col("nom_subsistema").alias("nome_subsistema"),
        F.col("id_estado"), F.col("nom_estado").alias("nome_estado"), F.col("nom_usina").alias("nome_usina"),
        F.col("ceg"), F.col("id_ons"), F.col("ano_dados"), F.col("mes_dados"),
    ]
    status = F.col("status_restricao")
    daily = rows.groupBy(*keys).agg(
        zero_filled(F.avg, g).alias("geracao_media_mw"),
        zero_filled(F.max, g).alias("geracao_maxima_mw"),
        zero_filled(F.min, g).alias("geracao_minima_mw"),
        zero_filled(F.sum, g).alias("geracao_total_mwh"),
        zero_filled(F.avg, lim).alias("geracao_limitada_media_mw"),
        zero_filled(F.sum, "restricao_aplicada_mw").alias("restricao_total_aplicada_mwh"),
        zero_filled(F.avg, avail).alias("disponibilidade_media_mw"),
        zero_filled(F.max, avail).alias("disponibilidade_maxima_mw"),
        F.avg("utilizacao_disponibilidade_pct").alias("utilizacao_disponibilidade_media_pct"),
        F.mode("cod_razaorestricao", deterministic=True).alias("codigo_razao_predominante"),
        F.mode("cod_origemrestricao", deterministic=True).alias("codigo_origem_predominante"),
        F.count_if(status == "RESTRINGIDA").alias("periodos_restringidos"),
        F.count_if(status == "NORMAL").alias("periodos_normais"),
        F.count_if(F.col("restricao_aplicada_mw") > 0).alias("periodos_com_restricao"),
        F.count(F.lit(1)).alias("total_registros_dia"),
    )
    shares = daily.select(
        "*",
        pct0("periodos_restringidos", "total_registros_dia").alias("percentual_periodos_restringidos"),
        pct_null("geracao_media_mw", "disponibilidade_media_mw").alias("eficiencia_energetica_pct"),
        pct0("restricao_total_aplicada_mwh", "geracao_total_mwh").alias("percentual_perda_restricao"),
    )
    out = shares.select(
        "data_operacao", "id_subsistema", "nome_subsistema", "id_estado", "nome_estado", "nome_usina", "ceg",
        "id_ons", "ano_dados", "mes_dados",
        "geracao_media_mw", "geracao_maxima_mw", "geracao_minima_mw", "geracao_total_mwh",
        "geracao_limitada_media_mw", "restricao_total_aplicada_mwh", "disponibilidade_media_mw",
        "disponibilidade_maxima_mw", "utilizacao_disponibilidade_media_pct", "percentual_periodos_restringidos",
        "eficiencia_energetica_pct", "percentual_perda_restricao",
        band("percentual_periodos_restringidos",
             [(">=", 50, "ALTA_RESTRICAO"), (">=", 20, "MEDIA_RESTRICAO"), (">", 0, "BAIXA_RESTRICAO")],
             "SEM_RESTRICAO").alias("severidade_restricao"),
        "codigo_razao_predominante", "codigo_origem_predominante",
        "periodos_restringidos", "periodos_normais", "periodos_com_restricao", "total_registros_dia",
        F.lit(region).alias("regiao_foco"),
    )
    return out.filter((F.col("geracao_total_mwh") > 0) | (F.col("disponibilidade_media_mw") > 0))


# ------------------------------------------------------------------ rollups feeding the risk fact

def availability_by_region(availability: DataFrame) -> DataFrame:
    """Synchronized MW per region and day, summed over fuels and region names.

    Aggregating before joining keeps the daily region table at one row per key.
    """
    return availability.groupBy("data_referencia", "id_subsistema").agg(
        F.sum("disp_sincronizada_total_mw").alias("disp_sincronizada_mw")
    )


def national_daily_weather(weather: DataFrame) -> DataFrame:
    """Unweighted mean over stations of daily mean temperature and rain, one row per day."""
    return weather.groupBy("data_referencia").agg(
        F.avg("temperatura_media_dia_c").alias("temperatura_media_dia_c"),
        F.avg("precipitacao_total_dia_mm").alias("precipitacao_total_dia_mm"),
        F.count(F.lit(1)).alias("stations"),
    )


def regional_capacity_mean(capacity: DataFrame, start: str = "2024-01-01", end: str = "2025-12-12") -> DataFrame:
    """Unweighted daily mean capacity factor over the region's plant groups, in a date range."""
    rows = capacity.filter(F.col("data_operacao").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return rows.groupBy("data_operacao").agg(
        F.avg("fator_capacidade_medio_pct").alias("FC_MEDIO_PCT"),
        F.count(F.lit(1)).alias("groups"),
    )


def interchange_quantiles(balance: DataFrame) -> DataFrame:
    """Exact p20, p50 and p90 of daily mean interchange per region."""
    q = balance.filter(F.col("id_subsistema").isNotNull()).groupBy("id_subsistema").agg(
        F.count("intercambio_mw_medio_dia").alias("n"),
        quantiles("intercambio_mw_medio_dia", [0.2, 0.5, 0.9]).alias("_q"),
    )
    return q.select("id_subsistema", "n", *[F.col("_q")[i].alias(f"p{p}") for i, p in enumerate((20, 50, 90))])


# ------------------------------------------------------------------ risk

RISK_COLUMNS = [
    "sk_fato_risco", "data_referencia", "id_subsistema", "nom_subsistema", "nivel_risco_categoria",
    "score_risco_numerico", "intercambio_percentil_atual", "intercambio_mw_medio_dia", "limite_risco_alto",
    "limite_risco_baixo", "ger_hidraulica_mwh_dia", "ger_termica_mwh_dia", "ger_eolica_mwh_dia",
    "ger_solar_mwh_dia", "carga_mwh_dia", "ear_percentual", "ena_bruta_percentual_mlt", "disp_sincronizada_mw",
    "temperatura_media_dia_c", "precipitacao_total_dia_mm", "carga_d_menos_1", "ear_d_menos_1", "ena_d_menos_1",
    "disp_d_menos_1", "temp_media_max_7d", "precip_soma_7d", "flag_importacao_critica",
]


def daily_risk_all_regions(
    balance: DataFrame, reservoir: DataFrame, availability: DataFrame, weather: DataFrame
) -> DataFrame:
    """Deficit-risk label per region and day; quantiles, ranks and lags stay within each region.

    The label compares the day's mean interchange with the region's exact
    interchange quantiles: at or below p20 is ``Alto``, at or below p50
    ``Medio``, else ``Baixo``. ``flag_importacao_critica`` marks interchange
    at or above p90 (the days that import least). Weather is the all-station
    daily mean, the same for every region.
    """
    base = balance.filter(F.col("id_subsistema").isNotNull()).select(
        "data_referencia", "id_subsistema", "nom_subsistema", "intercambio_mw_medio_dia",
        "ger_hidraulica_mwh_dia", "ger_termica_mwh_dia", "ger_eolica_mwh_dia", "ger_solar_mwh_dia", "carga_mwh_dia",
    )
    res = reservoir.select("data_referencia", "id_subsistema", "ear_percentual", "ena_bruta_percentual_mlt")
    avail = availability_by_region(availability)
    wx = national_daily_weather(weather).drop("stations")
    joined = (
        base.join(res, ["data_referencia", "id_subsistema"], "left")
        .join(avail, ["data_referencia", "id_subsistema"], "left")
        .join(wx, ["data_referencia"], "left")
    )
    # One row of thresholds per region: a tiny table, broadcast to the rows.
    q = joined.groupBy("id_subsistema").agg(quantiles("intercambio_mw_medio_dia", [0.2, 0.5, 0.9]).alias("_q"))
    labelled = joined.join(F.broadcast(q), ["id_subsistema"], "left")
    x = F.col("intercambio_mw_medio_dia")
    p20, p50, p90 = F.col("_q")[0], F.col("_q")[1], F.col("_q")[2]
    w = series_window(
        ["id_subsistema"],
        ["data_referencia", F.col("nom_subsistema").asc_nulls_first(), "ear_percentual", "ena_bruta_percentual_mlt",
         "disp_sincronizada_mw", "carga_mwh_dia", "intercambio_mw_medio_dia"],
    )
    return labelled.select(
        surrogate_key("data_referencia", "id_subsistema").alias("sk_fato_risco"),
        "data_referencia", "id_subsistema", "nom_subsistema",
        F.when(x <= p20, "Alto").when(x <= p50, "Medio").otherwise("Baixo").alias("nivel_risco_categoria"),
        F.when(x <= p20, 100).when(x <= p50, 50).otherwise(20).alias("score_risco_numerico"),
        percentile_position(x, ["id_subsistema"]).alias("intercambio_percentil_atual"),
        "intercambio_mw_medio_dia",
        p20.alias("limite_risco_alto"),
        p50.alias("limite_risco_baixo"),
        "ger_hidraulica_mwh_dia", "ger_termica_mwh_dia", "ger_eolica_mwh_dia", "ger_solar_mwh_dia",
        "carga_mwh_dia", "ear_percentual", "ena_bruta_percentual_mlt", "disp_sincronizada_mw",
        "temperatura_media_dia_c", "precipitacao_total_dia_mm",
        previous("carga_mwh_dia", w).alias("carga_d_menos_1"),
        previous("ear_percentual", w).alias("ear_d_menos_1"),
        previous("ena_bruta_percentual_mlt", w).alias("ena_d_menos_1"),
        previous("disp_sincronizada_mw", w).alias("disp_d_menos_1"),
        trailing(F.avg, "temperatura_media_dia_c", w).alias("temp_media_max_7d"),
        trailing(F.sum, "precipitacao_total_dia_mm", w).alias("precip_soma_7d"),
        (x >= p90).alias("flag_importacao_critica"),
    )


def daily_risk(
    balance: DataFrame,
    reservoir: DataFrame,
    availability: DataFrame,
    weather: DataFrame,
    region: str = "SE",
    as_of=None,
) -> DataFrame:
    """Flagship daily deficit-risk fact for one region.

    The region filter is applied to every input before the joins, so only that
    region's daily rows are shuffled.
    """
    in_region = F.col("id_subsistema") == region
    out = daily_risk_all_regions(
        balance.filter(in_region), reservoir.filter(in_region), availability.filter(in_region), weather
    )
    return with_audit(out, as_of)
