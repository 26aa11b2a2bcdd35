"""Dimensions: distinct business members with an MD5 key and lookup attributes.

Each is a ``SELECT DISTINCT`` (one hash aggregation with a map-side partial
step, so repeated raw rows collapse before the shuffle) followed by column
expressions. Lookups are literal ``CASE`` expressions, not joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsight.functions.columns import classify_keywords, map_codes, standardize, surrogate_key, with_audit

# Grid regions: full name, geography, energy profile and member states, by region id.
REGION_FULL_NAME = {"SE": "Sudeste/Centro-Oeste", "S": "Sul", "NE": "Nordeste", "N": "Norte"}
REGION_GEOGRAPHY = {"SE": "Sudeste", "S": "Sul", "NE": "Nordeste", "N": "Norte"}
REGION_PROFILE = {
    "SE": "Grande Centro de Carga",
    "S": "Mix Energético Diversificado",
    "NE": "Forte Participação Eólica",
    "N": "Predominância Hidrelétrica",
}
REGION_STATES = {
    "SE": ["SP", "RJ", "MG", "ES", "GO", "MT", "MS", "DF"],
    "S": ["RS", "SC", "PR"],
    "NE": ["BA", "PE", "CE", "RN", "PB", "AL", "SE", "MA", "PI"],
    "N": ["PA", "AM", "RO", "AC", "RR", "AP", "TO"],
}
# State names spelled out for the largest load centres; other states keep their code.
STATE_NAMES = {"SP": "São Paulo", "RJ": "Rio de Janeiro", "MG": "Minas Gerais", "GO": "Goiás"}

# Plant type from the upper-cased fuel text; first match wins.
PLANT_TYPE_RULES = [(["HIDRA"], "Hidrelétrica"), (["EOLIC"], "Eólica"), (["SOLAR"], "Solar")]

# Energy source from the upper-cased fuel text; first match wins. No accent folding.
FUEL_SOURCE_RULES = [
    (["HIDRA", "AGUA"], "Hidrelétrica"),
    (["EOLIC", "VENTO"], "Eólica"),
    (["SOLAR"], "Solar"),
    (["BIOMASS"], "Biomassa"),
    (["GAS"], "Gás Natural"),
    (["CARVAO"], "Carvão"),
    (["OLEO", "DIESEL"], "Derivados de Petróleo"),
    (["NUCLEAR"], "Nuclear"),
]
RENEWABLE_KEYWORDS = ["HIDRA", "EOLIC", "SOLAR", "BIOMASS"]


def calendar_days(spark: SparkSession, start: str = "2020-01-01", n_days: int = 3653) -> DataFrame:
    """``n_days`` consecutive days from ``start``."""
    return spark.range(n_days).select(F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias("d"))


def dim_calendar(
    spark: SparkSession,
    holidays: DataFrame | None = None,
    start: str = "2020-01-01",
    n_days: int = 3653,
    as_of=None,
) -> DataFrame:
    """Day calendar with date parts, English short names, weekend, season and hydrological period.

    ``holidays`` is only checked: a holiday outside the span fails the build.
    """
    if holidays is not None:
        outside = holidays.filter(
            (F.col("dia") < F.lit(start).cast("date"))
            | (F.col("dia") > F.date_add(F.lit(start).cast("date"), n_days - 1))
        ).agg(F.count(F.lit(1)).alias("n")).first()["n"]
        if outside:
            raise ValueError(f"{outside} holiday day(s) lie outside the calendar span")
    d = F.col("d")
    month = F.month(d)
    weekday = F.dayofweek(d)
    weekend = weekday.isin(1, 7)
    df = calendar_days(spark, start, n_days).select(
        surrogate_key(d).alias("sk_data"),
        d.alias("data_completa"),
        F.year(d).alias("ano"),
        month.alias("mes"),
        F.dayofmonth(d).alias("dia"),
        weekday.alias("dia_semana_num"),
        F.dayofyear(d).alias("dia_do_ano"),
        F.weekofyear(d).alias("semana_do_ano"),
        F.quarter(d).alias("trimestre"),
        F.when(F.dayofmonth(d) <= 15, 1).otherwise(2).alias("quinzena"),
        F.date_format(d, "MMM").alias("nome_mes"),
        F.date_format(d, "EEE").alias("nome_dia_semana"),
        F.when(weekend, "Final de Semana").otherwise("Dia Útil").alias("tipo_dia"),
        F.when(month.isin(12, 1, 2), "Verão")
        .when(month.isin(3, 4, 5), "Outono")
        .when(month.isin(6, 7, 8), "Inverno")
        .otherwise("Primavera")
        .alias("estacao_ano"),
        F.when(month.between(5, 10), "Seca").otherwise("Chuvosa").alias("periodo_hidrologico"),
        F.date_format(d, "yyyy-MM").alias("ano_mes"),
        weekend.alias("is_final_semana"),
    )
    return with_audit(df, as_of)


def dim_regions(balance: DataFrame, as_of=None) -> DataFrame:
    """Grid regions from the balance feed: one row per raw (id, name) pair."""
    ids = balance.filter(F.col("id_subsistema").isNotNull()).select("id_subsistema", "nom_subsistema").distinct()
    states = {k: ",".join(v) for k, v in REGION_STATES.items()}
    df = ids.select(
        surrogate_key("id_subsistema").alias("sk_subsistema"),
        "id_subsistema",
        "nom_subsistema",
        map_codes("id_subsistema", REGION_FULL_NAME, F.col("nom_subsistema")).alias("nome_subsistema_completo"),
        map_codes("id_subsistema", REGION_GEOGRAPHY, "Não Classificado").alias("regiao_geografica"),
        map_codes("id_subsistema", REGION_PROFILE, "Características Mistas").alias("perfil_energetico"),
        map_codes("id_subsistema", states, "N/A").alias("estados_principais"),
    )
    return with_audit(df, as_of)


def dim_plants(availability: DataFrame, as_of=None) -> DataFrame:
    """Plants from raw availability, with a keyword-based plant type."""
    keys = ["nom_usina", "id_subsistema", "nom_subsistema", "id_estado", "nom_tipocombustivel"]
    members = availability.filter(F.col("nom_usina").isNotNull()).select(*keys).distinct()
    df = members.select(
        surrogate_key("nom_usina", "id_subsistema").alias("sk_usina"),
        F.col("nom_usina").alias("nome_usina"),
        "id_subsistema", "nom_subsistema", "id_estado", "nom_tipocombustivel",
        classify_keywords("nom_tipocombustivel", PLANT_TYPE_RULES, "Outros").alias("tipo_usina"),
    )
    return with_audit(df, as_of)


def dim_fuels(availability: DataFrame, as_of=None) -> DataFrame:
    """Fuels from raw fuel text: standardized name, energy source and renewable class."""
    fuels = availability.filter(F.col("nom_tipocombustivel").isNotNull()).select("nom_tipocombustivel").distinct()
    renewable = classify_keywords(
        "nom_tipocombustivel", [(RENEWABLE_KEYWORDS, "Renovável")], "Não Renovável"
    )
    df = fuels.select(
        surrogate_key("nom_tipocombustivel").alias("sk_tipo_combustivel"),
        "nom_tipocombustivel",
        standardize("nom_tipocombustivel").alias("nome_tipo_combustivel_padronizado"),
        classify_keywords("nom_tipocombustivel", FUEL_SOURCE_RULES, "Outros").alias("fonte_energetica"),
        renewable.alias("classificacao_renovavel"),
    )
    return with_audit(df, as_of)


def dim_stations(weather: DataFrame, as_of=None) -> DataFrame:
    """Weather stations with state name and grid region; one row per raw (area, state, station)."""
    members = (
        weather.filter(F.col("data").isNotNull() & F.col("estacao").isNotNull())
        .select("regiao", "uf", "estacao")
        .distinct()
    )
    state_region = {uf: region for region, ufs in REGION_STATES.items() for uf in ufs}
    df = members.select(
        surrogate_key("regiao", "uf", "estacao").alias("sk_estacao"),
        F.col("estacao").alias("codigo_estacao"),
        "regiao",
        "uf",
        map_codes("uf", STATE_NAMES, F.col("uf")).alias("nome_estado"),
        map_codes("uf", state_region, "OUTROS").alias("subsistema_eletrico"),
    )
    return with_audit(df, as_of)
