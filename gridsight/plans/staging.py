"""Staging relations: one cleaned, lazily evaluated relation per raw feed.

Each function takes the raw feed (one DataFrame, or a list of shard frames)
and returns a DataFrame. Staging adds no shuffle: every step is a projection
or a filter, so it fuses into the scan's whole-stage-codegen stage and its
filters on raw columns reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsight.functions.columns import clean_text, is_blank, null_below, null_zero, pct_null
from gridsight.functions.parsing import null_tokens, parse_day, parse_decimal
from gridsight.sources.raw import union_positional, union_shards
from gridsight.sources.schemas import (
    CAPACITY_FACTOR,
    ENERGY_BALANCE,
    NATURAL_INFLOW,
    PLANT_AVAILABILITY,
    SOLAR_CURTAILMENT,
    STORED_ENERGY,
    THERMAL_DISPATCH,
    THERMAL_DOUBLE_MEASURES,
    THERMAL_TEXT_MEASURES,
    WEATHER_MEASURES,
)


def stage_balance(shards) -> DataFrame:
    """Hourly regional balance, unchanged: measures stay text, the shard year is kept."""
    return union_shards(shards, ENERGY_BALANCE.fieldNames())


def stage_storage(shards) -> DataFrame:
    """Daily stored reservoir energy per region, unchanged, with the shard year."""
    return union_shards(shards, STORED_ENERGY.fieldNames())


def stage_inflow(shards) -> DataFrame:
    """Daily natural inflow energy per region, unchanged, with the shard year."""
    return union_shards(shards, NATURAL_INFLOW.fieldNames())


def stage_availability(raw) -> DataFrame:
    """Hourly plant availability readings, unchanged."""
    return union_shards(raw, PLANT_AVAILABILITY.fieldNames())


# Staged names of the 17 weather measures, in feed order.
WEATHER_STAGED_NAMES = [
    "precipitacao_mm", "pressao_atmosferica_mb", "pressao_atmosferica_max_mb", "pressao_atmosferica_min_mb",
    "radiacao_global_kj_m2", "temperatura_ar_c", "temperatura_ponto_orvalho_c", "temperatura_maxima_c",
    "temperatura_minima_c", "temperatura_orvalho_max_c", "temperatura_orvalho_min_c", "umidade_relativa_max_pct",
    "umidade_relativa_min_pct", "umidade_relativa_pct", "vento_direcao_graus", "vento_rajada_max_ms",
    "vento_velocidade_ms",
]


def stage_weather(shards, zero_is_missing: list[str] | None = None) -> DataFrame:
    """Hourly station weather: parse the day, treat zero readings as missing.

    Rows need a raw day text and a station name; a day text that does not parse
    survives with a NULL day. ``zero_is_missing`` lists the staged measures in
    which 0 means missing (default: all 17).
    """
    raw = union_positional(shards)
    zero_cols = set(WEATHER_STAGED_NAMES if zero_is_missing is None else zero_is_missing)
    measures = []
    for src, dst in zip(WEATHER_MEASURES, WEATHER_STAGED_NAMES):
        c = F.col(src).cast("double")
        measures.append((null_zero(c) if dst in zero_cols else c).alias(dst))
    return raw.filter(F.col("data").isNotNull() & F.col("estacao").isNotNull()).select(
        "regiao", "uf", "estacao",
        parse_day("data").alias("data_medicao"),
        "hora_utc",
        *measures,
    )


def stage_thermal(shards) -> DataFrame:
    """Hourly thermal dispatch with cleaned names, null tokens and negative readings nulled.

    Rows need an instant, a plant name and a region name (not blank). Text
    measures stay text: only the exact tokens '', 'NULL' and 'N/A' become NULL.
    """
    raw = union_shards(shards, THERMAL_DISPATCH.fieldNames())
    keep = F.col("din_instante").isNotNull() & ~is_blank("nom_usina") & ~is_blank("nom_subsistema")
    return raw.filter(keep).select(
        "din_instante",
        clean_text("nom_tipopatamar", upper=True).alias("nom_tipopatamar"),
        clean_text("id_subsistema").alias("id_subsistema"),
        clean_text("nom_subsistema", upper=True).alias("nom_subsistema"),
        clean_text("nom_usina", upper=True).alias("nom_usina"),
        "cod_usinaplanejamento",
        clean_text("ceg", upper=True).alias("ceg"),
        null_below("tip_restricaoeletrica").alias("tip_restricaoeletrica"),
        *[null_tokens(m).alias(m) for m in THERMAL_TEXT_MEASURES],
        *[null_below(m).alias(m) for m in THERMAL_DOUBLE_MEASURES],
        "ano_dados", "mes_dados",
    )


_CAPACITY_UPPER = {
    "nom_subsistema", "nom_estado", "nom_pontoconexao", "nom_localizacao", "nom_modalidadeoperacao",
    "nom_tipousina", "nom_usina_conjunto", "ceg",
}
_CAPACITY_TEXT = [
    "id_subsistema", "nom_subsistema", "id_estado", "nom_estado", "cod_pontoconexao", "nom_pontoconexao",
    "nom_localizacao",
]
_COORDINATES = [
    "val_latitudesecoletora", "val_longitudesecoletora", "val_latitudepontoconexao", "val_longitudepontoconexao",
]


def stage_capacity(shards) -> DataFrame:
    """Hourly capacity-factor readings: cleaned text, fixed-point generation and factor.

    Zero coordinates and capacities <= 0 become NULL; generation parses to
    decimal(15,3) and the factor to decimal(8,4), rounding half up.
    """
    raw = union_shards(shards, CAPACITY_FACTOR.fieldNames())
    keep = F.col("din_instante").isNotNull() & ~is_blank("nom_usina_conjunto") & ~is_blank("nom_subsistema")

    def text(c: str):
        return clean_text(c, upper=c in _CAPACITY_UPPER).alias(c)

    return raw.filter(keep).select(
        *[text(c) for c in _CAPACITY_TEXT],
        *[null_zero(c).alias(c) for c in _COORDINATES],
        text("nom_modalidadeoperacao"),
        text("nom_tipousina"),
        text("nom_usina_conjunto"),
        text("id_ons"),
        text("ceg"),
        "din_instante",
        F.to_date("din_instante").alias("data_operacao"),
        parse_decimal("val_geracaoprogramada", 15, 3).alias("val_geracaoprogramada"),
        parse_decimal("val_geracaoverificada", 15, 3).alias("val_geracaoverificada"),
        null_below("val_capacidadeinstalada", inclusive=True).alias("val_capacidadeinstalada"),
        parse_decimal("val_fatorcapacidade", 8, 4).alias("val_fatorcapacidade"),
        "ano_dados", "mes_dados",
    )


_CURTAILMENT_UPPER = {"nom_subsistema", "nom_estado", "nom_usina", "ceg"}
_CURTAILMENT_MEASURES = [
    "val_geracao", "val_geracaolimitada", "val_disponibilidade", "val_geracaoreferencia",
    "val_geracaoreferenciafinal",
]


def stage_curtailment(shards) -> DataFrame:
    """Half-hourly solar curtailment with the applied restriction and its status.

    The derived columns use the raw readings (before negatives become NULL):
    applied = generation - limit and use = generation / availability in %,
    each NULL unless both inputs are positive. The status is RESTRINGIDA when
    generation exceeds a positive limit, NORMAL under a positive limit, and
    SEM_LIMITE otherwise.
    """
    raw = union_shards(shards, SOLAR_CURTAILMENT.fieldNames())
    keep = F.col("din_instante").isNotNull() & ~is_blank("nom_usina") & ~is_blank("nom_subsistema")
    g, lim, avail = F.col("val_geracao"), F.col("val_geracaolimitada"), F.col("val_disponibilidade")

    def text(c: str):
        return clean_text(c, upper=c in _CURTAILMENT_UPPER).alias(c)

    status = (
        F.when((lim > 0) & (g > lim), F.lit("RESTRINGIDA"))
        .when((lim > 0) & (g <= lim), F.lit("NORMAL"))
        .otherwise(F.lit("SEM_LIMITE"))
    )
    return raw.filter(keep).select(
        *[text(c) for c in ("id_subsistema", "nom_subsistema", "id_estado", "nom_estado", "nom_usina", "id_ons", "ceg")],
        "din_instante",
        F.to_date("din_instante").alias("data_operacao"),
        F.hour("din_instante").alias("hora_operacao"),
        *[null_below(m).alias(m) for m in _CURTAILMENT_MEASURES],
        text("cod_razaorestricao"),
        text("cod_origemrestricao"),
        F.when((g > 0) & (lim > 0), g - lim).alias("restricao_aplicada_mw"),
        F.when((g > 0) & (avail > 0), pct_null(g, avail)).alias("utilizacao_disponibilidade_pct"),
        status.alias("status_restricao"),
        "ano_dados", "mes_dados",
    )


STAGING = {
    "stage_balance": ("energy_balance", stage_balance),
    "stage_storage": ("stored_energy", stage_storage),
    "stage_inflow": ("natural_inflow", stage_inflow),
    "stage_availability": ("plant_availability", stage_availability),
    "stage_weather": ("station_weather", stage_weather),
    "stage_thermal": ("thermal_dispatch", stage_thermal),
    "stage_capacity": ("capacity_factor", stage_capacity),
    "stage_curtailment": ("solar_curtailment", stage_curtailment),
}
