"""Declared schemas of the raw feeds.

Raw feeds are read with these schemas, never inferred. Numbers that a feed
delivers as text (with a decimal point or a decimal comma) stay ``string`` here
and are parsed by the jobs that need them.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, I, L, DT, TS = StringType(), DoubleType(), IntegerType(), LongType(), DateType(), TimestampNTZType()

ENERGY_BALANCE = _schema(
    ("id_subsistema", S), ("nom_subsistema", S), ("din_instante", TS),
    ("val_gerhidraulica", S), ("val_gertermica", S), ("val_gereolica", S), ("val_gersolar", S),
    ("val_carga", S), ("val_intercambio", S), ("ano_referencia", I),
)

STORED_ENERGY = _schema(
    ("id_subsistema", S), ("nom_subsistema", S), ("ear_data", DT),
    ("ear_max_subsistema", S), ("ear_verif_subsistema_mwmes", S), ("ear_verif_subsistema_percentual", S),
    ("ano_referencia", I),
)

NATURAL_INFLOW = _schema(
    ("id_subsistema", S), ("nom_subsistema", S), ("ena_data", DT),
    ("ena_bruta_regiao_mwmed", S), ("ena_armazenavel_regiao_mwmed", S),
    ("ena_bruta_regiao_percentualmlt", S), ("ena_armazenavel_regiao_percentualmlt", S),
    ("ano_referencia", I),
)

HOLIDAY_CALENDAR = _schema(("dia", DT), ("nome", S), ("abrangencia", S))

PLANT_AVAILABILITY = _schema(
    ("ceg", S), ("id_ons", S), ("id_estado", S), ("nom_estado", S), ("nom_usina", S), ("id_tipousina", S),
    ("id_subsistema", S), ("nom_subsistema", S), ("nom_tipocombustivel", S), ("din_instante", TS),
    ("val_potenciainstalada", S), ("val_dispoperacional", S), ("val_dispsincronizada", S),
)

# Hourly weather measures, in feed order.
WEATHER_MEASURES = [
    "precipitacao_total", "pressao_nivel_estacao", "pressao_max_ant", "pressao_min_ant", "radiacao_global",
    "temp_ar_bulbo_seco", "temp_ponto_orvalho", "temp_max_ant", "temp_min_ant", "temp_orvalho_max_ant",
    "temp_orvalho_min_ant", "umidade_max_ant", "umidade_min_ant", "umidade_relativa", "vento_direcao",
    "vento_rajada_max", "vento_velocidade",
]

STATION_WEATHER = _schema(
    ("regiao", S), ("uf", S), ("estacao", S), ("data", S), ("hora_utc", S),
    *[(m, D) for m in WEATHER_MEASURES],
)

# Thermal dispatch measures delivered as text and as doubles.
THERMAL_TEXT_MEASURES = [
    "val_proggeracao", "val_progordemmerito", "val_progordemdemeritoref", "val_progordemdemeritoacimadainflex",
    "val_proginflexibilidade", "val_proginflexembutmerito", "val_proginflexibilidadedessem", "val_verifgeracao",
    "val_verifordemmerito", "val_verifordemdemeritoacimadainflex", "val_verifinflexibilidade",
    "val_verifinflexembutmerito",
]
THERMAL_DOUBLE_MEASURES = [
    "val_proginflexpura", "val_prograzaoeletrica", "val_proggarantiaenergetica", "val_proggfom",
    "val_progreposicaoperdas", "val_progexportacao", "val_progreservapotencia", "val_proggsub",
    "val_progunitcommitment", "val_progconstrainedoff", "val_verifinflexpura", "val_verifrazaoeletrica",
    "val_verifgarantiaenergetica", "val_verifgfom", "val_verifreposicaoperdas", "val_verifexportacao",
    "val_verifreservapotencia", "val_atendsatisfatoriorpo", "val_verifgsub", "val_verifunitcommitment",
    "val_verifconstrainedoff",
]

THERMAL_DISPATCH = _schema(
    ("din_instante", TS), ("nom_tipopatamar", S), ("id_subsistema", S), ("nom_subsistema", S), ("nom_usina", S),
    ("cod_usinaplanejamento", L), ("ceg", S), ("tip_restricaoeletrica", L),
    *[(m, S) for m in THERMAL_TEXT_MEASURES],
    *[(m, D) for m in THERMAL_DOUBLE_MEASURES],
    ("ano_dados", I), ("mes_dados", I),
)

CAPACITY_FACTOR = _schema(
    ("id_subsistema", S), ("nom_subsistema", S), ("id_estado", S), ("nom_estado", S),
    ("cod_pontoconexao", S), ("nom_pontoconexao", S), ("nom_localizacao", S),
    ("val_latitudesecoletora", D), ("val_longitudesecoletora", D),
    ("val_latitudepontoconexao", D), ("val_longitudepontoconexao", D),
    ("nom_modalidadeoperacao", S), ("nom_tipousina", S), ("nom_usina_conjunto", S), ("din_instante", TS),
    ("id_ons", S), ("ceg", S), ("val_capacidadeinstalada", D),
    ("val_geracaoprogramada", S), ("val_geracaoverificada", S), ("val_fatorcapacidade", S),
    ("ano_dados", I), ("mes_dados", I),
)

SOLAR_CURTAILMENT = _schema(
    ("id_subsistema", S), ("nom_subsistema", S), ("id_estado", S), ("nom_estado", S), ("nom_usina", S),
    ("id_ons", S), ("ceg", S), ("din_instante", TS),
    ("val_geracao", D), ("val_geracaolimitada", D), ("val_disponibilidade", D),
    ("val_geracaoreferencia", D), ("val_geracaoreferenciafinal", D),
    ("cod_razaorestricao", S), ("cod_origemrestricao", S), ("ano_dados", I), ("mes_dados", I),
)

RAW_SCHEMAS: dict[str, StructType] = {
    "energy_balance": ENERGY_BALANCE,
    "stored_energy": STORED_ENERGY,
    "natural_inflow": NATURAL_INFLOW,
    "holiday_calendar": HOLIDAY_CALENDAR,
    "plant_availability": PLANT_AVAILABILITY,
    "station_weather": STATION_WEATHER,
    "thermal_dispatch": THERMAL_DISPATCH,
    "capacity_factor": CAPACITY_FACTOR,
    "solar_curtailment": SOLAR_CURTAILMENT,
}

# Shard tags of each feed: the period of the delivering file, not of the row.
SHARD_COLUMNS: dict[str, list[str]] = {
    "energy_balance": ["ano_referencia"],
    "stored_energy": ["ano_referencia"],
    "natural_inflow": ["ano_referencia"],
    "thermal_dispatch": ["ano_dados", "mes_dados"],
    "capacity_factor": ["ano_dados", "mes_dados"],
    "solar_curtailment": ["ano_dados", "mes_dados"],
    "plant_availability": [],
    "station_weather": [],
    "holiday_calendar": [],
}
