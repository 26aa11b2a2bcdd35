"""Daily time-series features and labels for the energy-deficit risk model.

The feature series is one region's daily rows over a bounded date range (at
most a few thousand rows whatever the size of the raw feeds), ordered by day.
Windows over it therefore use a single ordering without an entity key; the
heavy work (reading and aggregating the raw feeds into the daily facts and the
pooled weather) happens upstream, fully partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridsight.functions.columns import cyclical, encode_label, import_ratio, water_stress
from gridsight.functions.parsing import parse_instant, to_double_or_zero
from gridsight.operators.aggregates import dense_days, quantiles, shares
from gridsight.operators.windows import (
    forward_fill,
    forward_fill_chunked,
    previous,
    rolling_stats,
    trailing_full,
)
from gridsight.plans.facts import regional_capacity_mean

# The model's ordered feature manifest (34 names).
FEATURES = [
    "INTERCAMBIO_MW_MEDIO_DIA_d1", "INTERCAMBIO_MW_MEDIO_DIA_7d", "INTERCAMBIO_MW_MEDIO_DIA_min_7d",
    "CARGA_MWH_DIA_d1", "TOTAL_GERACAO_MWH_DIA_d1", "EAR_PERCENTUAL_d1", "FC_MEDIO_PCT_d1",
    "INTERCAMBIO_MW_MEDIO_DIA_d1_mean_14d", "INTERCAMBIO_MW_MEDIO_DIA_d1_std_14d",
    "CARGA_MWH_DIA_d1_mean_14d", "CARGA_MWH_DIA_d1_std_14d",
    "EAR_PERCENTUAL_d1_mean_14d", "EAR_PERCENTUAL_d1_std_14d",
    "IMPORT_RATIO_d1", "IMPORT_RATIO_d1_mean_14d", "IMPORT_RATIO_d1_std_14d", "STRESS_HIDRICO",
    "TEMP_MEDIA_C_d1", "TEMP_MAX_C_d1", "TEMP_MAX_C_7d", "TEMP_AMPLITUDE_C_d1", "TEMP_AMPLITUDE_C_7d",
    "PRECIP_SOMA_7d", "PRECIP_SOMA_30d", "UMID_MEDIA_7d", "VENTO_MEDIA_7d",
    "E_FINALDESEMANA", "E_FERIADO", "E_VESPERA_FERIADO", "E_POS_FERIADO",
    "MES_sin", "MES_cos", "DOW_sin", "DOW_cos",
]

# A feature the model asks for but that is never built; it is skipped.
UNBUILT_FEATURES = ["TEMP_MEDIA_GO_C_7d"]

HOLDOUT_DAYS = ("2025-08-29", "2025-08-30", "2025-08-31")

EXTRACT_COLUMNS = [
    "DATA_REFERENCIA", "NOM_SUBSISTEMA", "NIVEL_RISCO_CATEGORIA", "SCORE_RISCO_NUMERICO", "TOTAL_GERACAO_MWH_DIA",
    "CARGA_MWH_DIA", "INTERCAMBIO_MW_MEDIO_DIA", "EAR_PERCENTUAL", "FC_MEDIO_PCT",
]
POOLED_COLUMNS = [
    "precipitacao_mm_sum", "temp_c_mean", "temp_c_max", "temp_c_min", "umidade_relativa_mean",
    "vento_velocidade_ms_mean",
]
FEATURE_COLUMNS = [
    *EXTRACT_COLUMNS, *POOLED_COLUMNS,
    "INTERCAMBIO_MW_MEDIO_DIA_d1", "INTERCAMBIO_MW_MEDIO_DIA_7d", "INTERCAMBIO_MW_MEDIO_DIA_min_7d",
    "CARGA_MWH_DIA_d1", "TOTAL_GERACAO_MWH_DIA_d1", "EAR_PERCENTUAL_d1", "FC_MEDIO_PCT_d1",
    "IMPORT_RATIO", "IMPORT_RATIO_d1", "IMPORT_RATIO_mean_7d", "IMPORT_RATIO_max_7d",
    "TEMP_MEDIA_C_d1", "TEMP_MEDIA_C_7d", "TEMP_MAX_C_d1", "TEMP_MAX_C_7d", "TEMP_AMPLITUDE_C_d1",
    "TEMP_AMPLITUDE_C_7d", "PRECIP_SOMA_7d", "PRECIP_SOMA_30d", "UMID_MEDIA_7d", "VENTO_MEDIA_7d",
    "MES", "DOW", "E_FINALDESEMANA", "E_FERIADO", "E_VESPERA_FERIADO", "E_POS_FERIADO",
    "IMPORT_RATIO_d1_mean_14d", "IMPORT_RATIO_d1_std_14d",
    "INTERCAMBIO_MW_MEDIO_DIA_d1_mean_14d", "INTERCAMBIO_MW_MEDIO_DIA_d1_std_14d",
    "CARGA_MWH_DIA_d1_mean_14d", "CARGA_MWH_DIA_d1_std_14d",
    "EAR_PERCENTUAL_d1_mean_14d", "EAR_PERCENTUAL_d1_std_14d",
    "STRESS_HIDRICO",
]

# Position of a row in its series; carried internally so later steps keep the order.
POS = "_pos"


def _date(value: str) -> Column:
    return F.lit(value).cast("date")


def series_order() -> list[Column]:
    """Feature-series order: day, region name, then the remaining input columns, all ascending."""
    return [F.col(c).asc_nulls_first() for c in [*EXTRACT_COLUMNS, *POOLED_COLUMNS]]


# ------------------------------------------------------------------ extract

def training_extract(
    risk: DataFrame,
    balance: DataFrame,
    reservoir: DataFrame,
    capacity: DataFrame,
    start: str = "2024-01-01",
    end: str = "2025-12-12",
    pattern: str = "SUDESTE",
) -> DataFrame:
    """One region's daily risk rows with generation, load, interchange, storage and capacity factor.

    Reads the facts between the bound dates (inclusive). Matching rows of the
    left-joined facts multiply; nothing is de-duplicated and there is no row cap.
    """
    day = F.col("data_referencia")
    in_range = day.between(_date(start), _date(end))
    r = risk.filter(F.col("nom_subsistema").ilike(f"%{pattern}%") & in_range).select(
        "data_referencia", "id_subsistema", "nom_subsistema", "nivel_risco_categoria", "score_risco_numerico"
    )
    b = balance.filter(in_range).select(
        "data_referencia", "id_subsistema", "total_geracao_mwh_dia", "carga_mwh_dia", "intercambio_mw_medio_dia"
    )
    res = reservoir.filter(in_range).select("data_referencia", "id_subsistema", "ear_percentual")
    fc = regional_capacity_mean(capacity, start, end).select(
        F.col("data_operacao").alias("data_referencia"), "FC_MEDIO_PCT"
    )
    joined = (
        r.join(b, ["data_referencia", "id_subsistema"], "left")
        .join(res, ["data_referencia", "id_subsistema"], "left")
        .join(fc, ["data_referencia"], "left")
    )
    return joined.select(
        F.col("data_referencia").alias("DATA_REFERENCIA"),
        F.col("nom_subsistema").alias("NOM_SUBSISTEMA"),
        F.col("nivel_risco_categoria").alias("NIVEL_RISCO_CATEGORIA"),
        F.col("score_risco_numerico").alias("SCORE_RISCO_NUMERICO"),
        F.col("total_geracao_mwh_dia").alias("TOTAL_GERACAO_MWH_DIA"),
        F.col("carga_mwh_dia").alias("CARGA_MWH_DIA"),
        F.col("intercambio_mw_medio_dia").alias("INTERCAMBIO_MW_MEDIO_DIA"),
        F.col("ear_percentual").alias("EAR_PERCENTUAL"),
        F.col("FC_MEDIO_PCT").cast("double").alias("FC_MEDIO_PCT"),
    )


def earliest_days(extract: DataFrame, n: int = 5000) -> DataFrame:
    """The earliest ``n`` extract rows by day, ties by the remaining columns (nulls first)."""
    return extract.orderBy(*[F.col(c).asc_nulls_first() for c in extract.columns]).limit(n)


# ------------------------------------------------------------------ pooled weather

def station_hours(raw_weather: DataFrame) -> DataFrame:
    """Hourly station rows with a parsed instant; rows whose instant does not parse are dropped."""
    return raw_weather.select(
        "regiao", "uf", "estacao",
        parse_instant("data", "hora_utc").alias("instante"),
        F.col("precipitacao_total").alias("rain"),
        F.col("temp_ar_bulbo_seco").alias("temp"),
        F.col("umidade_relativa").alias("hum"),
        F.col("vento_velocidade").alias("wind"),
    ).filter(F.col("instante").isNotNull())


def pooled_weather(raw_weather: DataFrame) -> DataFrame:
    """All stations pooled into one dense daily weather series.

    Per station (area, state, name; NULL is a value), each missing reading
    takes that station's last earlier reading. The fill runs per station and
    month with the last known value carried across months, so a station with
    a huge history never lands in a single task. Zero readings are kept.
    Then all stations pool per day: rain summed (0 on empty days), temperature
    mean / max / min, humidity and wind means (NULL on empty days).
    """
    measures = ["rain", "temp", "hum", "wind"]
    rows = station_hours(raw_weather)
    # Ties on an instant are ordered by the readings themselves, so the fill is repeatable.
    order = [F.col("instante"), *[F.col(m) for m in measures]]
    filled = forward_fill_chunked(
        rows, ["regiao", "uf", "estacao"], F.date_trunc("month", "instante"), order, measures
    )
    daily = filled.groupBy(F.to_date("instante").alias("DATA_REFERENCIA")).agg(
        F.sum("rain").alias("precipitacao_mm_sum"),
        F.avg("temp").alias("temp_c_mean"),
        F.max("temp").alias("temp_c_max"),
        F.min("temp").alias("temp_c_min"),
        F.avg("hum").alias("umidade_relativa_mean"),
        F.avg("wind").alias("vento_velocidade_ms_mean"),
    )
    return dense_days(daily, "DATA_REFERENCIA").select(
        "DATA_REFERENCIA",
        F.coalesce("precipitacao_mm_sum", F.lit(0.0)).alias("precipitacao_mm_sum"),
        "temp_c_mean", "temp_c_max", "temp_c_min", "umidade_relativa_mean", "vento_velocidade_ms_mean",
    )


# ------------------------------------------------------------------ holidays

def _holiday_days(holidays: DataFrame | None, like: DataFrame) -> DataFrame:
    if holidays is None:
        return like.sparkSession.createDataFrame([], "dia date")
    # One row per holiday day: bounded by the calendar, so it is broadcast.
    return F.broadcast(holidays.select("dia").distinct())


def flag_holidays(df: DataFrame, holidays: DataFrame | None, day: str, w) -> DataFrame:
    """Add 0/1 holiday, holiday-eve and day-after flags; neighbours are rows in ``w`` order."""
    hol = _holiday_days(holidays, df).withColumn("_is_holiday", F.lit(1))
    flagged = df.join(hol, df[day] == hol["dia"], "left").drop("dia")
    flagged = flagged.withColumn("E_FERIADO", F.coalesce("_is_holiday", F.lit(0)).cast("int")).drop("_is_holiday")
    return flagged.withColumn(
        "E_VESPERA_FERIADO", F.coalesce(F.lead("E_FERIADO").over(w), F.lit(0)).cast("int")
    ).withColumn("E_POS_FERIADO", F.coalesce(F.lag("E_FERIADO").over(w), F.lit(0)).cast("int"))


def holiday_flags(balance: DataFrame, holidays: DataFrame | None, region: str = "SE") -> DataFrame:
    """Holiday, eve and day-after flags for each day of a region's daily balance series."""
    days = balance.filter(F.col("id_subsistema") == region).select(
        F.col("data_referencia").alias("DATA_REFERENCIA")
    ).distinct()
    w = Window.orderBy("DATA_REFERENCIA")
    out = flag_holidays(days, holidays, "DATA_REFERENCIA", w)
    return out.select("DATA_REFERENCIA", "E_FERIADO", "E_VESPERA_FERIADO", "E_POS_FERIADO")


# ------------------------------------------------------------------ features

def feature_frame(extract: DataFrame, pooled: DataFrame, holidays: DataFrame | None) -> DataFrame:
    """All feature columns plus the internal series position ``_pos``, before dropping incomplete rows."""
    joined = extract.join(pooled, ["DATA_REFERENCIA"], "left")
    positioned = joined.withColumn(POS, F.row_number().over(Window.orderBy(*series_order())) - 1)
    w = Window.orderBy(POS)

    base = positioned.select(
        "*",
        F.col("temp_c_mean").alias("_temp"),
        F.col("temp_c_max").alias("_tmax"),
        (F.col("temp_c_max") - F.col("temp_c_min")).alias("_tamp"),
        import_ratio("INTERCAMBIO_MW_MEDIO_DIA", "CARGA_MWH_DIA").alias("IMPORT_RATIO"),
    )
    x = "INTERCAMBIO_MW_MEDIO_DIA"
    lagged = base.select(
        "*",
        previous(x, w).alias("INTERCAMBIO_MW_MEDIO_DIA_d1"),
        trailing_full(F.avg, x, w, 7).alias("INTERCAMBIO_MW_MEDIO_DIA_7d"),
        trailing_full(F.min, x, w, 7).alias("INTERCAMBIO_MW_MEDIO_DIA_min_7d"),
        previous("CARGA_MWH_DIA", w).alias("CARGA_MWH_DIA_d1"),
        previous("TOTAL_GERACAO_MWH_DIA", w).alias("TOTAL_GERACAO_MWH_DIA_d1"),
        previous("EAR_PERCENTUAL", w).alias("EAR_PERCENTUAL_d1"),
        previous("FC_MEDIO_PCT", w).alias("FC_MEDIO_PCT_d1"),
        previous("IMPORT_RATIO", w).alias("IMPORT_RATIO_d1"),
        trailing_full(F.avg, "IMPORT_RATIO", w, 7).alias("IMPORT_RATIO_mean_7d"),
        trailing_full(F.max, "IMPORT_RATIO", w, 7).alias("IMPORT_RATIO_max_7d"),
        previous("_temp", w).alias("TEMP_MEDIA_C_d1"),
        trailing_full(F.avg, "_temp", w, 7).alias("TEMP_MEDIA_C_7d"),
        previous("_tmax", w).alias("TEMP_MAX_C_d1"),
        trailing_full(F.avg, "_tmax", w, 7).alias("TEMP_MAX_C_7d"),
        previous("_tamp", w).alias("TEMP_AMPLITUDE_C_d1"),
        trailing_full(F.avg, "_tamp", w, 7).alias("TEMP_AMPLITUDE_C_7d"),
        trailing_full(F.sum, "precipitacao_mm_sum", w, 7).alias("PRECIP_SOMA_7d"),
        trailing_full(F.sum, "precipitacao_mm_sum", w, 30).alias("PRECIP_SOMA_30d"),
        trailing_full(F.avg, "umidade_relativa_mean", w, 7).alias("UMID_MEDIA_7d"),
        trailing_full(F.avg, "vento_velocidade_ms_mean", w, 7).alias("VENTO_MEDIA_7d"),
        F.month("DATA_REFERENCIA").alias("MES"),
        F.weekday("DATA_REFERENCIA").alias("DOW"),
    )
    rolling = []
    for y in ["IMPORT_RATIO_d1", "INTERCAMBIO_MW_MEDIO_DIA_d1", "CARGA_MWH_DIA_d1", "EAR_PERCENTUAL_d1"]:
        mean, std = rolling_stats(y, w, 14, 5)
        rolling += [mean.alias(f"{y}_mean_14d"), std.alias(f"{y}_std_14d")]
    featured = lagged.select(
        "*",
        *rolling,
        (F.col("DOW") >= 5).cast("int").alias("E_FINALDESEMANA"),
        water_stress("EAR_PERCENTUAL_d1", "IMPORT_RATIO_d1").alias("STRESS_HIDRICO"),
    )
    flagged = flag_holidays(featured, holidays, "DATA_REFERENCIA", w)
    return flagged.select(*FEATURE_COLUMNS, POS)


def build_features(extract: DataFrame, pooled: DataFrame, holidays: DataFrame | None) -> DataFrame:
    """Daily features (lags, full trailing windows, rolling stats, import ratio, water stress,
    calendar and holiday flags); rows with any missing value are dropped."""
    return feature_frame(extract, pooled, holidays).dropna(how="any")


def quantile_labels(features: DataFrame, cuts: Sequence[float] = (0.2, 0.5)) -> DataFrame:
    """Relabel rows from exact quantiles of their own interchange: <= p20 Alto, <= p50 Medio, else Baixo.

    The quantiles are taken over all rows given, as one short daily series.
    """
    x = F.col("INTERCAMBIO_MW_MEDIO_DIA")
    q = quantiles(x, cuts).over(Window.partitionBy())
    labelled = features.withColumn("_q", q)
    label = F.when(x <= F.col("_q")[0], "Alto").when(x <= F.col("_q")[1], "Medio").otherwise("Baixo")
    return labelled.withColumn("NIVEL_RISCO_CATEGORIA2", label).drop("_q")


def label_shares(labelled: DataFrame) -> DataFrame:
    """Relative frequency of each training label."""
    counts = labelled.select(F.col("NIVEL_RISCO_CATEGORIA2").alias("label"))
    return shares(counts, "label")


def feature_matrix(labelled: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The 34 ordered model features as doubles and the encoded label (Baixo 0, Medio 1, Alto 2).

    Adds the cyclical month and weekday terms; any missing value is filled
    from the previous row, then leading gaps from the next row.
    """
    ms, mc = cyclical("MES", 12, 1)
    ds, dc = cyclical("DOW", 7, 0)
    df = labelled.select("*", ms.alias("MES_sin"), mc.alias("MES_cos"), ds.alias("DOW_sin"), dc.alias("DOW_cos"))
    present = [f for f in FEATURES if f in df.columns]
    w_fwd = Window.orderBy(POS)
    w_bwd = Window.orderBy(F.col(POS).desc())
    filled = df.select(
        *[c for c in df.columns if c not in present],
        *[forward_fill(F.col(f).cast("double"), w_fwd).alias(f) for f in present],
    )
    filled = filled.select(
        *[c for c in filled.columns if c not in present],
        *[F.coalesce(F.col(f), forward_fill(f, w_bwd)).alias(f) for f in present],
    )
    return filled.select(
        "DATA_REFERENCIA",
        encode_label("NIVEL_RISCO_CATEGORIA2").alias("label"),
        *present,
        *keep,
        POS,
    )


def align_features(df: DataFrame, manifest: Sequence[str] = FEATURES, day: str | None = "DATA_REFERENCIA") -> DataFrame:
    """Conform a frame to the manifest: absent features are 0.0, unusable values 0.0, extras dropped."""
    cols = [to_double_or_zero(F.col(f)).alias(f) if f in df.columns else F.lit(0.0).alias(f) for f in manifest]
    return df.select(*([day] if day else []), *cols)


def hold_out_split(matrix: DataFrame, days: Sequence[str] = HOLDOUT_DAYS) -> DataFrame:
    """Role of each row: 'holdout' on the demonstration days, else 'train'."""
    is_holdout = F.col("DATA_REFERENCIA").isin(*[_date(d) for d in days])
    return matrix.select(
        F.col("DATA_REFERENCIA").alias("data_referencia"),
        F.when(is_holdout, "holdout").otherwise("train").alias("role"),
    )


def training_set(matrix: DataFrame, days: Sequence[str] = HOLDOUT_DAYS) -> DataFrame:
    """Feature vectors and labels without the holdout days, with a gap-free time index."""
    kept = matrix.filter(~F.col("DATA_REFERENCIA").isin(*[_date(d) for d in days]))
    order = Window.orderBy("DATA_REFERENCIA", POS)
    return kept.select(
        F.col("DATA_REFERENCIA").alias("data_referencia"),
        "label",
        F.array(*[F.col(f) for f in FEATURES]).alias("features"),
        (F.row_number().over(order) - 1).cast("long").alias("time_index"),
    )


def latest_days_context(matrix: DataFrame, n: int = 1000) -> DataFrame:
    """The latest ``n`` feature rows by day (ties by label, then the features)."""
    keys = ["DATA_REFERENCIA", "label", *FEATURES]
    return matrix.orderBy(*[F.col(k).desc_nulls_last() for k in keys]).limit(n).select("DATA_REFERENCIA", *FEATURES)


def date_column(df: DataFrame) -> str:
    """The first column named DATA_REFERENCIA, DATA or DATE, in any case."""
    for c in df.columns:
        if c.upper() in ("DATA_REFERENCIA", "DATA", "DATE"):
            return c
    raise ValueError("no date column (DATA_REFERENCIA, DATA or DATE)")


def latest_day_per_region(df: DataFrame, month: int = 8, region: str = "NOM_SUBSISTEMA") -> DataFrame:
    """Each region's target day: its latest day in ``month`` (any year), else its latest day."""
    day = F.col(date_column(df))
    picked = df.groupBy(region).agg(
        F.coalesce(F.max(F.when(F.month(day) == month, day)), F.max(day)).alias("DATA_REFERENCIA")
    )
    return picked.select(region, "DATA_REFERENCIA")


__all__ = [
    "FEATURES", "HOLDOUT_DAYS", "training_extract", "earliest_days", "pooled_weather", "holiday_flags",
    "feature_frame", "build_features", "quantile_labels", "label_shares", "feature_matrix", "align_features",
    "hold_out_split", "training_set", "latest_days_context", "latest_day_per_region", "date_column",
]
