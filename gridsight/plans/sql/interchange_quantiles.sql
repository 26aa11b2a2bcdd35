-- Exact linearly interpolated p20, p50, p90 of daily mean interchange per region.
WITH balance AS (
    SELECT CAST(din_instante AS DATE) AS data_referencia, id_subsistema, nom_subsistema,
           sum(COALESCE(CASE WHEN regexp_matches(replace(val_gerhidraulica, ',', '.'), '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(replace(val_gerhidraulica, ',', '.')) AS DOUBLE) END, 0.0)) AS ger_hidraulica_mwh_dia,
           sum(COALESCE(CASE WHEN regexp_matches(replace(val_gertermica, ',', '.'), '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(replace(val_gertermica, ',', '.')) AS DOUBLE) END, 0.0)) AS ger_termica_mwh_dia,
           sum(COALESCE(CASE WHEN regexp_matches(replace(val_gereolica, ',', '.'), '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(replace(val_gereolica, ',', '.')) AS DOUBLE) END, 0.0)) AS ger_eolica_mwh_dia,
           sum(COALESCE(CASE WHEN regexp_matches(replace(val_gersolar, ',', '.'), '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(replace(val_gersolar, ',', '.')) AS DOUBLE) END, 0.0)) AS ger_solar_mwh_dia,
           sum(COALESCE(CASE WHEN regexp_matches(replace(val_carga, ',', '.'), '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(replace(val_carga, ',', '.')) AS DOUBLE) END, 0.0)) AS carga_mwh_dia,
           avg(COALESCE(CASE WHEN regexp_matches(replace(val_intercambio, ',', '.'), '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(replace(val_intercambio, ',', '.')) AS DOUBLE) END, 0.0)) AS intercambio_mw_medio_dia,
           count(*) AS num_registros_horarios
    FROM energy_balance
    WHERE din_instante IS NOT NULL AND id_subsistema IS NOT NULL
    GROUP BY ALL
)
SELECT id_subsistema, count(intercambio_mw_medio_dia) AS n,
       quantile_cont(intercambio_mw_medio_dia, 0.2) AS p20,
       quantile_cont(intercambio_mw_medio_dia, 0.5) AS p50,
       quantile_cont(intercambio_mw_medio_dia, 0.9) AS p90
FROM balance GROUP BY id_subsistema
