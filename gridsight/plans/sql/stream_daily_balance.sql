-- Daily regional balance from hourly rows (the incrementally maintained fact, without audit columns).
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
SELECT md5(CAST(data_referencia AS VARCHAR) || '|' || id_subsistema) AS sk_fato_balanco,
       data_referencia, id_subsistema, nom_subsistema,
       ger_hidraulica_mwh_dia, ger_termica_mwh_dia, ger_eolica_mwh_dia, ger_solar_mwh_dia, carga_mwh_dia,
       intercambio_mw_medio_dia, total AS total_geracao_mwh_dia, total - carga_mwh_dia AS deficit_superavit_mwh_dia,
       CASE WHEN total > 0 THEN CAST(round(CAST(CAST((ger_hidraulica_mwh_dia / total * 100) AS VARCHAR) AS DECIMAL(38,17)), 2) AS DOUBLE) ELSE 0.0 END AS pct_ger_hidraulica,
       CASE WHEN total > 0 THEN CAST(round(CAST(CAST((ger_termica_mwh_dia / total * 100) AS VARCHAR) AS DECIMAL(38,17)), 2) AS DOUBLE) ELSE 0.0 END AS pct_ger_termica,
       CASE WHEN total > 0 THEN CAST(round(CAST(CAST((ger_eolica_mwh_dia / total * 100) AS VARCHAR) AS DECIMAL(38,17)), 2) AS DOUBLE) ELSE 0.0 END AS pct_ger_eolica,
       CASE WHEN total > 0 THEN CAST(round(CAST(CAST((ger_solar_mwh_dia / total * 100) AS VARCHAR) AS DECIMAL(38,17)), 2) AS DOUBLE) ELSE 0.0 END AS pct_ger_solar,
       CAST(num_registros_horarios AS BIGINT) AS num_registros_horarios,
       CASE WHEN num_registros_horarios = 24 THEN 'COMPLETO' WHEN num_registros_horarios >= 20 THEN 'QUASE_COMPLETO'
            ELSE 'INCOMPLETO' END AS status_qualidade_dados
FROM (SELECT *, ger_hidraulica_mwh_dia + ger_termica_mwh_dia + ger_eolica_mwh_dia + ger_solar_mwh_dia AS total FROM balance)
