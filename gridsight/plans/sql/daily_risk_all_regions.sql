-- Daily deficit-risk labels for every region; quantiles, ranks and lags within each region.
WITH balance AS (
    SELECT CAST(din_instante AS DATE) AS data_referencia, id_subsistema, nom_subsistema,
           sum(COALESCE(CASE WHEN regexp_matches(replace(val_gerhidraulica, ',', '.'), '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(replace(val_gerhidraulica, ',', '.')) AS DOUBLE) END, 0.0)) AS ger_hidraulica_mwh_dia,
           sum(COALESCE(CASE WHEN regexp_matches(replace(val_gertermica, ',', '.'), '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(replace(val_gertermica, ',', '.')) AS DOUBLE) END, 0.0)) AS ger_termica_mwh_dia,
           sum(COALESCE(CASE WHEN regexp_matches(replace(val_gereolica, ',', '.'), '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(replace(val_gereolica, ',', '.')) AS DOUBLE) END, 0.0)) AS ger_eolica_mwh_dia,
           sum(COALESCE(CASE WHEN regexp_matches(replace(val_gersolar, ',', '.'), '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(replace(val_gersolar, ',', '.')) AS DOUBLE) END, 0.0)) AS ger_solar_mwh_dia,
           sum(COALESCE(CASE WHEN regexp_matches(replace(val_carga, ',', '.'), '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(replace(val_carga, ',', '.')) AS DOUBLE) END, 0.0)) AS carga_mwh_dia,
           avg(COALESCE(CASE WHEN regexp_matches(replace(val_intercambio, ',', '.'), '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(replace(val_intercambio, ',', '.')) AS DOUBLE) END, 0.0)) AS intercambio_mw_medio_dia
    FROM energy_balance
    WHERE din_instante IS NOT NULL AND id_subsistema IS NOT NULL
    GROUP BY ALL
), storage AS (
    SELECT ear_data AS data_referencia, id_subsistema, COALESCE(CASE WHEN regexp_matches(replace(ear_verif_subsistema_percentual, ',', '.'), '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(replace(ear_verif_subsistema_percentual, ',', '.')) AS DOUBLE) END, 0.0) AS ear_percentual
    FROM stored_energy WHERE ear_data IS NOT NULL AND id_subsistema IS NOT NULL
), inflow AS (
    SELECT ena_data AS data_referencia, id_subsistema, COALESCE(CASE WHEN regexp_matches(replace(ena_bruta_regiao_percentualmlt, ',', '.'), '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(replace(ena_bruta_regiao_percentualmlt, ',', '.')) AS DOUBLE) END, 0.0) AS ena_bruta_percentual_mlt
    FROM natural_inflow WHERE ena_data IS NOT NULL AND id_subsistema IS NOT NULL
), reservoir AS (
    SELECT coalesce(s.data_referencia, i.data_referencia) AS data_referencia,
           coalesce(s.id_subsistema, i.id_subsistema) AS id_subsistema, s.ear_percentual, i.ena_bruta_percentual_mlt
    FROM storage s FULL OUTER JOIN inflow i
      ON s.data_referencia = i.data_referencia AND s.id_subsistema = i.id_subsistema
), availability AS (
    SELECT CAST(din_instante AS DATE) AS data_referencia, id_subsistema, sum(COALESCE(CASE WHEN regexp_matches(replace(val_dispsincronizada, ',', '.'), '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(replace(val_dispsincronizada, ',', '.')) AS DOUBLE) END, 0.0)) AS disp_sincronizada_mw
    FROM plant_availability
    WHERE din_instante IS NOT NULL AND id_subsistema IS NOT NULL AND nom_tipocombustivel IS NOT NULL
    GROUP BY ALL
), station_days AS (
    SELECT data_medicao AS data_referencia, regiao, uf, estacao,
           avg(NULLIF(temp_ar_bulbo_seco, 0)) AS temperatura_media_dia_c,
           sum(coalesce(NULLIF(precipitacao_total, 0), 0)) AS precipitacao_total_dia_mm
    FROM (SELECT *, CASE WHEN regexp_matches(data, '^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$') THEN TRY_CAST(TRY_STRPTIME(data, '%Y/%m/%d') AS DATE) END AS data_medicao FROM station_weather WHERE data IS NOT NULL AND estacao IS NOT NULL)
    WHERE data_medicao IS NOT NULL
    GROUP BY ALL
), national AS (
    SELECT data_referencia, avg(temperatura_media_dia_c) AS temperatura_media_dia_c,
           avg(precipitacao_total_dia_mm) AS precipitacao_total_dia_mm, count(*) AS stations
    FROM station_days GROUP BY data_referencia
), joined AS (
    SELECT b.*, r.ear_percentual, r.ena_bruta_percentual_mlt, a.disp_sincronizada_mw,
           w.temperatura_media_dia_c, w.precipitacao_total_dia_mm
    FROM balance b
    LEFT JOIN reservoir r ON b.data_referencia = r.data_referencia AND b.id_subsistema = r.id_subsistema
    LEFT JOIN availability a ON b.data_referencia = a.data_referencia AND b.id_subsistema = a.id_subsistema
    LEFT JOIN national w ON b.data_referencia = w.data_referencia
), q AS (
    SELECT id_subsistema, quantile_cont(intercambio_mw_medio_dia, 0.2) AS p20,
           quantile_cont(intercambio_mw_medio_dia, 0.5) AS p50, quantile_cont(intercambio_mw_medio_dia, 0.9) AS p90
    FROM joined GROUP BY id_subsistema
)
SELECT md5(CAST(j.data_referencia AS VARCHAR) || '|' || j.id_subsistema) AS sk_fato_risco,
       j.data_referencia, j.id_subsistema, j.nom_subsistema,
       CASE WHEN intercambio_mw_medio_dia <= p20 THEN 'Alto' WHEN intercambio_mw_medio_dia <= p50 THEN 'Medio'
            ELSE 'Baixo' END AS nivel_risco_categoria,
       CAST(CASE WHEN intercambio_mw_medio_dia <= p20 THEN 100 WHEN intercambio_mw_medio_dia <= p50 THEN 50
            ELSE 20 END AS INTEGER) AS score_risco_numerico,
       percent_rank() OVER (PARTITION BY j.id_subsistema ORDER BY intercambio_mw_medio_dia) * 100 AS intercambio_percentil_atual,
       intercambio_mw_medio_dia, p20 AS limite_risco_alto, p50 AS limite_risco_baixo,
       ger_hidraulica_mwh_dia, ger_termica_mwh_dia, ger_eolica_mwh_dia, ger_solar_mwh_dia, carga_mwh_dia,
       ear_percentual, ena_bruta_percentual_mlt, disp_sincronizada_mw, temperatura_media_dia_c, precipitacao_total_dia_mm,
       lag(carga_mwh_dia) OVER w AS carga_d_menos_1,
       lag(ear_percentual) OVER w AS ear_d_menos_1,
       lag(ena_bruta_percentual_mlt) OVER w AS ena_d_menos_1,
       lag(disp_sincronizada_mw) OVER w AS disp_d_menos_1,
       avg(temperatura_media_dia_c) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS temp_media_max_7d,
       sum(precipitacao_total_dia_mm) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS precip_soma_7d,
       intercambio_mw_medio_dia >= p90 AS flag_importacao_critica
FROM joined j JOIN q ON j.id_subsistema = q.id_subsistema
WINDOW w AS (PARTITION BY j.id_subsistema ORDER BY j.data_referencia, nom_subsistema NULLS FIRST, ear_percentual NULLS FIRST, ena_bruta_percentual_mlt NULLS FIRST, disp_sincronizada_mw NULLS FIRST, carga_mwh_dia NULLS FIRST, intercambio_mw_medio_dia NULLS FIRST)
