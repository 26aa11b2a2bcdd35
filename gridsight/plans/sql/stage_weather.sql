-- Hourly station weather with a parsed day; a zero reading means missing.
SELECT regiao, uf, estacao,
       CASE WHEN regexp_matches(data, '^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$')
            THEN TRY_CAST(TRY_STRPTIME(data, '%Y/%m/%d') AS DATE) END AS data_medicao,
       hora_utc,
       NULLIF(precipitacao_total, 0) AS precipitacao_mm,
       NULLIF(pressao_nivel_estacao, 0) AS pressao_atmosferica_mb,
       NULLIF(pressao_max_ant, 0) AS pressao_atmosferica_max_mb,
       NULLIF(pressao_min_ant, 0) AS pressao_atmosferica_min_mb,
       NULLIF(radiacao_global, 0) AS radiacao_global_kj_m2,
       NULLIF(temp_ar_bulbo_seco, 0) AS temperatura_ar_c,
       NULLIF(temp_ponto_orvalho, 0) AS temperatura_ponto_orvalho_c,
       NULLIF(temp_max_ant, 0) AS temperatura_maxima_c,
       NULLIF(temp_min_ant, 0) AS temperatura_minima_c,
       NULLIF(temp_orvalho_max_ant, 0) AS temperatura_orvalho_max_c,
       NULLIF(temp_orvalho_min_ant, 0) AS temperatura_orvalho_min_c,
       NULLIF(umidade_max_ant, 0) AS umidade_relativa_max_pct,
       NULLIF(umidade_min_ant, 0) AS umidade_relativa_min_pct,
       NULLIF(umidade_relativa, 0) AS umidade_relativa_pct,
       NULLIF(vento_direcao, 0) AS vento_direcao_graus,
       NULLIF(vento_rajada_max, 0) AS vento_rajada_max_ms,
       NULLIF(vento_velocidade, 0) AS vento_velocidade_ms
FROM station_weather
WHERE data IS NOT NULL AND estacao IS NOT NULL
