-- Unweighted mean over stations of daily mean temperature and rain, one row per day.
WITH station_days AS (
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
)
SELECT data_referencia, temperatura_media_dia_c, precipitacao_total_dia_mm, CAST(stations AS BIGINT) AS stations FROM national
