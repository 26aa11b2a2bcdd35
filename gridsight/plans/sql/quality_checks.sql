-- The 33 declared data rules on the staged relations, violations per rule.
SELECT model, rule, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM (
SELECT 'stage_balance' AS model, 'not_null:id_subsistema' AS rule, count(*) FILTER (WHERE id_subsistema IS NULL) AS violations FROM energy_balance
UNION ALL
SELECT 'stage_balance' AS model, 'not_null:din_instante' AS rule, count(*) FILTER (WHERE din_instante IS NULL) AS violations FROM energy_balance
UNION ALL
SELECT 'stage_balance', 'unique:id_subsistema', (SELECT count(*) FROM (SELECT id_subsistema FROM energy_balance WHERE id_subsistema IS NOT NULL GROUP BY id_subsistema HAVING count(*) > 1))
UNION ALL
SELECT 'stage_balance', 'unique:din_instante', (SELECT count(*) FROM (SELECT din_instante FROM energy_balance WHERE din_instante IS NOT NULL GROUP BY din_instante HAVING count(*) > 1))
UNION ALL
SELECT 'stage_balance', 'val_carga >= 0', count(*) FILTER (WHERE NOT coalesce(CASE WHEN regexp_matches(replace(val_carga, ',', '.'), '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(replace(val_carga, ',', '.')) AS DOUBLE) END >= 0, true)) FROM energy_balance
UNION ALL
SELECT 'stage_balance', 'val_gersolar >= 0', count(*) FILTER (WHERE NOT coalesce(CASE WHEN regexp_matches(replace(val_gersolar, ',', '.'), '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(replace(val_gersolar, ',', '.')) AS DOUBLE) END >= 0, true)) FROM energy_balance
UNION ALL
SELECT 'stage_balance', 'val_gereolica >= 0', count(*) FILTER (WHERE NOT coalesce(CASE WHEN regexp_matches(replace(val_gereolica, ',', '.'), '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(replace(val_gereolica, ',', '.')) AS DOUBLE) END >= 0, true)) FROM energy_balance
UNION ALL
SELECT 'stage_balance', 'val_gertermica >= 0', count(*) FILTER (WHERE NOT coalesce(CASE WHEN regexp_matches(replace(val_gertermica, ',', '.'), '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(replace(val_gertermica, ',', '.')) AS DOUBLE) END >= 0, true)) FROM energy_balance
UNION ALL
SELECT 'stage_balance', 'val_gerhidraulica >= 0', count(*) FILTER (WHERE NOT coalesce(CASE WHEN regexp_matches(replace(val_gerhidraulica, ',', '.'), '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(replace(val_gerhidraulica, ',', '.')) AS DOUBLE) END >= 0, true)) FROM energy_balance
UNION ALL
SELECT 'stage_availability' AS model, 'not_null:id_ons' AS rule, count(*) FILTER (WHERE id_ons IS NULL) AS violations FROM plant_availability
UNION ALL
SELECT 'stage_availability' AS model, 'not_null:ceg' AS rule, count(*) FILTER (WHERE ceg IS NULL) AS violations FROM plant_availability
UNION ALL
SELECT 'stage_availability' AS model, 'not_null:din_instante' AS rule, count(*) FILTER (WHERE din_instante IS NULL) AS violations FROM plant_availability
UNION ALL
SELECT 'stage_availability' AS model, 'not_null:nom_usina' AS rule, count(*) FILTER (WHERE nom_usina IS NULL) AS violations FROM plant_availability
UNION ALL
SELECT 'stage_availability', 'val_potenciainstalada >= 0', count(*) FILTER (WHERE NOT coalesce(CASE WHEN regexp_matches(replace(val_potenciainstalada, ',', '.'), '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(replace(val_potenciainstalada, ',', '.')) AS DOUBLE) END >= 0, true)) FROM plant_availability
UNION ALL
SELECT 'stage_availability', 'val_dispoperacional >= 0', count(*) FILTER (WHERE NOT coalesce(CASE WHEN regexp_matches(replace(val_dispoperacional, ',', '.'), '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(replace(val_dispoperacional, ',', '.')) AS DOUBLE) END >= 0, true)) FROM plant_availability
UNION ALL
SELECT 'stage_storage' AS model, 'not_null:id_subsistema' AS rule, count(*) FILTER (WHERE id_subsistema IS NULL) AS violations FROM stored_energy
UNION ALL
SELECT 'stage_storage' AS model, 'not_null:ear_data' AS rule, count(*) FILTER (WHERE ear_data IS NULL) AS violations FROM stored_energy
UNION ALL
SELECT 'stage_storage', 'ear_verif_subsistema_mwmes >= 0', count(*) FILTER (WHERE NOT coalesce(CASE WHEN regexp_matches(replace(ear_verif_subsistema_mwmes, ',', '.'), '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(replace(ear_verif_subsistema_mwmes, ',', '.')) AS DOUBLE) END >= 0, true)) FROM stored_energy
UNION ALL
SELECT 'stage_storage', 'ear_verif_subsistema_percentual between 0 and 100', count(*) FILTER (WHERE NOT coalesce(CASE WHEN regexp_matches(replace(ear_verif_subsistema_percentual, ',', '.'), '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(replace(ear_verif_subsistema_percentual, ',', '.')) AS DOUBLE) END BETWEEN 0 AND 100, true)) FROM stored_energy
UNION ALL
SELECT 'stage_inflow' AS model, 'not_null:id_subsistema' AS rule, count(*) FILTER (WHERE id_subsistema IS NULL) AS violations FROM natural_inflow
UNION ALL
SELECT 'stage_inflow' AS model, 'not_null:ena_data' AS rule, count(*) FILTER (WHERE ena_data IS NULL) AS violations FROM natural_inflow
UNION ALL
SELECT 'stage_inflow', 'ena_bruta_regiao_mwmed >= 0', count(*) FILTER (WHERE NOT coalesce(CASE WHEN regexp_matches(replace(ena_bruta_regiao_mwmed, ',', '.'), '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(replace(ena_bruta_regiao_mwmed, ',', '.')) AS DOUBLE) END >= 0, true)) FROM natural_inflow
UNION ALL
SELECT 'stage_inflow', 'ena_armazenavel_regiao_percentualmlt between 0 and 100', count(*) FILTER (WHERE NOT coalesce(CASE WHEN regexp_matches(replace(ena_armazenavel_regiao_percentualmlt, ',', '.'), '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(replace(ena_armazenavel_regiao_percentualmlt, ',', '.')) AS DOUBLE) END BETWEEN 0 AND 100, true)) FROM natural_inflow
UNION ALL
SELECT 'stage_weather' AS model, 'not_null:regiao' AS rule, count(*) FILTER (WHERE regiao IS NULL) AS violations FROM (SELECT regiao, uf, estacao, hora_utc, CASE WHEN regexp_matches(data, '^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$') THEN TRY_CAST(TRY_STRPTIME(data, '%Y/%m/%d') AS DATE) END AS data_medicao FROM station_weather WHERE data IS NOT NULL AND estacao IS NOT NULL)
UNION ALL
SELECT 'stage_weather' AS model, 'not_null:uf' AS rule, count(*) FILTER (WHERE uf IS NULL) AS violations FROM (SELECT regiao, uf, estacao, hora_utc, CASE WHEN regexp_matches(data, '^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$') THEN TRY_CAST(TRY_STRPTIME(data, '%Y/%m/%d') AS DATE) END AS data_medicao FROM station_weather WHERE data IS NOT NULL AND estacao IS NOT NULL)
UNION ALL
SELECT 'stage_weather' AS model, 'not_null:estacao' AS rule, count(*) FILTER (WHERE estacao IS NULL) AS violations FROM (SELECT regiao, uf, estacao, hora_utc, CASE WHEN regexp_matches(data, '^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$') THEN TRY_CAST(TRY_STRPTIME(data, '%Y/%m/%d') AS DATE) END AS data_medicao FROM station_weather WHERE data IS NOT NULL AND estacao IS NOT NULL)
UNION ALL
SELECT 'stage_weather' AS model, 'not_null:data_medicao' AS rule, count(*) FILTER (WHERE data_medicao IS NULL) AS violations FROM (SELECT regiao, uf, estacao, hora_utc, CASE WHEN regexp_matches(data, '^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$') THEN TRY_CAST(TRY_STRPTIME(data, '%Y/%m/%d') AS DATE) END AS data_medicao FROM station_weather WHERE data IS NOT NULL AND estacao IS NOT NULL)
UNION ALL
SELECT 'stage_weather' AS model, 'not_null:hora_utc' AS rule, count(*) FILTER (WHERE hora_utc IS NULL) AS violations FROM (SELECT regiao, uf, estacao, hora_utc, CASE WHEN regexp_matches(data, '^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$') THEN TRY_CAST(TRY_STRPTIME(data, '%Y/%m/%d') AS DATE) END AS data_medicao FROM station_weather WHERE data IS NOT NULL AND estacao IS NOT NULL)
UNION ALL
SELECT 'stage_thermal', 'not_null:din_instante', 0 FROM (SELECT 1)
UNION ALL
SELECT 'stage_thermal', 'not_null:nom_usina', 0 FROM (SELECT 1)
UNION ALL
SELECT 'stage_thermal', 'not_null:nom_subsistema', 0 FROM (SELECT 1)
UNION ALL
SELECT 'stage_thermal', 'ano_dados in (2024, 2025)', count(*) FILTER (WHERE NOT coalesce(ano_dados IN (2024, 2025), true)) FROM (SELECT ano_dados, mes_dados FROM thermal_dispatch WHERE din_instante IS NOT NULL
      AND nom_usina IS NOT NULL AND trim(nom_usina) <> '' AND nom_subsistema IS NOT NULL AND trim(nom_subsistema) <> '')
UNION ALL
SELECT 'stage_thermal', 'mes_dados between 1 and 12', count(*) FILTER (WHERE NOT coalesce(mes_dados BETWEEN 1 AND 12, true)) FROM (SELECT ano_dados, mes_dados FROM thermal_dispatch WHERE din_instante IS NOT NULL
      AND nom_usina IS NOT NULL AND trim(nom_usina) <> '' AND nom_subsistema IS NOT NULL AND trim(nom_subsistema) <> '')
)
