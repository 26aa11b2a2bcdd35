-- Per feed: rows read, rejected for a missing required field, removed as repeats, and kept.
WITH counts AS (
    SELECT 'energy_balance' AS table_name, (SELECT count(*) FROM energy_balance) AS rows_read,
           (SELECT count(*) FROM energy_balance WHERE coalesce(trim(id_subsistema), '') <> '' AND din_instante IS NOT NULL) AS usable,
           (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (ano_referencia) FROM energy_balance WHERE coalesce(trim(id_subsistema), '') <> '' AND din_instante IS NOT NULL)) AS rows_kept
    UNION ALL
    SELECT 'stored_energy' AS table_name, (SELECT count(*) FROM stored_energy) AS rows_read,
           (SELECT count(*) FROM stored_energy WHERE coalesce(trim(id_subsistema), '') <> '' AND ear_data IS NOT NULL) AS usable,
           (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (ano_referencia) FROM stored_energy WHERE coalesce(trim(id_subsistema), '') <> '' AND ear_data IS NOT NULL)) AS rows_kept
    UNION ALL
    SELECT 'natural_inflow' AS table_name, (SELECT count(*) FROM natural_inflow) AS rows_read,
           (SELECT count(*) FROM natural_inflow WHERE coalesce(trim(id_subsistema), '') <> '' AND ena_data IS NOT NULL) AS usable,
           (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (ano_referencia) FROM natural_inflow WHERE coalesce(trim(id_subsistema), '') <> '' AND ena_data IS NOT NULL)) AS rows_kept
    UNION ALL
    SELECT 'plant_availability' AS table_name, (SELECT count(*) FROM plant_availability) AS rows_read,
           (SELECT count(*) FROM plant_availability WHERE coalesce(trim(id_ons), '') <> '' AND coalesce(trim(ceg), '') <> '' AND din_instante IS NOT NULL AND coalesce(trim(nom_usina), '') <> '') AS usable,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM plant_availability WHERE coalesce(trim(id_ons), '') <> '' AND coalesce(trim(ceg), '') <> '' AND din_instante IS NOT NULL AND coalesce(trim(nom_usina), '') <> '')) AS rows_kept
    UNION ALL
    SELECT 'station_weather' AS table_name, (SELECT count(*) FROM station_weather) AS rows_read,
           (SELECT count(*) FROM station_weather WHERE coalesce(trim(regiao), '') <> '' AND coalesce(trim(uf), '') <> '' AND coalesce(trim(estacao), '') <> '' AND coalesce(trim(hora_utc), '') <> '' AND regexp_matches(coalesce(data, ''), '^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$') AND TRY_STRPTIME(data, '%Y/%m/%d') IS NOT NULL) AS usable,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM station_weather WHERE coalesce(trim(regiao), '') <> '' AND coalesce(trim(uf), '') <> '' AND coalesce(trim(estacao), '') <> '' AND coalesce(trim(hora_utc), '') <> '' AND regexp_matches(coalesce(data, ''), '^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$') AND TRY_STRPTIME(data, '%Y/%m/%d') IS NOT NULL)) AS rows_kept
    UNION ALL
    SELECT 'thermal_dispatch' AS table_name, (SELECT count(*) FROM thermal_dispatch) AS rows_read,
           (SELECT count(*) FROM thermal_dispatch WHERE din_instante IS NOT NULL AND coalesce(trim(nom_usina), '') <> '' AND coalesce(trim(nom_subsistema), '') <> '') AS usable,
           (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (ano_dados, mes_dados) FROM thermal_dispatch WHERE din_instante IS NOT NULL AND coalesce(trim(nom_usina), '') <> '' AND coalesce(trim(nom_subsistema), '') <> '')) AS rows_kept
    UNION ALL
    SELECT 'capacity_factor' AS table_name, (SELECT count(*) FROM capacity_factor) AS rows_read,
           (SELECT count(*) FROM capacity_factor WHERE din_instante IS NOT NULL AND coalesce(trim(nom_usina_conjunto), '') <> '' AND coalesce(trim(nom_subsistema), '') <> '') AS usable,
           (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (ano_dados, mes_dados) FROM capacity_factor WHERE din_instante IS NOT NULL AND coalesce(trim(nom_usina_conjunto), '') <> '' AND coalesce(trim(nom_subsistema), '') <> '')) AS rows_kept
    UNION ALL
    SELECT 'solar_curtailment' AS table_name, (SELECT count(*) FROM solar_curtailment) AS rows_read,
           (SELECT count(*) FROM solar_curtailment WHERE din_instante IS NOT NULL AND coalesce(trim(nom_usina), '') <> '' AND coalesce(trim(nom_subsistema), '') <> '') AS usable,
           (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (ano_dados, mes_dados) FROM solar_curtailment WHERE din_instante IS NOT NULL AND coalesce(trim(nom_usina), '') <> '' AND coalesce(trim(nom_subsistema), '') <> '')) AS rows_kept
)
SELECT table_name, rows_read, rows_read - usable AS rows_rejected, usable - rows_kept AS repeats_removed, rows_kept
FROM counts
