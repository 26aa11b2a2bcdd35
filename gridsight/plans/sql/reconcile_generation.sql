-- Daily generation per region and source: the grid balance against the sum of the plants' readings.
WITH grid AS (
    SELECT CAST(din_instante AS DATE) AS data_referencia, trim(id_subsistema) AS id_subsistema, 'thermal' AS source,
           din_instante, CASE WHEN regexp_matches(replace(val_gertermica, ',', '.'), '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(replace(val_gertermica, ',', '.')) AS DOUBLE) END AS mwh
    FROM (SELECT DISTINCT * EXCLUDE (ano_referencia) FROM energy_balance WHERE coalesce(trim(id_subsistema), '') <> '' AND din_instante IS NOT NULL) WHERE coalesce(trim(id_subsistema), '') <> ''
    UNION ALL
    SELECT CAST(din_instante AS DATE) AS data_referencia, trim(id_subsistema) AS id_subsistema, 'wind' AS source,
           din_instante, CASE WHEN regexp_matches(replace(val_gereolica, ',', '.'), '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(replace(val_gereolica, ',', '.')) AS DOUBLE) END AS mwh
    FROM (SELECT DISTINCT * EXCLUDE (ano_referencia) FROM energy_balance WHERE coalesce(trim(id_subsistema), '') <> '' AND din_instante IS NOT NULL) WHERE coalesce(trim(id_subsistema), '') <> ''
    UNION ALL
    SELECT CAST(din_instante AS DATE) AS data_referencia, trim(id_subsistema) AS id_subsistema, 'solar' AS source,
           din_instante, CASE WHEN regexp_matches(replace(val_gersolar, ',', '.'), '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(replace(val_gersolar, ',', '.')) AS DOUBLE) END AS mwh
    FROM (SELECT DISTINCT * EXCLUDE (ano_referencia) FROM energy_balance WHERE coalesce(trim(id_subsistema), '') <> '' AND din_instante IS NOT NULL) WHERE coalesce(trim(id_subsistema), '') <> ''
), plants AS (
    SELECT CAST(din_instante AS DATE) AS data_referencia, trim(id_subsistema) AS id_subsistema, 'thermal' AS source,
           din_instante, CASE WHEN regexp_matches(replace(val_verifgeracao, ',', '.'), '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(replace(val_verifgeracao, ',', '.')) AS DOUBLE) END AS mwh
    FROM (SELECT DISTINCT * EXCLUDE (ano_dados, mes_dados) FROM thermal_dispatch WHERE din_instante IS NOT NULL AND coalesce(trim(nom_usina), '') <> '' AND coalesce(trim(nom_subsistema), '') <> '') WHERE coalesce(trim(id_subsistema), '') <> ''
    UNION ALL
    SELECT CAST(din_instante AS DATE) AS data_referencia, trim(id_subsistema) AS id_subsistema, 'wind' AS source,
           din_instante, CASE WHEN regexp_matches(replace(val_geracaoverificada, ',', '.'), '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(replace(val_geracaoverificada, ',', '.')) AS DOUBLE) END AS mwh
    FROM (SELECT DISTINCT * EXCLUDE (ano_dados, mes_dados) FROM capacity_factor WHERE din_instante IS NOT NULL AND coalesce(trim(nom_usina_conjunto), '') <> '' AND coalesce(trim(nom_subsistema), '') <> '') WHERE coalesce(trim(id_subsistema), '') <> '' AND upper(trim(nom_tipousina)) LIKE 'EOLI%'
    UNION ALL
    SELECT CAST(din_instante AS DATE) AS data_referencia, trim(id_subsistema) AS id_subsistema, 'solar' AS source,
           din_instante, CASE WHEN regexp_matches(replace(val_geracaoverificada, ',', '.'), '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(replace(val_geracaoverificada, ',', '.')) AS DOUBLE) END AS mwh
    FROM (SELECT DISTINCT * EXCLUDE (ano_dados, mes_dados) FROM capacity_factor WHERE din_instante IS NOT NULL AND coalesce(trim(nom_usina_conjunto), '') <> '' AND coalesce(trim(nom_subsistema), '') <> '') WHERE coalesce(trim(id_subsistema), '') <> '' AND upper(trim(nom_tipousina)) LIKE 'FOTO%'
), grid_days AS (
    SELECT data_referencia, id_subsistema, source, coalesce(sum(mwh), 0) AS mwh, count(DISTINCT din_instante) AS hours
    FROM grid GROUP BY ALL
), plant_days AS (
    SELECT data_referencia, id_subsistema, source, coalesce(sum(mwh), 0) AS mwh, count(DISTINCT din_instante) AS hours
    FROM plants GROUP BY ALL
)
SELECT data_referencia, id_subsistema, source, g.mwh AS balance_mwh, p.mwh AS plants_mwh,
       g.mwh - p.mwh AS difference_mwh, coalesce(g.hours, 0) AS balance_hours, coalesce(p.hours, 0) AS plants_hours
FROM grid_days g FULL JOIN plant_days p USING (data_referencia, id_subsistema, source)
