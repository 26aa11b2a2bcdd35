-- Hourly capacity-factor readings: cleaned text, fixed-point generation and factor.
SELECT NULLIF(trim(id_subsistema), '') AS id_subsistema,
       upper(NULLIF(trim(nom_subsistema), '')) AS nom_subsistema,
       NULLIF(trim(id_estado), '') AS id_estado,
       upper(NULLIF(trim(nom_estado), '')) AS nom_estado,
       NULLIF(trim(cod_pontoconexao), '') AS cod_pontoconexao,
       upper(NULLIF(trim(nom_pontoconexao), '')) AS nom_pontoconexao,
       upper(NULLIF(trim(nom_localizacao), '')) AS nom_localizacao,
       NULLIF(val_latitudesecoletora, 0) AS val_latitudesecoletora,
       NULLIF(val_longitudesecoletora, 0) AS val_longitudesecoletora,
       NULLIF(val_latitudepontoconexao, 0) AS val_latitudepontoconexao,
       NULLIF(val_longitudepontoconexao, 0) AS val_longitudepontoconexao,
       upper(NULLIF(trim(nom_modalidadeoperacao), '')) AS nom_modalidadeoperacao,
       upper(NULLIF(trim(nom_tipousina), '')) AS nom_tipousina,
       upper(NULLIF(trim(nom_usina_conjunto), '')) AS nom_usina_conjunto,
       NULLIF(trim(id_ons), '') AS id_ons,
       upper(NULLIF(trim(ceg), '')) AS ceg,
       din_instante,
       CAST(din_instante AS DATE) AS data_operacao,
       CASE WHEN trim(val_geracaoprogramada) IN ('', 'NULL', 'N/A', '-') THEN NULL
            WHEN regexp_matches(replace(trim(val_geracaoprogramada), ',', '.'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
            THEN TRY_CAST(replace(trim(val_geracaoprogramada), ',', '.') AS DECIMAL(15,3)) END AS val_geracaoprogramada,
       CASE WHEN trim(val_geracaoverificada) IN ('', 'NULL', 'N/A', '-') THEN NULL
            WHEN regexp_matches(replace(trim(val_geracaoverificada), ',', '.'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
            THEN TRY_CAST(replace(trim(val_geracaoverificada), ',', '.') AS DECIMAL(15,3)) END AS val_geracaoverificada,
       CASE WHEN val_capacidadeinstalada > 0 THEN val_capacidadeinstalada END AS val_capacidadeinstalada,
       CASE WHEN trim(val_fatorcapacidade) IN ('', 'NULL', 'N/A', '-') THEN NULL
            WHEN regexp_matches(replace(trim(val_fatorcapacidade), ',', '.'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
            THEN TRY_CAST(replace(trim(val_fatorcapacidade), ',', '.') AS DECIMAL(8,4)) END AS val_fatorcapacidade,
       ano_dados, mes_dados
FROM capacity_factor
WHERE din_instante IS NOT NULL
  AND nom_usina_conjunto IS NOT NULL AND trim(nom_usina_conjunto) <> ''
  AND nom_subsistema IS NOT NULL AND trim(nom_subsistema) <> ''
