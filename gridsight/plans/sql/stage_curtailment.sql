-- Half-hourly solar curtailment with applied restriction, use of availability and status.
SELECT NULLIF(trim(id_subsistema), '') AS id_subsistema,
       upper(NULLIF(trim(nom_subsistema), '')) AS nom_subsistema,
       NULLIF(trim(id_estado), '') AS id_estado,
       upper(NULLIF(trim(nom_estado), '')) AS nom_estado,
       upper(NULLIF(trim(nom_usina), '')) AS nom_usina,
       NULLIF(trim(id_ons), '') AS id_ons,
       upper(NULLIF(trim(ceg), '')) AS ceg,
       din_instante,
       CAST(din_instante AS DATE) AS data_operacao,
       CAST(hour(din_instante) AS INTEGER) AS hora_operacao,
       CASE WHEN val_geracao < 0 THEN NULL ELSE val_geracao END AS val_geracao,
       CASE WHEN val_geracaolimitada < 0 THEN NULL ELSE val_geracaolimitada END AS val_geracaolimitada,
       CASE WHEN val_disponibilidade < 0 THEN NULL ELSE val_disponibilidade END AS val_disponibilidade,
       CASE WHEN val_geracaoreferencia < 0 THEN NULL ELSE val_geracaoreferencia END AS val_geracaoreferencia,
       CASE WHEN val_geracaoreferenciafinal < 0 THEN NULL ELSE val_geracaoreferenciafinal END AS val_geracaoreferenciafinal,
       NULLIF(trim(cod_razaorestricao), '') AS cod_razaorestricao,
       NULLIF(trim(cod_origemrestricao), '') AS cod_origemrestricao,
       CASE WHEN val_geracao > 0 AND val_geracaolimitada > 0 THEN val_geracao - val_geracaolimitada END AS restricao_aplicada_mw,
       CASE WHEN val_geracao > 0 AND val_disponibilidade > 0 THEN CAST(round(CAST(CAST((val_geracao / val_disponibilidade * 100) AS VARCHAR) AS DECIMAL(38,17)), 2) AS DOUBLE) END AS utilizacao_disponibilidade_pct,
       CASE WHEN val_geracaolimitada > 0 AND val_geracao > val_geracaolimitada THEN 'RESTRINGIDA'
            WHEN val_geracaolimitada > 0 AND val_geracao <= val_geracaolimitada THEN 'NORMAL'
            ELSE 'SEM_LIMITE' END AS status_restricao,
       ano_dados, mes_dados
FROM solar_curtailment
WHERE din_instante IS NOT NULL
  AND nom_usina IS NOT NULL AND trim(nom_usina) <> ''
  AND nom_subsistema IS NOT NULL AND trim(nom_subsistema) <> ''
