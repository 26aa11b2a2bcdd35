-- Daily solar curtailment per plant in region SE: amounts, severity and dominant cause.
WITH staged AS (
    SELECT CAST(din_instante AS DATE) AS data_operacao,
           NULLIF(trim(id_subsistema), '') AS id_subsistema,
           upper(NULLIF(trim(nom_subsistema), '')) AS nome_subsistema,
           NULLIF(trim(id_estado), '') AS id_estado,
           upper(NULLIF(trim(nom_estado), '')) AS nome_estado,
           upper(NULLIF(trim(nom_usina), '')) AS nome_usina,
           upper(NULLIF(trim(ceg), '')) AS ceg,
           NULLIF(trim(id_ons), '') AS id_ons,
           ano_dados, mes_dados,
           CASE WHEN val_geracao < 0 THEN NULL ELSE val_geracao END AS g,
           CASE WHEN val_geracaolimitada < 0 THEN NULL ELSE val_geracaolimitada END AS l,
           CASE WHEN val_disponibilidade < 0 THEN NULL ELSE val_disponibilidade END AS a,
           NULLIF(trim(cod_razaorestricao), '') AS reason,
           NULLIF(trim(cod_origemrestricao), '') AS origin,
           CASE WHEN val_geracao > 0 AND val_geracaolimitada > 0 THEN val_geracao - val_geracaolimitada END AS applied,
           CASE WHEN val_geracao > 0 AND val_disponibilidade > 0 THEN CAST(round(CAST(CAST((val_geracao / val_disponibilidade * 100) AS VARCHAR) AS DECIMAL(38,17)), 2) AS DOUBLE) END AS use_pct,
           CASE WHEN val_geracaolimitada > 0 AND val_geracao > val_geracaolimitada THEN 'RESTRINGIDA'
                WHEN val_geracaolimitada > 0 AND val_geracao <= val_geracaolimitada THEN 'NORMAL'
                ELSE 'SEM_LIMITE' END AS status
    FROM solar_curtailment
    WHERE din_instante IS NOT NULL
      AND nom_usina IS NOT NULL AND trim(nom_usina) <> ''
      AND nom_subsistema IS NOT NULL AND trim(nom_subsistema) <> ''
), rows AS (
    SELECT * FROM staged WHERE id_subsistema = 'SE' AND (g IS NOT NULL OR l IS NOT NULL OR a IS NOT NULL)
), reasons AS (
    SELECT data_operacao, id_subsistema, nome_subsistema, id_estado, nome_estado, nome_usina, ceg, id_ons, ano_dados, mes_dados, reason,
           row_number() OVER (PARTITION BY data_operacao, id_subsistema, nome_subsistema, id_estado, nome_estado, nome_usina, ceg, id_ons, ano_dados, mes_dados ORDER BY n DESC, reason) AS k
    FROM (SELECT data_operacao, id_subsistema, nome_subsistema, id_estado, nome_estado, nome_usina, ceg, id_ons, ano_dados, mes_dados, reason, count(*) AS n FROM rows WHERE reason IS NOT NULL GROUP BY ALL)
), origins AS (
    SELECT data_operacao, id_subsistema, nome_subsistema, id_estado, nome_estado, nome_usina, ceg, id_ons, ano_dados, mes_dados, origin,
           row_number() OVER (PARTITION BY data_operacao, id_subsistema, nome_subsistema, id_estado, nome_estado, nome_usina, ceg, id_ons, ano_dados, mes_dados ORDER BY n DESC, origin) AS k
    FROM (SELECT data_operacao, id_subsistema, nome_subsistema, id_estado, nome_estado, nome_usina, ceg, id_ons, ano_dados, mes_dados, origin, count(*) AS n FROM rows WHERE origin IS NOT NULL GROUP BY ALL)
), daily AS (
    SELECT data_operacao, id_subsistema, nome_subsistema, id_estado, nome_estado, nome_usina, ceg, id_ons, ano_dados,
           mes_dados,
           avg(coalesce(g, 0)) AS gmean, max(coalesce(g, 0)) AS gmax, min(coalesce(g, 0)) AS gmin,
           sum(coalesce(g, 0)) AS gsum, avg(coalesce(l, 0)) AS lmean, sum(coalesce(applied, 0)) AS asum,
           avg(coalesce(a, 0)) AS amean, max(coalesce(a, 0)) AS amax, avg(use_pct) AS umean,
           count(*) FILTER (WHERE status = 'RESTRINGIDA') AS nres, count(*) FILTER (WHERE status = 'NORMAL') AS nnorm,
           count(*) FILTER (WHERE applied > 0) AS napp, count(*) AS n
    FROM rows GROUP BY ALL
)
SELECT d.data_operacao, d.id_subsistema, d.nome_subsistema, d.id_estado, d.nome_estado, d.nome_usina, d.ceg, d.id_ons,
       d.ano_dados, d.mes_dados,
       gmean AS geracao_media_mw, gmax AS geracao_maxima_mw, gmin AS geracao_minima_mw, gsum AS geracao_total_mwh,
       lmean AS geracao_limitada_media_mw, asum AS restricao_total_aplicada_mwh, amean AS disponibilidade_media_mw,
       amax AS disponibilidade_maxima_mw, umean AS utilizacao_disponibilidade_media_pct,
       CASE WHEN n > 0 THEN CAST(round(CAST(CAST((nres / n * 100) AS VARCHAR) AS DECIMAL(38,17)), 2) AS DOUBLE) ELSE 0.0 END AS percentual_periodos_restringidos,
       CASE WHEN amean > 0 THEN CAST(round(CAST(CAST((gmean / amean * 100) AS VARCHAR) AS DECIMAL(38,17)), 2) AS DOUBLE) END AS eficiencia_energetica_pct,
       CASE WHEN gsum > 0 THEN CAST(round(CAST(CAST((asum / gsum * 100) AS VARCHAR) AS DECIMAL(38,17)), 2) AS DOUBLE) ELSE 0.0 END AS percentual_perda_restricao,
       CASE WHEN CASE WHEN n > 0 THEN CAST(round(CAST(CAST((nres / n * 100) AS VARCHAR) AS DECIMAL(38,17)), 2) AS DOUBLE) ELSE 0.0 END >= 50 THEN 'ALTA_RESTRICAO' WHEN CASE WHEN n > 0 THEN CAST(round(CAST(CAST((nres / n * 100) AS VARCHAR) AS DECIMAL(38,17)), 2) AS DOUBLE) ELSE 0.0 END >= 20 THEN 'MEDIA_RESTRICAO'
            WHEN CASE WHEN n > 0 THEN CAST(round(CAST(CAST((nres / n * 100) AS VARCHAR) AS DECIMAL(38,17)), 2) AS DOUBLE) ELSE 0.0 END > 0 THEN 'BAIXA_RESTRICAO' ELSE 'SEM_RESTRICAO' END AS severidade_restricao,
       r.reason AS codigo_razao_predominante, o.origin AS codigo_origem_predominante,
       CAST(nres AS BIGINT) AS periodos_restringidos, CAST(nnorm AS BIGINT) AS periodos_normais,
       CAST(napp AS BIGINT) AS periodos_com_restricao, CAST(n AS BIGINT) AS total_registros_dia,
       'SE' AS regiao_foco
FROM daily d
LEFT JOIN (SELECT * FROM reasons WHERE k = 1) r ON d.data_operacao IS NOT DISTINCT FROM r.data_operacao AND d.id_subsistema IS NOT DISTINCT FROM r.id_subsistema AND d.nome_subsistema IS NOT DISTINCT FROM r.nome_subsistema AND d.id_estado IS NOT DISTINCT FROM r.id_estado AND d.nome_estado IS NOT DISTINCT FROM r.nome_estado AND d.nome_usina IS NOT DISTINCT FROM r.nome_usina AND d.ceg IS NOT DISTINCT FROM r.ceg AND d.id_ons IS NOT DISTINCT FROM r.id_ons AND d.ano_dados IS NOT DISTINCT FROM r.ano_dados AND d.mes_dados IS NOT DISTINCT FROM r.mes_dados
LEFT JOIN (SELECT * FROM origins WHERE k = 1) o ON d.data_operacao IS NOT DISTINCT FROM o.data_operacao AND d.id_subsistema IS NOT DISTINCT FROM o.id_subsistema AND d.nome_subsistema IS NOT DISTINCT FROM o.nome_subsistema AND d.id_estado IS NOT DISTINCT FROM o.id_estado AND d.nome_estado IS NOT DISTINCT FROM o.nome_estado AND d.nome_usina IS NOT DISTINCT FROM o.nome_usina AND d.ceg IS NOT DISTINCT FROM o.ceg AND d.id_ons IS NOT DISTINCT FROM o.id_ons AND d.ano_dados IS NOT DISTINCT FROM o.ano_dados AND d.mes_dados IS NOT DISTINCT FROM o.mes_dados
WHERE gsum > 0 OR amean > 0
