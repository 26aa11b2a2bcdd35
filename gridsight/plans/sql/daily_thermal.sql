-- Daily out-of-merit thermal dispatch per plant, day and shard.
WITH staged AS (
    SELECT CAST(din_instante AS DATE) AS data_operacao,
           NULLIF(trim(id_subsistema), '') AS id_subsistema,
           upper(NULLIF(trim(nom_subsistema), '')) AS nome_subsistema,
           upper(NULLIF(trim(nom_usina), '')) AS nome_usina,
           cod_usinaplanejamento AS codigo_usina_planejamento,
           upper(NULLIF(trim(ceg), '')) AS ceg,
           ano_dados, mes_dados,
           CASE WHEN val_prograzaoeletrica < 0 THEN NULL ELSE val_prograzaoeletrica END AS r0,
           CASE WHEN val_proggarantiaenergetica < 0 THEN NULL ELSE val_proggarantiaenergetica END AS g0
    FROM thermal_dispatch
    WHERE din_instante IS NOT NULL
      AND nom_usina IS NOT NULL AND trim(nom_usina) <> ''
      AND nom_subsistema IS NOT NULL AND trim(nom_subsistema) <> ''
), daily AS (
    SELECT data_operacao, id_subsistema, nome_subsistema, nome_usina, codigo_usina_planejamento, ceg,
           ano_dados, mes_dados,
           sum(coalesce(r0, 0) + coalesce(g0, 0)) AS total,
           sum(coalesce(r0, 0)) AS r, sum(coalesce(g0, 0)) AS g,
           count(*) AS n, count(*) FILTER (WHERE coalesce(r0, 0) > 0) AS nr,
           count(*) FILTER (WHERE coalesce(g0, 0) > 0) AS ng
    FROM staged
    WHERE r0 IS NOT NULL OR g0 IS NOT NULL
    GROUP BY ALL
)
SELECT data_operacao, id_subsistema, nome_subsistema, nome_usina, codigo_usina_planejamento, ceg, ano_dados, mes_dados,
       total AS ger_termica_nao_economica_mwh, r AS prog_razao_eletrica_total_mwh,
       g AS prog_garantia_energetica_total_mwh,
       CAST(round(CAST(CAST((r / total * 100) AS VARCHAR) AS DECIMAL(38,17)), 2) AS DOUBLE) AS pct_razao_eletrica, CAST(round(CAST(CAST((g / total * 100) AS VARCHAR) AS DECIMAL(38,17)), 2) AS DOUBLE) AS pct_garantia_energetica,
       CAST(n AS BIGINT) AS total_registros_dia, CAST(nr AS BIGINT) AS periodos_com_razao_eletrica,
       CAST(ng AS BIGINT) AS periodos_com_garantia_energetica,
       CAST(round(CAST(CAST((total / n) AS VARCHAR) AS DECIMAL(38,17)), 2) AS DOUBLE) AS media_horaria_ger_nao_economica_mw
FROM daily
WHERE total > 0
