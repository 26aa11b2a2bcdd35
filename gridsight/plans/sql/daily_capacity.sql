-- Daily scheduled against verified generation and capacity factor per plant group in region SE.
WITH staged AS (
    SELECT CAST(din_instante AS DATE) AS data_operacao,
           NULLIF(trim(id_subsistema), '') AS id_subsistema,
           upper(NULLIF(trim(nom_subsistema), '')) AS nome_subsistema,
           NULLIF(trim(id_estado), '') AS id_estado,
           upper(NULLIF(trim(nom_estado), '')) AS nome_estado,
           upper(NULLIF(trim(nom_usina_conjunto), '')) AS nome_usina_conjunto,
           upper(NULLIF(trim(nom_tipousina), '')) AS tipo_usina,
           upper(NULLIF(trim(nom_modalidadeoperacao), '')) AS modalidade_operacao,
           upper(NULLIF(trim(ceg), '')) AS ceg,
           NULLIF(trim(id_ons), '') AS id_ons,
           ano_dados, mes_dados,
           CASE WHEN val_capacidadeinstalada > 0 THEN val_capacidadeinstalada END AS cap,
           CASE WHEN trim(val_geracaoprogramada) IN ('', 'NULL', 'N/A', '-') THEN NULL WHEN regexp_matches(replace(trim(val_geracaoprogramada), ',', '.'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(replace(trim(val_geracaoprogramada), ',', '.') AS DECIMAL(15,3)) END AS sched,
           CASE WHEN trim(val_geracaoverificada) IN ('', 'NULL', 'N/A', '-') THEN NULL WHEN regexp_matches(replace(trim(val_geracaoverificada), ',', '.'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(replace(trim(val_geracaoverificada), ',', '.') AS DECIMAL(15,3)) END AS verif,
           CASE WHEN trim(val_fatorcapacidade) IN ('', 'NULL', 'N/A', '-') THEN NULL WHEN regexp_matches(replace(trim(val_fatorcapacidade), ',', '.'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(replace(trim(val_fatorcapacidade), ',', '.') AS DECIMAL(8,4)) END AS factor
    FROM capacity_factor
    WHERE din_instante IS NOT NULL
      AND nom_usina_conjunto IS NOT NULL AND trim(nom_usina_conjunto) <> ''
      AND nom_subsistema IS NOT NULL AND trim(nom_subsistema) <> ''
), daily AS (
    SELECT data_operacao, id_subsistema, nome_subsistema, id_estado, nome_estado, nome_usina_conjunto, tipo_usina,
           modalidade_operacao, ceg, id_ons, ano_dados, mes_dados,
           max(cap) AS capacidade_instalada_mw,
           CAST(sum(coalesce(sched, 0)) AS DOUBLE) AS s, CAST(sum(coalesce(verif, 0)) AS DOUBLE) AS v,
           CAST(sum(coalesce(verif, 0)) - sum(coalesce(sched, 0)) AS DOUBLE) AS diff,
           CAST(sum(factor) AS DOUBLE) / count(factor) AS fmean,
           CAST(min(factor) AS DOUBLE) AS fmin, CAST(max(factor) AS DOUBLE) AS fmax,
           count(*) AS n, count(*) FILTER (WHERE verif > 0) AS ng, count(*) FILTER (WHERE factor > 0) AS nf
    FROM staged
    WHERE id_subsistema = 'SE' AND (cap IS NOT NULL OR sched IS NOT NULL OR verif IS NOT NULL)
    GROUP BY ALL
)
SELECT data_operacao, id_subsistema, nome_subsistema, id_estado, nome_estado, nome_usina_conjunto, tipo_usina,
       modalidade_operacao, ceg, id_ons, ano_dados, mes_dados, capacidade_instalada_mw,
       s AS geracao_programada_total_mwh, v AS geracao_verificada_total_mwh, diff AS diferenca_prog_verif_mwh,
       CASE WHEN s > 0 THEN CAST(round(CAST(CAST((v / s * 100) AS VARCHAR) AS DECIMAL(38,17)), 2) AS DOUBLE) END AS percentual_realizacao,
       fmean AS fator_capacidade_medio_pct, fmin AS fator_capacidade_minimo_pct, fmax AS fator_capacidade_maximo_pct,
       CASE WHEN capacidade_instalada_mw > 0 THEN CAST(round(CAST(CAST((v / (capacidade_instalada_mw * 24.0) * 100) AS VARCHAR) AS DECIMAL(38,17)), 2) AS DOUBLE) END
           AS utilizacao_capacidade_pct,
       'SE' AS regiao_foco,
       CASE WHEN fmean >= 70 THEN 'ALTA_PERFORMANCE' WHEN fmean >= 40 THEN 'MEDIA_PERFORMANCE'
            WHEN fmean > 0 THEN 'BAIXA_PERFORMANCE' ELSE 'SEM_DADOS' END AS classificacao_performance,
       CAST(n AS BIGINT) AS total_registros_dia, CAST(ng AS BIGINT) AS periodos_com_geracao,
       CAST(nf AS BIGINT) AS periodos_com_fator_capacidade,
       CAST(round(CAST(CAST((v / n) AS VARCHAR) AS DECIMAL(38,17)), 2) AS DOUBLE) AS media_horaria_geracao_mw
FROM daily
WHERE v > 0 OR s > 0 OR capacidade_instalada_mw > 0
