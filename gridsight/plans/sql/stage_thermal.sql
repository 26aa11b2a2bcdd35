-- Hourly thermal dispatch: cleaned names, null tokens and negative readings nulled.
SELECT din_instante,
       upper(NULLIF(trim(nom_tipopatamar), '')) AS nom_tipopatamar,
       NULLIF(trim(id_subsistema), '') AS id_subsistema,
       upper(NULLIF(trim(nom_subsistema), '')) AS nom_subsistema,
       upper(NULLIF(trim(nom_usina), '')) AS nom_usina,
       cod_usinaplanejamento,
       upper(NULLIF(trim(ceg), '')) AS ceg,
       CASE WHEN tip_restricaoeletrica < 0 THEN NULL ELSE tip_restricaoeletrica END AS tip_restricaoeletrica,
       CASE WHEN trim(val_proggeracao) IN ('', 'NULL', 'N/A') THEN NULL ELSE trim(val_proggeracao) END AS val_proggeracao,
       CASE WHEN trim(val_progordemmerito) IN ('', 'NULL', 'N/A') THEN NULL ELSE trim(val_progordemmerito) END AS val_progordemmerito,
       CASE WHEN trim(val_progordemdemeritoref) IN ('', 'NULL', 'N/A') THEN NULL ELSE trim(val_progordemdemeritoref) END AS val_progordemdemeritoref,
       CASE WHEN trim(val_progordemdemeritoacimadainflex) IN ('', 'NULL', 'N/A') THEN NULL ELSE trim(val_progordemdemeritoacimadainflex) END AS val_progordemdemeritoacimadainflex,
       CASE WHEN trim(val_proginflexibilidade) IN ('', 'NULL', 'N/A') THEN NULL ELSE trim(val_proginflexibilidade) END AS val_proginflexibilidade,
       CASE WHEN trim(val_proginflexembutmerito) IN ('', 'NULL', 'N/A') THEN NULL ELSE trim(val_proginflexembutmerito) END AS val_proginflexembutmerito,
       CASE WHEN trim(val_proginflexibilidadedessem) IN ('', 'NULL', 'N/A') THEN NULL ELSE trim(val_proginflexibilidadedessem) END AS val_proginflexibilidadedessem,
       CASE WHEN trim(val_verifgeracao) IN ('', 'NULL', 'N/A') THEN NULL ELSE trim(val_verifgeracao) END AS val_verifgeracao,
       CASE WHEN trim(val_verifordemmerito) IN ('', 'NULL', 'N/A') THEN NULL ELSE trim(val_verifordemmerito) END AS val_verifordemmerito,
       CASE WHEN trim(val_verifordemdemeritoacimadainflex) IN ('', 'NULL', 'N/A') THEN NULL ELSE trim(val_verifordemdemeritoacimadainflex) END AS val_verifordemdemeritoacimadainflex,
       CASE WHEN trim(val_verifinflexibilidade) IN ('', 'NULL', 'N/A') THEN NULL ELSE trim(val_verifinflexibilidade) END AS val_verifinflexibilidade,
       CASE WHEN trim(val_verifinflexembutmerito) IN ('', 'NULL', 'N/A') THEN NULL ELSE trim(val_verifinflexembutmerito) END AS val_verifinflexembutmerito,
       CASE WHEN val_proginflexpura < 0 THEN NULL ELSE val_proginflexpura END AS val_proginflexpura,
       CASE WHEN val_prograzaoeletrica < 0 THEN NULL ELSE val_prograzaoeletrica END AS val_prograzaoeletrica,
       CASE WHEN val_proggarantiaenergetica < 0 THEN NULL ELSE val_proggarantiaenergetica END AS val_proggarantiaenergetica,
       CASE WHEN val_proggfom < 0 THEN NULL ELSE val_proggfom END AS val_proggfom,
       CASE WHEN val_progreposicaoperdas < 0 THEN NULL ELSE val_progreposicaoperdas END AS val_progreposicaoperdas,
       CASE WHEN val_progexportacao < 0 THEN NULL ELSE val_progexportacao END AS val_progexportacao,
       CASE WHEN val_progreservapotencia < 0 THEN NULL ELSE val_progreservapotencia END AS val_progreservapotencia,
       CASE WHEN val_proggsub < 0 THEN NULL ELSE val_proggsub END AS val_proggsub,
       CASE WHEN val_progunitcommitment < 0 THEN NULL ELSE val_progunitcommitment END AS val_progunitcommitment,
       CASE WHEN val_progconstrainedoff < 0 THEN NULL ELSE val_progconstrainedoff END AS val_progconstrainedoff,
       CASE WHEN val_verifinflexpura < 0 THEN NULL ELSE val_verifinflexpura END AS val_verifinflexpura,
       CASE WHEN val_verifrazaoeletrica < 0 THEN NULL ELSE val_verifrazaoeletrica END AS val_verifrazaoeletrica,
       CASE WHEN val_verifgarantiaenergetica < 0 THEN NULL ELSE val_verifgarantiaenergetica END AS val_verifgarantiaenergetica,
       CASE WHEN val_verifgfom < 0 THEN NULL ELSE val_verifgfom END AS val_verifgfom,
       CASE WHEN val_verifreposicaoperdas < 0 THEN NULL ELSE val_verifreposicaoperdas END AS val_verifreposicaoperdas,
       CASE WHEN val_verifexportacao < 0 THEN NULL ELSE val_verifexportacao END AS val_verifexportacao,
       CASE WHEN val_verifreservapotencia < 0 THEN NULL ELSE val_verifreservapotencia END AS val_verifreservapotencia,
       CASE WHEN val_atendsatisfatoriorpo < 0 THEN NULL ELSE val_atendsatisfatoriorpo END AS val_atendsatisfatoriorpo,
       CASE WHEN val_verifgsub < 0 THEN NULL ELSE val_verifgsub END AS val_verifgsub,
       CASE WHEN val_verifunitcommitment < 0 THEN NULL ELSE val_verifunitcommitment END AS val_verifunitcommitment,
       CASE WHEN val_verifconstrainedoff < 0 THEN NULL ELSE val_verifconstrainedoff END AS val_verifconstrainedoff,
       ano_dados, mes_dados
FROM thermal_dispatch
WHERE din_instante IS NOT NULL
  AND nom_usina IS NOT NULL AND trim(nom_usina) <> ''
  AND nom_subsistema IS NOT NULL AND trim(nom_subsistema) <> ''
