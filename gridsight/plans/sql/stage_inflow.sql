-- Daily natural inflow per region exactly as delivered, with the shard year.
SELECT id_subsistema, nom_subsistema, ena_data, ena_bruta_regiao_mwmed, ena_armazenavel_regiao_mwmed,
       ena_bruta_regiao_percentualmlt, ena_armazenavel_regiao_percentualmlt, ano_referencia
FROM natural_inflow
