-- Hourly regional balance exactly as delivered, with the shard year.
SELECT id_subsistema, nom_subsistema, din_instante, val_gerhidraulica, val_gertermica, val_gereolica,
       val_gersolar, val_carga, val_intercambio, ano_referencia
FROM energy_balance
