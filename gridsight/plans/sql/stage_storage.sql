-- Daily stored energy per region exactly as delivered, with the shard year.
SELECT id_subsistema, nom_subsistema, ear_data, ear_max_subsistema, ear_verif_subsistema_mwmes,
       ear_verif_subsistema_percentual, ano_referencia
FROM stored_energy
