-- Hourly plant availability exactly as delivered.
SELECT ceg, id_ons, id_estado, nom_estado, nom_usina, id_tipousina, id_subsistema, nom_subsistema,
       nom_tipocombustivel, din_instante, val_potenciainstalada, val_dispoperacional, val_dispsincronizada
FROM plant_availability
