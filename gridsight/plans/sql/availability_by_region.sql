-- Daily synchronized MW per region, summed over fuels and region names.
WITH availability AS (
    SELECT CAST(din_instante AS DATE) AS data_referencia, id_subsistema, sum(COALESCE(CASE WHEN regexp_matches(replace(val_dispsincronizada, ',', '.'), '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(replace(val_dispsincronizada, ',', '.')) AS DOUBLE) END, 0.0)) AS disp_sincronizada_mw
    FROM plant_availability
    WHERE din_instante IS NOT NULL AND id_subsistema IS NOT NULL AND nom_tipocombustivel IS NOT NULL
    GROUP BY ALL
)
SELECT data_referencia, id_subsistema, disp_sincronizada_mw FROM availability
