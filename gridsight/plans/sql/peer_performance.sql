-- Monthly capacity factor of each wind or solar unit against its peers' in the state at the same hours.
WITH readings AS (
    SELECT upper(NULLIF(trim(ceg), '')) AS ceg, NULLIF(trim(id_estado), '') AS id_estado, din_instante,
           CASE WHEN upper(trim(nom_tipousina)) LIKE 'EOLI%' THEN 'wind'
                WHEN upper(trim(nom_tipousina)) LIKE 'FOTO%' THEN 'solar' END AS plant_type,
           CAST(CASE WHEN trim(val_fatorcapacidade) IN ('', 'NULL', 'N/A', '-') THEN NULL
            WHEN regexp_matches(replace(trim(val_fatorcapacidade), ',', '.'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
            THEN TRY_CAST(replace(trim(val_fatorcapacidade), ',', '.') AS DECIMAL(8,4)) END AS DOUBLE) AS factor
    FROM capacity_factor
    WHERE din_instante IS NOT NULL
  AND nom_usina_conjunto IS NOT NULL AND trim(nom_usina_conjunto) <> ''
  AND nom_subsistema IS NOT NULL AND trim(nom_subsistema) <> ''
), hourly AS (
    SELECT ceg, id_estado, plant_type, din_instante, avg(DISTINCT factor) AS factor
    FROM readings
    WHERE ceg IS NOT NULL AND id_estado IS NOT NULL AND plant_type IS NOT NULL AND factor IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT a.ceg, a.id_estado, a.plant_type, a.din_instante, a.factor, avg(b.factor) AS peers
    FROM hourly a JOIN hourly b
      ON a.id_estado = b.id_estado AND a.plant_type = b.plant_type AND a.din_instante = b.din_instante AND a.ceg <> b.ceg
    GROUP BY ALL
)
SELECT CAST(date_trunc('month', din_instante) AS DATE) AS month, ceg, id_estado, plant_type, count(*) AS hours,
       avg(factor) AS factor_mean, avg(peers) AS peer_factor_mean, avg(factor) - avg(peers) AS gap
FROM compared GROUP BY ALL
