-- Runs of missing steps between two filled ones, per series of every feed.
WITH filled AS (
    SELECT 'energy_balance' AS feed, id_subsistema AS series, date_trunc('hour', din_instante) AS step, INTERVAL 1 HOUR AS width FROM energy_balance
    UNION
    SELECT 'stored_energy' AS feed, id_subsistema AS series, CAST(ear_data AS TIMESTAMP) AS step, INTERVAL 1 DAY AS width FROM stored_energy
    UNION
    SELECT 'natural_inflow' AS feed, id_subsistema AS series, CAST(ena_data AS TIMESTAMP) AS step, INTERVAL 1 DAY AS width FROM natural_inflow
    UNION
    SELECT 'plant_availability' AS feed, upper(trim(ceg)) AS series, date_trunc('hour', din_instante) AS step, INTERVAL 1 HOUR AS width FROM plant_availability
    UNION
    SELECT 'station_weather' AS feed, regiao || '|' || uf || '|' || estacao AS series, date_trunc('hour', TRY_STRPTIME(data || ' ' || lpad(replace(replace(hora_utc, ' UTC', ''), ':', ''), 4, '0'), '%Y/%m/%d %H%M')) AS step, INTERVAL 1 HOUR AS width FROM station_weather
    UNION
    SELECT 'thermal_dispatch' AS feed, upper(trim(ceg)) AS series, date_trunc('hour', din_instante) AS step, INTERVAL 1 HOUR AS width FROM thermal_dispatch
    UNION
    SELECT 'capacity_factor' AS feed, upper(trim(ceg)) AS series, date_trunc('hour', din_instante) AS step, INTERVAL 1 HOUR AS width FROM capacity_factor
    UNION
    SELECT 'solar_curtailment' AS feed, upper(trim(ceg)) AS series, time_bucket(INTERVAL 30 MINUTE, din_instante) AS step, INTERVAL 30 MINUTE AS width FROM solar_curtailment
), pairs AS (
    SELECT *, lag(step) OVER (PARTITION BY feed, series ORDER BY step) AS previous
    FROM filled WHERE series IS NOT NULL AND step IS NOT NULL
)
SELECT feed, series, previous + width AS gap_start, step - width AS gap_end,
       CAST(round(epoch(step - previous) / epoch(width)) - 1 AS BIGINT) AS missing_steps
FROM pairs WHERE step > previous + width
