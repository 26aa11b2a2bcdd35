-- Holiday, eve and day-after flags over region SE's daily balance days (neighbours are rows).
WITH days AS (
    SELECT DISTINCT CAST(din_instante AS DATE) AS d FROM energy_balance
    WHERE din_instante IS NOT NULL AND id_subsistema = 'SE'
), flagged AS (
    SELECT d, CASE WHEN d IN (SELECT dia FROM holiday_calendar) THEN 1 ELSE 0 END AS h FROM days
)
SELECT d AS DATA_REFERENCIA, CAST(h AS INTEGER) AS E_FERIADO,
       CAST(coalesce(lead(h) OVER (ORDER BY d), 0) AS INTEGER) AS E_VESPERA_FERIADO,
       CAST(coalesce(lag(h) OVER (ORDER BY d), 0) AS INTEGER) AS E_POS_FERIADO
FROM flagged
