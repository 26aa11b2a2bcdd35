-- Region-hour keys of the balance feed that occur more than once.
SELECT id_subsistema, din_instante, count(*) AS rows
FROM energy_balance
WHERE id_subsistema IS NOT NULL AND din_instante IS NOT NULL
GROUP BY id_subsistema, din_instante
HAVING count(*) > 1
