WITH lines AS {{shared/usable_charges}}
SELECT csp, bu_id, month, budget, cost::DOUBLE AS billed, month = DATE '2026-06-01' AS is_open
FROM {{shared/roll_up}} JOIN {{shared/budgets}} USING (csp, bu_id, month)
WHERE billed > budget
