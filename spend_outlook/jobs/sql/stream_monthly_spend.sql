WITH lines AS {{shared/usable_charges}}
SELECT csp, bu_id, month, charges, cost AS monthly_spent, month = DATE '2026-06-01' AS is_open FROM {{shared/roll_up}}
