SELECT csp, bu_id AS root_bu_id, month, charges, cost
FROM {{shared/rolled_up_totals}}
WHERE bu_id IN {{shared/total_units}}
