-- The cost lines with a provider and a valid month.
SELECT charge_id, upper(csp) AS csp, business_unit_id AS bu_id, month_start AS month, cost, loaded_at
FROM {{shared/dated_charges}}
WHERE csp IS NOT NULL AND month_start IS NOT NULL
