WITH winners AS (
    SELECT * FROM {{load_staged_charges}}
    WHERE status = 'loaded'
    QUALIFY line_id = max(line_id) OVER (PARTITION BY charge_id)
)
SELECT charge_id, csp, business_unit_id, month, cost, true AS from_delivery FROM winners
UNION ALL
SELECT charge_id, csp, business_unit_id, month, cost, false FROM chargeback ANTI JOIN winners USING (charge_id)
