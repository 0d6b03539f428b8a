WITH typed AS (
    SELECT *, CASE WHEN month BETWEEN 190001 AND 219912 AND month % 100 BETWEEN 1 AND 12
                THEN month::VARCHAR END AS period,
           CASE WHEN regexp_full_match(cost, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                THEN try_cast(trim(cost, ' ') AS DECIMAL(18, 6)) END AS amount
    FROM staged_charges
)
SELECT line_id, charge_id, upper(csp) AS csp, business_unit_id, period AS month, amount AS cost,
       typed.cost IS NOT NULL AND amount IS NULL AS cost_lost,
       CASE WHEN charge_id IS NULL THEN 'no_charge_id' WHEN csp IS NULL THEN 'no_provider'
            WHEN period IS NULL THEN 'bad_month' ELSE 'loaded' END AS status
FROM typed
