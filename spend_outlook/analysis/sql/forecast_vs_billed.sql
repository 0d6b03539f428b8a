WITH spent AS {{monthly_spend}}
SELECT csp, bu_id, month,
       (date_diff('month', min(month) OVER (PARTITION BY csp, bu_id), month) + 1)::INT AS horizon,
       budget AS forecast, coalesce(monthly_spent, 0) AS billed, billed - budget AS overspend
FROM {{shared/budgets}} SEMI JOIN spent any_month USING (csp, bu_id) LEFT JOIN spent USING (csp, bu_id, month)
WHERE month < DATE '2026-06-01'
