SELECT coalesce(upper(csp), '(none)') AS csp, count(*) AS charges, count(*) - count(business_unit_id) AS null_unit,
       count(business_unit_id) - count(fo_business_unit_id) AS unlisted_unit, count(*) - count(month) AS null_month,
       count(month) - count(month_start) AS malformed_month, count(*) FILTER (month = '202606') AS open_month,
       count(*) FILTER (month_start > DATE '2026-06-01') AS future_month, count(*) - count(cost) AS null_cost,
       count(*) FILTER (cost < 0) AS credits
FROM {{shared/dated_charges}} LEFT JOIN business_units ON business_unit_id = fo_business_unit_id
GROUP BY ALL
