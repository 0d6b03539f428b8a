SELECT csp, bu_id, business_unit_name, first_month, last_month, n AS filled_months, observed AS observed_months,
       observed >= 6 AS is_long_history, max(y) AS peak_spend, first(month ORDER BY y DESC, month) AS peak_month
FROM {{shared/own_series}} LEFT JOIN business_units ON bu_id = fo_business_unit_id
GROUP BY ALL
