-- The bounds and month counts of each rolled-up series.
SELECT csp, bu_id, max(month) AS last_month, count(*)::INT AS observed_months,
       (date_diff('month', min(month), max(month)) + 1)::INT AS filled_months
FROM {{shared/rolled_up_totals}}
GROUP BY ALL
