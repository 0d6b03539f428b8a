WITH series AS {{shared/own_series}},
changes AS (SELECT csp, bu_id, avg(month_change) AS mean_change FROM {{rolling_spend}} GROUP BY ALL)
SELECT csp, bu_id, last_month, last_y AS last_spend, recent_mean, mean_change,
       last_y < first_y AND last_y < 0.5 * recent_mean AS is_winding_down
FROM {{shared/summary}} JOIN changes USING (csp, bu_id)
