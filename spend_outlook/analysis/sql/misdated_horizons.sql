SELECT csp, bu_id,
       CASE WHEN last_month < DATE '2026-05-01' THEN 'dormant' ELSE 'future_dated' END AS reason, last_month,
       min(month) AS first_forecast_month, max(month) AS last_forecast_month,
       (count(*) FILTER (month < DATE '2026-06-01'))::INT AS past_months
FROM {{horizon_months}} JOIN {{shared/rolled_up_spans}} USING (csp, bu_id)
WHERE last_month <> DATE '2026-05-01'
GROUP BY ALL
