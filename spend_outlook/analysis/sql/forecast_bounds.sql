SELECT csp, fo_business_unit_id, max(month) FILTER (NOT forecast_flag) AS last_actual_month,
       min(month) FILTER (forecast_flag) AS first_forecast_month,
       max(month) FILTER (forecast_flag) AS last_forecast_month,
       (count(DISTINCT month) FILTER (forecast_flag AND month >= DATE '2026-06-01'))::INT AS months_left
FROM {{shared/dated_published}}
GROUP BY ALL
