SELECT csp, bu_id, observed_months, filled_months, model, sum(spend) AS forecast_total, min(spend) AS lowest_forecast
FROM {{outlook_by_model}} JOIN {{shared/rolled_up_spans}} USING (csp, bu_id)
WHERE is_forecast
GROUP BY ALL
