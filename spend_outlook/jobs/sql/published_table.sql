SELECT csp, fo_business_unit_id, year_month, CASE WHEN isfinite(spend) THEN spend END AS spend, forecast_flag
FROM published_forecast
