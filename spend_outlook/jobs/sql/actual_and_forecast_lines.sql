SELECT csp, fo_business_unit_id, month, forecast_flag, CASE WHEN NOT forecast_flag THEN spend END AS actual_spend,
       CASE WHEN forecast_flag THEN spend END AS forecast_spend
FROM {{shared/dated_published}}
