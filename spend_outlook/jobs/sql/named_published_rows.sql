SELECT fo_business_unit_id, csp, year_month, spend, forecast_flag, business_unit_name
FROM {{published_table}} LEFT JOIN business_units USING (fo_business_unit_id)
