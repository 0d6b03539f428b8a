SELECT row_number() OVER (ORDER BY fo_business_unit_id, year_month, forecast_flag, spend NULLS LAST) AS row_no,
       fo_business_unit_id, business_unit_name, year_month, spend, forecast_flag, month
FROM {{shared/dated_published}} LEFT JOIN business_units USING (fo_business_unit_id)
WHERE csp = 'AWS'
