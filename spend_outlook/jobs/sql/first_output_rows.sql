SELECT * FROM {{output_rows}} ORDER BY csp, fo_business_unit_id, year_month LIMIT 5
