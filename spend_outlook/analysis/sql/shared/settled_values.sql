-- One published value per series and month.
SELECT * FROM {{shared/dated_published}}
WHERE spend IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY csp, fo_business_unit_id, month ORDER BY forecast_flag, spend DESC) = 1
