WITH current_spelling AS (
    SELECT * FROM {{published_table}}
    WHERE regexp_full_match(year_month, '(19|20|21)[0-9]{2}(0[1-9]|1[0-2])')
    QUALIFY csp = upper(csp) OR NOT bool_or(csp = upper(csp)) OVER (PARTITION BY upper(csp), fo_business_unit_id)
)
SELECT * REPLACE (upper(csp) AS csp)
FROM current_spelling
QUALIFY row_number() OVER (
    PARTITION BY upper(csp), fo_business_unit_id, year_month ORDER BY spend IS NULL, forecast_flag, spend DESC
) = 1
