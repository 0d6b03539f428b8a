SELECT csp, fo_business_unit_id, count(*) AS row_count, row_count - count(DISTINCT month) AS extra_rows,
       (date_diff('month', min(month), max(month)) + 1 - count(DISTINCT month))::INT AS missing_months,
       (count(DISTINCT month) FILTER (NOT forecast_flag))::INT AS actual_months,
       (count(DISTINCT month) FILTER (forecast_flag))::INT AS forecast_months,
       row_count - count(spend) AS null_rows, count(*) FILTER (spend < 0) AS negative_rows,
       greatest(extra_rows, missing_months, null_rows, negative_rows) = 0
           AND forecast_months = 12 AND actual_months >= 1
           AND max(month) FILTER (NOT forecast_flag) < min(month) FILTER (forecast_flag) AS is_sound
FROM {{shared/dated_published}}
GROUP BY csp, fo_business_unit_id
