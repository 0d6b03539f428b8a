SELECT fo_business_unit_id, month, forecast_flag,
       CASE WHEN NOT forecast_flag THEN spend END AS actual_spend,
       CASE WHEN forecast_flag THEN spend END AS forecast_spend,
       min(month) FILTER (forecast_flag) OVER chart AS shade_from,
       max(month) FILTER (forecast_flag) OVER chart AS shade_to,
       CASE WHEN bool_or(forecast_flag) OVER chart THEN max(month) FILTER (NOT forecast_flag) OVER chart END AS divider,
       title, dense_rank() OVER (ORDER BY fo_business_unit_id) AS unit_index,
       count(DISTINCT fo_business_unit_id) OVER () AS unit_count, month_label, spend_label
FROM {{shared/labelled_published}}
WHERE csp = 'AWS'
WINDOW chart AS (PARTITION BY fo_business_unit_id)
