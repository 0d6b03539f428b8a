WITH growth AS (
    SELECT csp, fo_business_unit_id, business_unit_name,
           arg_max(spend, month) FILTER (NOT forecast_flag) AS last_actual,
           arg_max(spend, month) FILTER (forecast_flag) AS last_forecast,
           round(last_forecast - last_actual, 2) AS increase
    FROM {{shared/settled_values}} LEFT JOIN business_units USING (fo_business_unit_id)
    WHERE is_all_bu IS DISTINCT FROM true
    GROUP BY csp, fo_business_unit_id, business_unit_name
)
SELECT csp, (row_number() OVER (PARTITION BY csp ORDER BY increase DESC, fo_business_unit_id))::INT AS growth_rank,
       * EXCLUDE (csp)
FROM growth
WHERE increase IS NOT NULL
QUALIFY growth_rank <= 10
