WITH years AS (
    SELECT csp, fo_business_unit_id, year(month)::INT AS calendar_year,
           (count(*) FILTER (NOT forecast_flag))::INT AS actual_months,
           (count(*) FILTER (forecast_flag))::INT AS forecast_months,
           coalesce(sum(spend) FILTER (NOT forecast_flag), 0) AS actual_spend,
           coalesce(sum(spend) FILTER (forecast_flag), 0) AS forecast_spend, sum(spend) AS total_spend
    FROM {{shared/settled_values}}
    GROUP BY ALL
),
shifted AS (
    SELECT csp, fo_business_unit_id, calendar_year + 1 AS calendar_year, total_spend AS previous_total FROM years
)
SELECT * FROM years LEFT JOIN shifted USING (csp, fo_business_unit_id, calendar_year)
