-- The greatest published forecast per series and month.
SELECT csp, fo_business_unit_id AS bu_id, month, max(spend) AS budget
FROM {{shared/dated_published}}
WHERE forecast_flag AND spend IS NOT NULL
GROUP BY ALL
