-- Needs `totals` and `method`. Each series' cleaned history and the forecast of the model that suits it.
WITH cleaned AS MATERIALIZED {{shared/clean}},
short AS (
    WITH series AS (SELECT * FROM cleaned WHERE NOT is_long)
    SELECT csp, bu_id, month, forecast, CASE WHEN n = 1 THEN 'flat' ELSE 'linear' END AS model FROM {{shared/linear}}
),
smoothed AS (
    WITH series AS (SELECT * FROM cleaned WHERE is_long)
    SELECT csp, bu_id, month, forecast,
           CASE WHEN peak = 0 THEN 'zero' WHEN refitted THEN 'damped_log' ELSE 'damped' END AS model
    FROM {{shared/guard}} JOIN (SELECT csp, bu_id, peak FROM series WHERE t = 1) USING (csp, bu_id)
),
routed AS (SELECT * FROM short UNION ALL SELECT * FROM smoothed)
SELECT csp, bu_id, model, month, forecast AS spend, true AS is_forecast FROM routed
UNION ALL
SELECT csp, bu_id, model, month, y, false
FROM cleaned JOIN (SELECT DISTINCT csp, bu_id, model FROM routed) USING (csp, bu_id)
