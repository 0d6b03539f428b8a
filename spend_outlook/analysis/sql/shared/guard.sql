-- Needs `series` and `method`. The damped forecast, replaced by the floored refit where it collapses.
SELECT *,
       (recent_mean > 0 OR refit_when_idle)
           AND (forecast_mean < 0.6 * recent_mean OR forecast_min < 0.4 * recent_mean) AS refitted,
       CASE WHEN NOT refitted THEN NULL
            WHEN last_y < first_y AND last_y < 0.5 * recent_mean THEN 0
            ELSE greatest(0.05 * last_y, 0.02 * recent_mean) END AS floor_value,
       CASE WHEN refitted THEN greatest(refit, floor_value) ELSE damped END AS forecast
FROM (
    SELECT *, (SELECT refit_when_idle FROM method) AS refit_when_idle,
           avg(damped) OVER whole AS forecast_mean, min(damped) OVER whole AS forecast_min
    FROM {{shared/damped}}
    WINDOW whole AS (PARTITION BY csp, bu_id)
)
