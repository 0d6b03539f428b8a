WITH margins AS (
    SELECT csp, bu_id, horizon, month, forecast, sigma,
           1.96 * sigma * sqrt(1 + coalesce(sum(pow(0.6 * (1 + 0.5 * 4 * (1 - pow(0.8, horizon))), 2)) OVER nearer, 0))
               AS margin
    FROM {{forecast_damped}} JOIN (SELECT csp, bu_id, sigma FROM {{shared/own_steps}} WHERE t = 1) USING (csp, bu_id)
    WINDOW nearer AS (PARTITION BY csp, bu_id ORDER BY horizon ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT * EXCLUDE (margin), forecast - margin AS lower_bound, forecast + margin AS upper_bound FROM margins
