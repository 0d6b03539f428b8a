-- Needs `series` and `method`. The damped forecasts from both scales.
WITH ahead AS (
    SELECT *, unnest(generate_series(1, (SELECT horizon FROM method)))::INT AS horizon
    FROM {{shared/damped_steps}}
    WHERE t = n
),
forecasts AS (
    SELECT csp, bu_id, horizon, max(f) FILTER (fit = 'plain') AS damped, exp(max(f) FILTER (fit = 'log')) - 1 AS refit
    FROM (SELECT *, level + 0.8 * (1 - pow(0.8, horizon)) / (1 - 0.8) * trend AS f FROM ahead)
    GROUP BY ALL
)
SELECT *, (last_month + to_months(horizon))::DATE AS month FROM forecasts JOIN {{shared/summary}} USING (csp, bu_id)
