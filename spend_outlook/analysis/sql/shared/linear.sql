-- Needs `series` and `method`. The least-squares line, extended and floored at 0.
SELECT *, (last_month + to_months(horizon))::DATE AS month,
       greatest(0, intercept + slope * (n - 1 + horizon)) AS forecast
FROM (
    SELECT csp, bu_id, n, max(month) AS last_month,
           CASE WHEN n = 1 THEN max(y) ELSE regr_intercept(y, t - 1) END AS intercept,
           CASE WHEN n = 1 THEN 0 ELSE regr_slope(y, t - 1) END AS slope,
           unnest(generate_series(1, (SELECT horizon FROM method)))::INT AS horizon
    FROM series
    GROUP BY csp, bu_id, n
)
