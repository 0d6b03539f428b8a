-- Needs `totals` and `method`. The filled series, with the outliers of long ones limited.
SELECT * REPLACE (
    CASE WHEN is_long THEN least(greatest(y, q1 - 1.5 * (q3 - q1)), q3 + 1.5 * (q3 - q1)) ELSE y END AS y
)
FROM (
    SELECT *, observed >= (SELECT min_history FROM method) AS is_long, max(y) OVER whole AS peak,
           quantile_cont(y, 0.25) OVER whole AS q1, quantile_cont(y, 0.75) OVER whole AS q3
    FROM {{shared/fill}}
    WINDOW whole AS (PARTITION BY csp, bu_id)
)
