WITH method AS {{shared/standard_method}},
whole_series AS (SELECT * FROM {{shared/own_series}} WHERE n >= 12),
series AS (SELECT * REPLACE (n - 6 AS n) FROM whole_series WHERE t <= n - 6),
trials AS (
    SELECT csp, bu_id, month, unnest(['last_value', 'damped', 'guarded']) AS model,
           unnest([last_y, damped, forecast]) AS f
    FROM {{shared/guard}}
    UNION ALL
    SELECT csp, bu_id, month, 'linear', forecast FROM {{shared/linear}}
)
SELECT csp, bu_id, model, avg(abs(f - y)) AS mean_abs_error, sqrt(avg(pow(f - y, 2))) AS root_mean_square_error,
       avg(f - y) AS bias
FROM trials JOIN whole_series USING (csp, bu_id, month)
GROUP BY ALL
