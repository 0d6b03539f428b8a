-- Needs `series`. Its two ends and its recent mean.
SELECT csp, bu_id, max(month) AS last_month, arg_min(y, t) AS first_y, arg_max(y, t) AS last_y,
       avg(y ORDER BY t) FILTER (t > n - 3) AS recent_mean
FROM series
GROUP BY ALL
