WITH method AS (SELECT 6 AS horizon, 12 AS min_history, false AS refit_when_idle),
totals AS (
    SELECT '' AS csp, l_suppkey AS bu_id, date_trunc('month', l_shipdate)::DATE AS month,
           sum(l_extendedprice) FILTER (isfinite(l_extendedprice)) AS cost
    FROM lineitem
    WHERE l_suppkey IS NOT NULL AND year(l_shipdate) BETWEEN 1900 AND 2199
    GROUP BY ALL
)
SELECT bu_id AS l_suppkey, month, spend, is_forecast FROM {{shared/route}}
