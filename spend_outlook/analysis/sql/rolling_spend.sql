SELECT csp, bu_id, month, y AS spend, y - lag(y) OVER months AS month_change,
       avg(y) OVER (months ROWS 2 PRECEDING) AS recent_mean, lag(y, 12) OVER months AS year_ago_spend
FROM {{shared/own_series}}
WINDOW months AS (PARTITION BY csp, bu_id ORDER BY month)
