SELECT csp, bu_id, last_month, n AS filled_months, level AS final_level, trend AS final_trend
FROM {{shared/own_steps}}
WHERE t = n
