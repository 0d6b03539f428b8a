WITH own AS (
    WITH method AS {{shared/standard_method}}, totals AS {{shared/own_totals}}
    SELECT * FROM {{shared/route}} WHERE is_forecast
),
parts AS (SELECT csp, root_bu_id AS bu_id, month, spend AS part FROM own JOIN {{hierarchy_pairs}} USING (bu_id))
SELECT csp, bu_id, month, spend AS direct_forecast, coalesce(sum(part), 0) AS bottom_up_forecast, count(part) AS members
FROM {{outlook}} LEFT JOIN parts USING (csp, bu_id, month)
WHERE is_forecast AND bu_id NOT IN {{shared/total_units}}
GROUP BY ALL
