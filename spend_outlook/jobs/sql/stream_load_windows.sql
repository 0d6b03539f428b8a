WITH lines AS (
    SELECT *, date_diff('month', month_start, loaded_at) >= 2 AS restates
    FROM {{shared/dated_charges}}
    WHERE csp IS NOT NULL
)
SELECT upper(csp) AS csp, loaded_at::DATE AS load_date, count(*) AS charges, coalesce(sum(lines.cost), 0) AS cost,
       count(*) FILTER (restates) AS restating_charges, coalesce(sum(lines.cost) FILTER (restates), 0) AS restating_cost
FROM lines
GROUP BY ALL
