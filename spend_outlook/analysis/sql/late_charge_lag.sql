WITH lags AS (
    SELECT csp, month, date_diff('month', month, loaded_at)::INT AS lag_months, count(*) AS charges,
           sum(coalesce(cost, 0)) AS cost
    FROM {{shared/usable_charges}}
    GROUP BY ALL
)
SELECT *, sum(cost) OVER (PARTITION BY csp, month ORDER BY lag_months) AS known_cost,
       known_cost::DOUBLE / nullif(sum(cost) OVER (PARTITION BY csp, month), 0)::DOUBLE AS known_share
FROM lags
