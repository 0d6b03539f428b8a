WITH known AS (
    SELECT * FROM {{shared/usable_charges}} WHERE loaded_at < TIMESTAMP '2026-06-19'
), lines AS (
    SELECT * FROM known WHERE month = DATE '2026-06-01'
), last_year AS (
    SELECT csp, sum(cost) FILTER (loaded_at < month + INTERVAL 18 DAY) AS early_cost, sum(cost) AS final_cost
    FROM known
    WHERE month BETWEEN DATE '2025-06-01' AND DATE '2026-05-01'
    GROUP BY csp
)
SELECT csp, bu_id, coalesce(cost, 0)::DOUBLE AS billed,
       CASE WHEN early_cost > 0 AND final_cost > 0 THEN early_cost::DOUBLE / final_cost::DOUBLE END AS known_share,
       billed / known_share AS estimate, budget, estimate - budget AS overspend
FROM {{shared/roll_up}} LEFT JOIN last_year USING (csp) LEFT JOIN {{shared/budgets}} USING (csp, bu_id, month)
