WITH batched AS (
    SELECT *, least(greatest(date_diff('month', DATE '2026-03-01', loaded_at), 0), 3)::INT AS batch
    FROM {{shared/usable_charges}}
    WHERE bu_id IS NOT NULL
)
SELECT csp, bu_id, month, count(*) AS charges, sum(cost) AS cost, min(batch) AS first_batch, max(batch) AS last_batch
FROM batched
GROUP BY ALL
