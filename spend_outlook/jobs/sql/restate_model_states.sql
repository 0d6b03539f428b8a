WITH batches AS (
    SELECT csp, bu_id, least(greatest(date_diff('month', DATE '2026-03-01', loaded_at), 0), 3) AS batch,
           min(month) AS earliest, max(month) AS latest
    FROM {{shared/counted_charges}}
    GROUP BY ALL
),
counted AS (
    SELECT csp, bu_id, (count(*) FILTER (earliest <= reached))::INT AS restatements
    FROM (
        SELECT *, max(latest) OVER (PARTITION BY csp, bu_id ORDER BY batch
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
        FROM batches
    )
    GROUP BY ALL
)
SELECT * FROM {{damped_state_update}} JOIN counted USING (csp, bu_id)
