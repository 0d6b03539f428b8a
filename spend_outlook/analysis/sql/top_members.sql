WITH members AS (
    SELECT csp, root_bu_id, bu_id, sum(coalesce(cost, 0)) AS member_cost
    FROM {{shared/usable_charges}} JOIN {{shared/receiving_pairs}} USING (bu_id)
    WHERE month BETWEEN DATE '2025-06-01' AND DATE '2026-05-01'
    GROUP BY ALL
)
SELECT csp, root_bu_id,
       (row_number() OVER (PARTITION BY csp, root_bu_id ORDER BY member_cost DESC, bu_id))::INT AS member_rank,
       bu_id, member_cost, sum(member_cost) OVER (PARTITION BY csp, root_bu_id) AS root_cost
FROM members
QUALIFY member_rank <= 3
