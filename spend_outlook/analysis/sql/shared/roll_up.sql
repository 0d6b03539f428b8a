-- Needs `lines`. Credits each single line to the units that receive it, and sums per month.
SELECT csp, receiver AS bu_id, month, count(*) AS charges, sum(cost) AS cost
FROM (
    SELECT csp, root_bu_id AS receiver, month, cost FROM lines JOIN {{shared/receiving_pairs}} USING (bu_id)
    UNION ALL
    SELECT csp, unnest(ARRAY{{shared/total_units}}), month, cost FROM lines
)
GROUP BY ALL
