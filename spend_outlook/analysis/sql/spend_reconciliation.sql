WITH lines AS (
    SELECT *, EXISTS (SELECT 1 FROM {{shared/receiving_pairs}} p WHERE p.bu_id = c.bu_id) AS is_received
    FROM {{shared/counted_charges}} c LEFT JOIN business_units ON bu_id = fo_business_unit_id
)
SELECT csp, month, coalesce(sum(cost), 0) AS total_cost,
       coalesce(sum(cost) FILTER (is_unallocated_bu = false), 0) AS allocated_cost,
       coalesce(sum(cost) FILTER (fo_business_unit_id IS NOT NULL AND coalesce(is_unallocated_bu, true)), 0)
           AS unallocated_cost,
       coalesce(sum(cost) FILTER (fo_business_unit_id IS NULL), 0) AS unmapped_cost,
       coalesce(sum(cost) FILTER (NOT is_received), 0) AS total_only_cost
FROM lines
GROUP BY ALL
