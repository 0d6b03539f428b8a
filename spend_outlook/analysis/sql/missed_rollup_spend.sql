WITH missed AS (
    (SELECT root_bu_id, bu_id FROM {{hierarchy_closure}} WHERE root_bu_id IN {{shared/receiving_units}}
     UNION
     SELECT fo_business_unit_id, fo_business_unit_id FROM {{shared/receiving_units}})
    EXCEPT
    SELECT root_bu_id, bu_id FROM bu_hierarchy
)
SELECT csp, root_bu_id AS bu_id, month, count(DISTINCT missed.bu_id) AS missed_members,
       sum(coalesce(cost, 0)) AS missed_cost
FROM missed JOIN {{shared/counted_charges}} USING (bu_id)
GROUP BY csp, root_bu_id, month
