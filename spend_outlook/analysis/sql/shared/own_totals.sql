-- What each unit was itself charged per provider and month.
SELECT csp, bu_id, month, count(*) AS charges, sum(cost) AS cost
FROM {{shared/counted_charges}}
WHERE bu_id IS NOT NULL
GROUP BY ALL
