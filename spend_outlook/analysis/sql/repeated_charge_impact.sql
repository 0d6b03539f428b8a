WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY charge_id, csp, business_unit_id, month, cost) AS delivery
    FROM {{shared/dated_charges}}
    WHERE csp IS NOT NULL AND month_start <> DATE '2026-06-01'
)
SELECT upper(csp) AS csp, month_start AS month, count(*) AS deliveries, count(*) FILTER (delivery = 1) AS charges,
       coalesce(sum(cost), 0) AS billed_cost, coalesce(sum(cost) FILTER (delivery > 1), 0) AS extra_cost
FROM numbered
GROUP BY ALL
