-- Needs `totals`. One row per series and month t = 1..n, with y as the models see it.
WITH spans AS (
    SELECT csp, bu_id, min(month) AS first_month, max(month) AS last_month, count(*)::INT AS observed,
           (date_diff('month', first_month, last_month) + 1)::INT AS n
    FROM totals
    GROUP BY csp, bu_id
),
calendar AS (
    SELECT *, (first_month + to_months(t::INT - 1))::DATE AS month
    FROM (SELECT *, unnest(generate_series(1, n)) AS t FROM spans)
)
SELECT calendar.*, totals.month IS NULL AS is_gap, cost::DOUBLE AS billed, greatest(coalesce(billed, 0), 0) AS y
FROM calendar LEFT JOIN totals USING (csp, bu_id, month)
