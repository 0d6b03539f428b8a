-- Needs `series`. The recurrence at the fixed parameters, on the plain scale and on the log scale.
WITH inputs AS MATERIALIZED (
    SELECT csp, bu_id, n, t, unnest(['plain', 'log']) AS fit, unnest([y, ln(1 + y)]) AS y,
           0.6::DOUBLE AS alpha, 0.5::DOUBLE AS beta, 0.8::DOUBLE AS phi
    FROM series
)
SELECT * FROM {{shared/smooth}}
