-- Brute force: the model is fitted again for every origin.
WITH series AS {{shared/own_series}},
inputs AS MATERIALIZED (
    SELECT * EXCLUDE (origin), origin AS fit, origin AS n, 0.6::DOUBLE AS alpha, 0.5::DOUBLE AS beta, 0.8::DOUBLE AS phi
    FROM (SELECT csp, bu_id, t, y, unnest(range(greatest(t, 6), n)) AS origin FROM series)
),
cases AS (
    SELECT o.csp, (s.t - o.t)::INT AS horizon, level + 4 * (1 - pow(0.8, horizon)) * trend - s.y AS error,
           o.y - s.y AS naive_error
    FROM {{shared/smooth}} o JOIN series s ON s.csp = o.csp AND s.bu_id = o.bu_id AND s.t - o.t BETWEEN 1 AND 12
    WHERE o.t = o.n
)
SELECT csp, horizon, count(*) AS cases, avg(abs(error)) AS mean_abs_error, avg(error) AS bias,
       avg(abs(naive_error)) AS last_value_error
FROM cases
GROUP BY ALL
