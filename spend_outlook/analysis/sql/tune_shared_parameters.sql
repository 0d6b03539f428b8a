WITH inputs AS MATERIALIZED (
    SELECT *, [0.2, 0.4, 0.6, 0.8][fit // 9 + 1]::DOUBLE AS alpha, [0.1, 0.3, 0.5][fit // 3 % 3 + 1]::DOUBLE AS beta,
           [0.8, 0.9, 0.98][fit % 3 + 1]::DOUBLE AS phi
    FROM (SELECT csp, bu_id, n, t, y, unnest(range(36)) AS fit FROM {{shared/long_own_series}})
),
scores AS (
    SELECT csp, alpha::DECIMAL(3, 2) AS alpha, beta::DECIMAL(3, 2) AS beta, phi::DECIMAL(3, 2) AS phi,
           count(DISTINCT bu_id) AS series_count, fsum(abs(y - predicted)) AS abs_error
    FROM {{shared/smooth}} JOIN (SELECT DISTINCT fit, alpha, beta, phi FROM inputs) USING (fit)
    GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY csp ORDER BY round(abs_error, 2), alpha, beta, phi))::INT AS error_rank
FROM scores
