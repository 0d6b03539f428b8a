-- Needs `inputs`, with one series and one set of parameters per `fit`. The damped recurrence for t = 0..n.
WITH RECURSIVE steps AS (
    SELECT csp, bu_id, fit, n, 0::BIGINT AS t, NULL::DOUBLE AS y, NULL::DOUBLE AS predicted,
           CASE WHEN n < 10 THEN max(y) FILTER (t = 1) ELSE regr_intercept(y, t) FILTER (t <= 10) END AS level,
           CASE WHEN n < 10 THEN max(y) FILTER (t = 2) - max(y) FILTER (t = 1)
                ELSE regr_slope(y, t) FILTER (t <= 10) END AS trend
    FROM inputs
    GROUP BY csp, bu_id, fit, n
    UNION ALL
    SELECT i.csp, i.bu_id, i.fit, i.n, i.t, i.y,
           s.level + i.phi * s.trend AS p,
           i.alpha * i.y + (1 - i.alpha) * p AS l,
           i.beta * (l - s.level) + (1 - i.beta) * i.phi * s.trend
    FROM steps s JOIN inputs i ON i.csp = s.csp AND i.bu_id = s.bu_id AND i.fit = s.fit AND i.t = s.t + 1
)
SELECT * FROM steps
