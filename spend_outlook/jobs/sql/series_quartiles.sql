SELECT csp, bu_id, quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.75) AS q3 FROM {{shared/own_series}} GROUP BY ALL
