SELECT csp, bu_id, month, y AS spend, q1, q3,
       least(greatest(y, q1 - 1.5 * (q3 - q1)), q3 + 1.5 * (q3 - q1)) AS clipped_spend
FROM {{shared/long_own_series}} JOIN {{series_quartiles}} USING (csp, bu_id)
