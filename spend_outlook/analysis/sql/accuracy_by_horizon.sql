SELECT csp, level, horizon, count(*) AS cases, avg(abs(overspend)) AS mean_abs_error,
       median(abs(overspend)) AS median_abs_error, avg(overspend) AS bias,
       sum(abs(overspend)) / nullif(sum(abs(billed)), 0) AS weighted_error
FROM {{forecast_vs_billed}} JOIN {{shared/catalog}} USING (bu_id)
GROUP BY ALL
