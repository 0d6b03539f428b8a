SELECT csp, bu_id, recent_mean, forecast_mean, forecast_min, refitted AS is_collapsed
FROM {{shared/own_guarded}}
WHERE horizon = 1
