SELECT csp, bu_id, forecast_mean, forecast_min FROM {{detect_collapse}}
