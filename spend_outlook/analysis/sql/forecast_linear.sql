WITH method AS {{shared/standard_method}}, series AS {{shared/own_series}}
SELECT csp, bu_id, horizon, month, intercept, slope, forecast FROM {{shared/linear}}
