WITH method AS {{shared/idle_method}}, series AS {{shared/long_own_series}}
SELECT csp, bu_id, horizon, month, forecast, refitted, floor_value FROM {{shared/guard}}
