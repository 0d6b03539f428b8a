SELECT csp, bu_id, horizon, month, forecast, refitted, floor_value FROM {{shared/own_guarded}}
