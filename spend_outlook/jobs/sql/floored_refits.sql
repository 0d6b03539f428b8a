SELECT csp, bu_id, horizon, refit, floor_value, forecast FROM {{shared/own_guarded}} WHERE refitted
