SELECT csp, bu_id, horizon, month, damped AS forecast FROM {{shared/own_guarded}}
