SELECT csp, bu_id, horizon, month, refit AS forecast FROM {{shared/own_guarded}}
