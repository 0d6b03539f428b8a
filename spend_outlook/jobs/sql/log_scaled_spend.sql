SELECT csp, bu_id, month, ln(1 + y) AS log_spend, y AS restored_spend FROM {{shared/own_series}}
