SELECT csp, bu_id, month, (t - 1)::INT AS month_index, is_gap, billed, y AS spend FROM {{shared/own_series}}
