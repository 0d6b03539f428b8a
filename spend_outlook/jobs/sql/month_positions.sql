SELECT csp, bu_id, month, month_index FROM {{fill_month_gaps}}
