SELECT csp, bu_id, month, spend, coalesce(billed < 0, false) AS was_negative FROM {{fill_month_gaps}}
