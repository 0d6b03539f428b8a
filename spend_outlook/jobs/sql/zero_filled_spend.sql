SELECT csp, bu_id, month, coalesce(billed, 0) AS spend FROM {{fill_month_gaps}}
