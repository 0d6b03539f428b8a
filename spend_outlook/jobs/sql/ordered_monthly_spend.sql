SELECT *, row_number() OVER (ORDER BY csp, bu_id, month) AS row_no FROM {{shared/rolled_up_totals}}
