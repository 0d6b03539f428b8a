WITH method AS {{shared/standard_method}}, totals AS {{shared/rolled_up_totals}}
SELECT csp, bu_id, month, billed, y AS spend, is_long AS is_long_history FROM {{shared/clean}}
