SELECT * FROM {{shared/rolled_up_totals}} WHERE csp = 'AWS'
