SELECT * FROM {{cost_lines}} WHERE upper(csp) = 'AWS'
