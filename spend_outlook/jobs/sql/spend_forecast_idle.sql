SELECT * FROM {{shared/idle_output_rows}} WHERE csp = 'AWS'
