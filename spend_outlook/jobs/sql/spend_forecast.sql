SELECT * FROM {{output_rows}} WHERE csp = 'AWS'
