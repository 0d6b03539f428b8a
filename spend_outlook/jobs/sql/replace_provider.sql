SELECT * FROM {{published_table}} WHERE csp <> 'AZURE'
UNION ALL
SELECT * FROM {{output_rows}} WHERE csp = 'AZURE'
