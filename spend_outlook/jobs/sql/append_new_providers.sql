SELECT * FROM {{published_table}}
UNION ALL
SELECT * FROM {{output_rows}} WHERE csp NOT IN (SELECT upper(csp) FROM published_forecast)
