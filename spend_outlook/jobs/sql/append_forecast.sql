SELECT * FROM {{published_table}}
UNION ALL
SELECT * FROM {{spend_forecast}}
