-- The published rows with a valid month.
SELECT * REPLACE (upper(csp) AS csp), try_strptime(year_month || '01', '%Y%m%d')::DATE AS month
FROM {{published_table}}
WHERE regexp_full_match(year_month, '[0-9]{6}') AND year_month BETWEEN '190001' AND '219912' AND month IS NOT NULL
