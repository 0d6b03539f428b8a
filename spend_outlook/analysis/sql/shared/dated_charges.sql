-- All cost lines, with the first day of their month, or null if that is invalid.
SELECT *,
       CASE WHEN regexp_full_match(month, '[0-9]{6}') AND month BETWEEN '190001' AND '219912'
            THEN try_strptime(month || '01', '%Y%m%d')::DATE END AS month_start
FROM chargeback
