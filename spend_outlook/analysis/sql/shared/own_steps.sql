-- The damped recurrence over each long own series, with the root mean square of its one-step errors.
WITH series AS {{shared/long_own_series}}
SELECT series.*, predicted, level, trend,
       sqrt(avg(pow(series.y - predicted, 2)) OVER (PARTITION BY csp, bu_id)) AS sigma
FROM series JOIN {{shared/damped_steps}} USING (csp, bu_id, t)
WHERE fit = 'plain'
