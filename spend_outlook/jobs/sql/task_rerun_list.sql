WITH marked AS (
    SELECT *, max(run_date) FILTER (status = 'success') OVER (PARTITION BY client_id, task_name, environment)
              AS succeeded_on
    FROM task_log
)
SELECT client_id, task_name, environment, max(run_date) AS last_run_date, max(succeeded_on) AS last_success_date,
       count(DISTINCT run_date) AS open_runs, count(DISTINCT run_date) FILTER (status = 'failed') AS failed_runs
FROM marked
WHERE coalesce(run_date > succeeded_on, true)
GROUP BY ALL
