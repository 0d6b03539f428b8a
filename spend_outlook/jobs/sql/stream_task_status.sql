WITH counts AS (
    SELECT client_id, task_name, environment, run_date,
           count(DISTINCT report_id) FILTER (status = 'started') AS attempts,
           count(DISTINCT report_id) FILTER (status = 'failed') AS failures,
           (epoch_us(max(reported_at)) - epoch_us(min(reported_at))) // 1000000 AS elapsed_seconds
    FROM task_reports
    GROUP BY ALL
)
SELECT client_id, task_name, environment, run_date, status, error_message, attempts, failures, elapsed_seconds
FROM {{shared/latest_reports}} JOIN counts USING (client_id, task_name, environment, run_date)
