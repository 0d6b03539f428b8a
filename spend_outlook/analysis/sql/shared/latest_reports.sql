-- The latest status message of each run.
SELECT * FROM task_reports
QUALIFY row_number() OVER (
    PARTITION BY client_id, task_name, environment, run_date ORDER BY reported_at DESC, report_id DESC
) = 1
