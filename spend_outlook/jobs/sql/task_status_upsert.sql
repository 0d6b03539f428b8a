WITH latest AS {{shared/latest_reports}},
matched AS (
    SELECT task_log.*, latest AS report, coalesce(reported_at > updated_at, false) AS is_stale
    FROM task_log LEFT JOIN latest USING (client_id, task_name, environment, run_date)
)
SELECT * EXCLUDE (report, is_stale) FROM matched WHERE NOT is_stale
UNION ALL
SELECT client_id, client_name, task_name, environment, run_date, report.status, report.error_message, report.reported_at
FROM matched
WHERE is_stale
UNION ALL
SELECT * EXCLUDE (report_id) FROM latest ANTI JOIN task_log USING (client_id, task_name, environment, run_date)
