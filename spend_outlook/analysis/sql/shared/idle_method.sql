-- The settings of the scheduled job.
SELECT 12 AS horizon, 6 AS min_history, true AS refit_when_idle
