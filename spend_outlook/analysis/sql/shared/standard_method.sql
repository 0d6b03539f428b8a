-- The settings of the main job.
SELECT 12 AS horizon, 6 AS min_history, false AS refit_when_idle
