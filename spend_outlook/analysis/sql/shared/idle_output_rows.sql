-- The rows that the scheduled job's method gives for all providers.
WITH method AS {{shared/idle_method}}, totals AS {{shared/rolled_up_totals}}
SELECT * FROM {{shared/publish}}
