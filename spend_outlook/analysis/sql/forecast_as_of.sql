-- The run month takes the place of the provider in the key of a series.
WITH method AS {{shared/standard_method}},
lines AS (
    SELECT strftime(run, '%Y%m') AS csp, bu_id, month, cost
    FROM (
        SELECT *, unnest([DATE '2025-10-01', DATE '2026-01-01', DATE '2026-04-01']) AS run
        FROM {{shared/usable_charges}}
        WHERE csp = 'AWS'
    )
    WHERE loaded_at < run + INTERVAL 4 DAY AND month <> run
),
totals AS {{shared/roll_up}}
SELECT csp AS run_month, fo_business_unit_id, year_month, spend FROM {{shared/publish}} WHERE forecast_flag
