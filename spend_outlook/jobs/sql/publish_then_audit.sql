WITH earlier AS (SELECT csp, fo_business_unit_id, is_sound AS was_sound FROM {{published_audit}}),
stored AS (SELECT * FROM {{published_table}} WHERE csp <> 'AWS' UNION ALL SELECT * FROM {{spend_forecast}})
SELECT * FROM (
    -- From here on, the published table is the one that the run has left.
    WITH published_forecast AS (SELECT * FROM stored)
    SELECT csp, fo_business_unit_id, row_count, extra_rows, negative_rows, is_sound, was_sound, last_actual_month,
           months_left, total_spend AS year_spend
    FROM {{published_audit}}
    JOIN {{forecast_bounds}} USING (csp, fo_business_unit_id)
    LEFT JOIN (SELECT * FROM {{annual_outlook}} WHERE calendar_year = 2026) USING (csp, fo_business_unit_id)
    LEFT JOIN earlier USING (csp, fo_business_unit_id)
)
