WITH old AS (
    SELECT fo_business_unit_id, year_month, max(spend) AS spend, bool_or(forecast_flag) AS forecast_flag
    FROM {{published_table}}
    WHERE csp = 'AWS'
    GROUP BY ALL
)
SELECT fo_business_unit_id, year_month, old.spend AS old_spend, new.spend AS new_spend,
       CASE WHEN old.year_month IS NULL THEN 'added'
            WHEN new.year_month IS NULL THEN 'removed'
            WHEN old.forecast_flag AND NOT new.forecast_flag THEN 'realised'
            WHEN abs(old.spend - new.spend) < 0.005 THEN 'same'
            ELSE 'changed' END AS revision
FROM old FULL JOIN {{spend_forecast}} new USING (fo_business_unit_id, year_month)
