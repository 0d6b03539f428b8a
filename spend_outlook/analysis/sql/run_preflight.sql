WITH providers AS (
    SELECT upper(csp) AS csp FROM chargeback WHERE csp IS NOT NULL UNION SELECT upper(csp) FROM published_forecast
),
counts AS (
    SELECT csp,
           (SELECT count(*) FROM {{shared/counted_charges}} c WHERE c.csp = p.csp) AS usable_charges,
           (SELECT count(month) FROM {{shared/dated_charges}} c
            WHERE upper(c.csp) = p.csp AND month_start IS NULL) AS malformed_charges,
           (SELECT count(*) FROM {{shared/rolled_up_totals}} m WHERE m.csp = p.csp) AS monthly_rows,
           (SELECT count(*) FROM published_forecast f WHERE upper(f.csp) = p.csp) AS published_rows,
           (SELECT count(*) FROM {{shared/catalog}}) AS catalog_units
    FROM providers p
)
SELECT *,
       CASE WHEN malformed_charges > 0 THEN 'malformed_month' WHEN monthly_rows = 0 THEN 'no_spend' ELSE 'ok' END
           AS forecast_check,
       published_rows > 0 AS can_report
FROM counts
