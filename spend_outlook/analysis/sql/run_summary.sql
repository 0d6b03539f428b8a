WITH counts AS (
    SELECT csp, sum(observed_months)::BIGINT AS monthly_rows, count(*) AS units_with_costs,
           count(*) FILTER (observed_months >= 6) AS long_units,
           (SELECT count(*) FROM {{shared/catalog}}) AS catalog_units,
           sum(filled_months + 12)::BIGINT AS output_rows
    FROM {{shared/rolled_up_spans}}
    GROUP BY csp
)
SELECT * EXCLUDE (output_rows), catalog_units - units_with_costs AS skipped_units, output_rows,
       (SELECT count(*) FROM published_forecast f WHERE f.csp = counts.csp) AS replaced_rows
FROM counts
