-- The dated published rows with the text that a chart prints for them.
SELECT p.*,
       coalesce(nullif(business_unit_name, ''), 'BU ' || fo_business_unit_id)
           || '  (BU ID: ' || fo_business_unit_id || ')' AS title,
       strftime(month, '%b %Y') AS month_label,
       CASE WHEN signbit(spend) THEN '$-' ELSE '$' END
           || format('{:,}', round_even(abs(spend), 0)::BIGINT) AS spend_label
FROM {{shared/dated_published}} p LEFT JOIN business_units USING (fo_business_unit_id)
