SELECT c.bu_id, business_unit_name, level, count(month) AS month_count,
       month_count >= 6 AS is_long_history, month_count = 0 AS is_skipped
FROM {{shared/catalog}} c LEFT JOIN {{shared/rolled_up_totals}} m ON m.bu_id = c.bu_id AND csp = 'AWS'
GROUP BY c.bu_id, business_unit_name, level
