SELECT bu_id, CASE level WHEN 'TOTAL' THEN 'total' ELSE 'receiving' END AS role FROM {{shared/catalog}}
