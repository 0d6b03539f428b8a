WITH method AS {{shared/standard_method}}, totals AS {{shared/rolled_up_totals}}
SELECT * FROM {{shared/route}}
