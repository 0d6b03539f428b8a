-- Each unit's own costs as a gap-free series.
WITH totals AS {{shared/own_totals}}
SELECT * FROM {{shared/fill}}
