-- The usable cost lines outside the open month.
SELECT * FROM {{shared/usable_charges}} WHERE month <> DATE '2026-06-01'
