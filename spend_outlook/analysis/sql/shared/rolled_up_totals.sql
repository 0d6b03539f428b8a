-- What each catalog unit receives per provider and month.
WITH lines AS {{shared/counted_charges}}
SELECT * FROM {{shared/roll_up}}
