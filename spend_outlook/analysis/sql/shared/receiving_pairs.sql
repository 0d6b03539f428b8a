-- The distinct pairs whose root is a receiving unit.
SELECT DISTINCT root_bu_id, bu_id FROM bu_hierarchy WHERE root_bu_id IN {{shared/receiving_units}}
