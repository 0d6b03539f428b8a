-- The units that get their spend through the hierarchy.
SELECT fo_business_unit_id FROM business_units WHERE is_unallocated_bu = false AND is_all_bu IS DISTINCT FROM true
