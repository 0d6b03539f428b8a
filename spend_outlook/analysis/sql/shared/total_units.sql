-- The units that stand for the whole company.
SELECT fo_business_unit_id FROM business_units WHERE is_all_bu
