SELECT fo_business_unit_id, business_unit_name, is_all_bu, is_unallocated_bu FROM business_units
