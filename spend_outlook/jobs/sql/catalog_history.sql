SELECT bu_id, business_unit_name, level, is_long_history FROM {{unit_catalog}}
