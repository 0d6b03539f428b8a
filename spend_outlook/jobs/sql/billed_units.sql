SELECT bu_id, business_unit_name, level FROM {{unit_catalog}} WHERE NOT is_skipped
