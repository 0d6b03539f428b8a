SELECT root_bu_id, bu_id FROM bu_hierarchy
