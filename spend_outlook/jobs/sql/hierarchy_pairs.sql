SELECT DISTINCT root_bu_id, bu_id FROM bu_hierarchy WHERE root_bu_id IS NOT NULL AND bu_id IS NOT NULL
