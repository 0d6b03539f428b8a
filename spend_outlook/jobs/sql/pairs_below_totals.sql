SELECT * FROM {{hierarchy_pairs}} WHERE root_bu_id NOT IN {{shared/total_units}}
