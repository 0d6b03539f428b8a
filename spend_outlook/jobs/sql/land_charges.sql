SELECT charge_id, csp, bu_id AS business_unit_id, month, cost FROM {{shared/counted_charges}} WHERE csp = 'AWS'
