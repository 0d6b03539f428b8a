SELECT root_bu_id, csp, bu_id, month, charges, cost, business_unit_name
FROM {{member_credits}} JOIN business_units ON root_bu_id = fo_business_unit_id
