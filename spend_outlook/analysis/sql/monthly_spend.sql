SELECT csp, bu_id, business_unit_name, month, cost::DOUBLE AS monthly_spent
FROM {{shared/rolled_up_totals}} JOIN business_units ON bu_id = fo_business_unit_id
