SELECT csp, root_bu_id, bu_id, month, charges, cost
FROM {{shared/own_totals}} JOIN {{shared/receiving_pairs}} USING (bu_id)
