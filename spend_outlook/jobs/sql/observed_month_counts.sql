SELECT csp, bu_id, observed_months FROM {{shared/rolled_up_spans}}
